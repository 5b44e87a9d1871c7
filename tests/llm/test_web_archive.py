import hashlib
import pathlib
import re

import pytest
from pyspark.sql import functions as F

from tickhouse.llm.web_archive import read_archive, write_archive, write_warc_files

LONG = ("ü" * 60).encode()
ROWS = [(5, "http://a/", LONG), (3, "http://b/\r\nWARC-Type: x", LONG), (9, None, LONG), (4, "http://c/", b"short"), (1, "http://d/", b"short"), (2, "http://e/", None), (6, "http://f/", b"\r\n\r\nWARC/1.1\r\n" * 20), (7, "", b"z" * 1_000_000)]


@pytest.fixture()
def archive(spark, scratch):
    records = spark.createDataFrame(ROWS, "record_id long, uri string, payload binary").withColumns({"digest": F.lit(1), "header": F.lit("h")})
    write_archive(records, f"{scratch}/archive")
    return f"{scratch}/archive"


def test_round_trip_and_revisits(spark, archive):
    back = {r.record_id: r for r in read_archive(spark, archive).collect()}
    assert {k: bytes(r.payload) for k, r in back.items()} == {i: p or b"" for i, _, p in ROWS}
    assert all(r.payload_digest == hashlib.sha256(r.payload).hexdigest() and r.payload_bytes == len(r.payload) for r in back.values())
    assert {k: r.refers_to for k, r in back.items() if r.record_type == "revisit"} == {5: 3, 9: 3}
    assert back[3].uri == "http://b/%0D%0AWARC-Type: x" and back[9].uri is None
    assert spark.read.parquet(f"{archive}/payloads").count() == 5


def test_standard_files_hold_every_record(spark, archive, scratch):
    write_warc_files(read_archive(spark, archive), f"{scratch}/warc")
    found = {}
    for file in pathlib.Path(scratch, "warc").glob("part-*"):
        data = file.read_bytes()
        while data:
            header, _, rest = data.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", header)[1])
            found[int(re.search(rb"Record-ID: <urn:record:(\d+)>", header)[1])] = rest[:size]
            assert header.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
            data = rest[size + 4 :]
    assert found == {i: b"" if i in (5, 9) else p or b"" for i, _, p in ROWS}


def test_damaged_payload_stops_the_read(spark, archive, scratch):
    payloads = spark.read.parquet(f"{archive}/payloads")
    payloads.withColumn("payload", F.concat("payload", F.lit(b"!"))).write.parquet(f"{scratch}/damaged/payloads")
    spark.read.parquet(f"{archive}/headers").write.parquet(f"{scratch}/damaged/headers")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{scratch}/damaged").collect()


def test_empty_table(spark, scratch):
    write_archive(spark.createDataFrame([], "record_id long, uri string, payload binary"), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").count() == 0
