"""Token ids as Arrow stream files of equal-length sequences.

The ids of all documents, in ascending order of their ids, are laid end to end and cut into
sequences. Each file is an Arrow stream whose batches have fixed-size lists, so that a
reader maps the file and takes any sequence without copying:

* ``ids``: the sequence's token ids, 16 bits each where the vocabulary allows
* ``mask``: which of them are real; only the end of a file is padded
* ``doc_ids``, ``doc_ends``: documents that end in the sequence, and the place after their last id

Tasks hand over one Arrow message at a time and Spark's own writer puts them into files, so files
can lie on any storage that Spark reaches and a repeated task replaces its file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickhouse.llm.shared import stored
from tickhouse.llm.word_encoder import encoded, encoder

#: Every Arrow message begins with these four bytes.
MESSAGE_MARK = b"\xff\xff\xff\xff"

#: Sequences in one Arrow batch.
BATCH_SEQUENCES = 128


def file_schema(length: int, wide: bool) -> pa.Schema:
    ids = pa.uint32() if wide else pa.uint16()
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length)), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32()))])


def sequence_batches(documents: Iterator[tuple[int, np.ndarray]], length: int, wide: bool) -> Iterator[pa.RecordBatch]:
    """Cut encoded documents, each with at least one id, into batches of sequences."""
    schema = file_schema(length, wide)
    full = BATCH_SEQUENCES * length
    parts, docs, ends, held = [], [], [], 0

    def batch(ids: np.ndarray, upto: int) -> pa.RecordBatch:
        rows = -(-len(ids) // length)
        padded = np.zeros(rows * length, "uint32" if wide else "uint16")
        padded[: len(ids)] = ids
        last = np.array(ends[:upto], "int64") - 1  # place of each document's last id
        cuts = pa.array(np.searchsorted(last, np.arange(rows + 1) * length), pa.int32())
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * length) < len(ids)), length),
            pa.ListArray.from_arrays(cuts, pa.array(docs[:upto], pa.int64())),
            pa.ListArray.from_arrays(cuts, pa.array(last % length + 1, pa.int32())),
        ]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for doc, ids in documents:
        held += len(ids)
        parts.append(ids)
        docs.append(doc)
        ends.append(held)
        if held >= full:
            joined = np.concatenate(parts)
            for i in range(0, held - full + 1, full):
                upto = int(np.searchsorted(ends, full, side="right"))
                yield batch(joined[i : i + full], upto)
                docs, ends = docs[upto:], [e - full for e in ends[upto:]]
            parts = [joined[held - held % full :]]
            held %= full
    if held:
        yield batch(np.concatenate(parts), len(ends))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents, add ``end_id`` to each and write them to a new ``folder``.

    File names ascend with the document ids. Null and empty texts have ``end_id`` alone. Documents
    sharing an id all get written, next to each other. An empty table gives no sequences.
    """

    def messages(batches):
        wide = encoder(tokenizer).tokenizer.get_vocab_size() > 1 << 16
        end = np.array([end_id], "uint32")
        documents = ((doc, np.concatenate([np.frombuffer(text, "<u4"), end])) for ids, texts in encoded(tokenizer, to_pandas(batches), "id", "text") for doc, text in zip(ids, texts))
        any_yet = False
        for batch in sequence_batches(documents, length, wide):
            if not any_yet:
                any_yet = True
                yield _row(file_schema(length, wide).serialize().to_pybytes())
            yield _row(batch.serialize().to_pybytes().removeprefix(MESSAGE_MARK))
        if any_yet:
            yield _row(bytes(4))  # with the mark before it, the end of the stream

    def to_pandas(batches):
        return (b.to_pandas() for b in batches)

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id").sortWithinPartitions("id")
    # The text writer ends every value with the separator: here, the mark that begins the next message.
    ordered.mapInArrow(messages, "message binary").select(F.col("message").cast("string").alias("value")).write.options(
        encoding="ISO-8859-1", lineSep=MESSAGE_MARK.decode("ISO-8859-1")
    ).text(folder)


def _row(message: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([message], pa.binary())], ["message"])


def open_sequences(file: pa.Buffer | bytes) -> pa.Table:
    """The sequences of one file, as views of its bytes."""
    return pa.ipc.open_stream(file).read_all()


def documents_in(file: pa.Buffer | bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of one file in order: id and token ids."""
    held: list[np.ndarray] = []
    for batch in pa.ipc.open_stream(file):
        ids = batch["ids"].flatten().to_numpy()
        real = ids[: batch["mask"].flatten().true_count]
        row = np.repeat(np.arange(len(batch)), batch["doc_ends"].value_lengths().to_numpy())
        ends = row * batch["ids"].type.list_size + batch["doc_ends"].flatten().to_numpy()
        begin = 0
        for doc, end in zip(batch["doc_ids"].flatten().to_pylist(), ends.tolist()):
            yield doc, np.concatenate([*held, real[begin:end]]) if held else real[begin:end]
            held, begin = [], end
        if begin < len(real):
            held.append(real[begin:])


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document in the files: ``doc_id``, ``start`` (ids before it in the whole corpus), ``n_tokens``, ``ids_crc32``."""
    def documents(batches):
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                at, rows = 0, []
                for doc, ids in documents_in(content) if content else ():
                    rows.append((path, doc, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    at += len(ids)
                yield pd.DataFrame(rows, columns=["path", "doc_id", "at", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("path"), "content")
    found = stored(files.mapInPandas(documents, "path string, doc_id long, at long, n_tokens long, ids_crc32 long"), "token-documents")
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    before = found.groupBy("path").agg(F.sum("n_tokens").alias("n")).select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return found.join(before, "path").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
