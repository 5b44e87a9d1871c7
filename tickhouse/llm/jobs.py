"""Jobs over a folder of corpus tables, each taking ``(spark, source_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.llm import exact_copies, language, packing, piece_matching, quality, simhash, token_counts, token_files, url_rules, vector_codes, vector_search, web_archive
from tickhouse.llm.shared import new_folder, stored

#: Hosts and paths that the page filter allows or blocks.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Probability from which a document counts as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every web page as a WARC record and list the records as read back."""
    pages = _table(spark, source_dir, "pages")
    folder = new_folder(spark, "web-archive")
    web_archive.write_archive(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload")), folder)
    return web_archive.read_archive(spark, folder).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decide for every document whether it stays among its exact copies; the newest id does."""
    return exact_copies.mark_exact_copies(_table(spark, source_dir, "documents"), keep="largest")


def filter_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the URL of every web page by the allow and block rules in :data:`PAGE_RULES`."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, source_dir, "pages"), rules)


def count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every context limit, how many documents fit it and how many tokens truncation would keep."""
    histogram = token_counts.length_histogram(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return token_counts.context_limits(stored(histogram, "length-histogram"))  # read twice, encoded once


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"), capacity=2048, end_id=0)


def write_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents as Arrow stream files and list the documents as read back."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, source_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_documents(spark, folder)


def encode_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents with a SentencePiece model, decode them again and compare.

    Per document: the number of ids, their CRC-32 as little-endian 32-bit numbers, and whether decoding gave the text back.
    """
    model = _tokenizer("piece_bpe_32k.model")
    return piece_matching.encode_and_check(_table(spark, source_dir, "documents"), model)


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five embeddings that score highest with every fiftieth one."""
    return vector_search.search(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document with a model learned from three quarters of the labelled ones."""
    docs = _table(spark, source_dir, "documents").withColumn("held_out", F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2)
    model = language.learn(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.predict(docs, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def find_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over four-word shingles differ in at most four bits."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4, max_bits=4)


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the quality of every document with a model learned from four fifths of them, and from labels of good ones only."""
    docs = _table(spark, source_dir, "documents").withColumn("held_out", F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0)
    unlabelled = docs.where(~F.col("held_out"))
    trusted = unlabelled.join(_table(spark, source_dir, "labels").where("quality = 1"), "doc_id", "left_semi")
    model = quality.learn(trusted, unlabelled)
    return docs.select("doc_id", "held_out", quality.score(model, F.col("text")).alias("score")).withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def compress_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compress every embedding to eight codes of four bits, with its error, that of all embeddings with its label, and a checksum of the codebooks."""
    codes, codebooks = vector_codes.compress(_table(spark, source_dir, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return vector_codes.with_group_total(codes, "label", "error", "label_error").select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
