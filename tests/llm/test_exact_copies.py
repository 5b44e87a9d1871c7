from pyspark.sql import functions as F

import corpus_pipeline
from tickhouse.llm.exact_copies import EXACT_COPIES_SQL, mark_exact_copies

ROWS = [(1, "a"), (2, None), (3, ""), (4, "a"), (5, "a "), (6, "A"), (7, "x" * 300_000), (8, "x" * 300_000), (9, "é"), (10, "e\u0301")]


def test_equals_sql_on_odd_rows(make_docs, run_sql, rows_of):
    docs = make_docs(ROWS)
    assert rows_of(mark_exact_copies(docs, keep="largest")) == run_sql(EXACT_COPIES_SQL, documents=docs)


def test_equals_sql_on_the_corpus(spark, data_root, run_sql, rows_of):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    assert rows_of(mark_exact_copies(docs, keep="largest")) == run_sql(EXACT_COPIES_SQL, documents=docs)


def test_colliding_hashes_do_not_join_texts(make_docs):
    marked = mark_exact_copies(make_docs(ROWS), hash_with=lambda text: F.lit(b"same"))
    kept = {r.doc_id: (r.keep_id, r.group_size) for r in marked.collect()}
    assert kept == {1: (1, 2), 2: (2, 2), 3: (2, 2), 4: (1, 2), 5: (5, 1), 6: (6, 1), 7: (7, 2), 8: (7, 2), 9: (9, 1), 10: (10, 1)}


def test_repeated_rows_clashing_columns_and_empty_tables(make_docs):
    docs = make_docs([(1, "a"), (1, "a"), (2, "a")]).withColumns({"keep_id": F.lit("?"), "_text": F.lit("?"), "kept": F.lit(None)})
    assert [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in mark_exact_copies(docs).orderBy("doc_id").collect()] == [(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False)]
    assert mark_exact_copies(make_docs([])).count() == 0


def test_documents_that_stay_come_whole_and_texts_move_once(make_docs):
    docs = make_docs([*ROWS, (1, "a"), (0, None)]).withColumn("_text", F.col("doc_id") * 10)
    stay = mark_exact_copies(docs, only_kept=True)
    texts = dict(ROWS) | {0: None}
    assert stay.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.n_chars, r._text) for r in stay.collect()) == [(i, texts[i], len(texts[i] or ""), i * 10) for i in (0, 1, 5, 6, 7, 9, 10)]
    assert [r.doc_id for r in mark_exact_copies(docs, keep="largest", only_kept=True).orderBy("doc_id").collect()] == [3, 4, 5, 6, 8, 9, 10]


def test_pipeline_drops_copies_in_one_shuffle(spark, make_docs, capsys):
    corpus_pipeline.drop_exact_copies(spark, make_docs(ROWS), "").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
