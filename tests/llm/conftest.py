import duckdb
import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang) tuples."""

    def make(rows):
        return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else "en", "site", len(r[1] or "")) for r in rows], DOC_SCHEMA)

    return make


@pytest.fixture()
def run_sql():
    """Run reference SQL over DataFrames given by table name; rows come back as a sorted list."""

    def run(sql, **tables):
        con = duckdb.connect()
        for name, df in tables.items():
            con.register(name, df.toArrow())
        return sorted(con.execute(sql).fetchall(), key=repr)

    return run


@pytest.fixture()
def rows_of():
    return lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
