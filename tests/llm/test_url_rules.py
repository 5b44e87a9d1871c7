import pytest
from pyspark.sql import functions as F

from tickhouse.llm.jobs import PAGE_RULES
from tickhouse.llm.url_rules import JUDGED_URLS_SQL, judge_urls

URLS = [
    None, "", "example.org/es/", "://", "http://", "https://Blog.EXAMPLE.org/es/1?x=/en/", "https://example.org/en/12", "https://example.org/en/2",
    "https://notexample.org/es/1", "https://org/", "https://org", "https://org-x.com/fr/1", "https://a.org-x.com/de/#/fr/", "http://x.com?/de/", "http://a.b://c/d",
    "http://example.org:80/es/", "http://example.org./es/", "http://exa\x00mple.org/es/", "http://ÄB.org/É", "http://a.com/de/\n1",
]


@pytest.fixture()
def rules(spark):
    return spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")


def test_equals_sql(spark, data_root, rules, run_sql, rows_of):
    odd = spark.createDataFrame(list(enumerate(URLS, 10_000_000)), "page_id long, url string")
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").select("page_id", "url").union(odd)
    judged = judge_urls(pages, rules)
    assert rows_of(judged) == run_sql(JUDGED_URLS_SQL, pages=pages, rules=rules)
    assert {r.rule for r in judged.select("rule").distinct().collect()} == {None, "org/", "example.org/es/", "example.org/en/1", "com/fr/", "com/de/"}


def test_nested_rules_default_and_clashing_columns(spark, rows_of):
    rules = spark.createDataFrame([("a.b.c", "/x", "block"), ("b.c", "/", "allow"), ("b-.c", "/", "block"), ("c", "/x/y/z/w", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "s://q.a.b.c/x/y"), (2, "s://a.b.c/y"), (3, "s://b-.c/"), (4, "s://z.a.b.c/x/y/z/w"), (5, "s://c/"), (5, "s://c/")], "page_id long, url string")
    pages = pages.withColumns({"key": F.lit(1), "stack": F.lit("s"), "host": F.lit(None)})
    assert rows_of(judge_urls(pages, rules, default="block").select("page_id", "rule", "verdict")) == [
        (1, "a.b.c/x", "block"), (2, "b.c/", "allow"), (3, "b-.c/", "block"), (4, "c/x/y/z/w", "block"), (5, None, "block"), (5, None, "block"),
    ]


def test_no_rules_and_no_pages(spark, rules):
    pages = spark.createDataFrame([(1, "s://a/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, rules.limit(0)).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), rules).count() == 0
