"""Allow and block rules for URLs, as a sort-merge range join.

A host is written with its labels reversed (``blog.example.org`` as ``org example blog``), so the
subdomains of a rule's host form one interval of the sort order, and intervals of different rules
are nested or disjoint. One sorted sweep over rules and URLs then finds, for every URL, the
innermost rule host opened before it; that host carries the stack of rules on itself and its
parent domains. The URL is tested against this short stack only.

URLs are dealt evenly over shards by a hash, and each shard sweeps its own URLs against all rule
hosts. A host that holds a third of all URLs is therefore spread like any other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ends each label of a reversed host. Lower than any other character, so that a host sorts
#: directly before its own subdomains.
LABEL_END = "\x00"


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


def _labels(host: Column) -> Column:
    return F.split(host, r"\.", -1)


def _sort_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(_labels(host)), LABEL_END), F.lit(LABEL_END))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """One row per rule host: its sort key and the rules on it and on its parent domains.

    ``rules`` has ``host``, ``path`` and ``verdict``.
    """
    n = F.size(_labels(F.col("host")))
    above = F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(_labels(F.col("host")), i, n), "."))
    rule = F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), F.col("host"), F.col("path"), F.col("verdict")
    )
    hosts = rules.select("host").distinct().select(F.col("host").alias("inner_host"), F.explode(above).alias("host"))
    return (
        hosts.join(rules.select("host", rule.alias("rule")), "host")
        .groupBy("inner_host")
        .agg(F.collect_list("rule").alias("stack"))
        .select(_sort_key(F.col("inner_host")).alias("key"), "stack")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Per row of ``pages``: its id, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    A rule fits its host and all subdomains if the URL's path starts with the rule's path. Of the
    rules that fit, the longest (host and path together) decides; of equally long ones, the greater
    text. Without any, ``rule`` is null and ``verdict`` is ``default``. A null URL or one without
    ``://`` has an empty host and path. Repeated rows are judged one by one; other columns are
    ignored, whatever their names; an empty table, or no rules at all, is fine.
    """
    spark = pages.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    urls = urls.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))}).select(
        "*", F.pmod(F.xxhash64("id", "path"), F.lit(shards)).cast("int").alias("shard"), _sort_key(F.col("host")).alias("key"), F.lit(True).alias("is_url")
    )
    openings = rule_stacks(rules).select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(False).alias("is_url"))
    sweep = Window.partitionBy("shard").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = urls.unionByName(openings, allowMissingColumns=True).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("is_url")
    fitting = F.filter(
        "stack",
        lambda r: ((F.col("host") == r["host"]) | F.endswith(F.col("host"), F.concat(F.lit("."), r["host"]))) & F.startswith(F.col("path"), r["path"]),
    )
    return swept.withColumn("best", F.array_max(fitting)).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


#: What :func:`judge_urls` returns for tables ``pages`` and ``rules`` and the default verdict ``allow``.
JUDGED_URLS_SQL = r"""
WITH parts AS (
  SELECT page_id,
         CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
  FROM pages
), urls AS (
  SELECT page_id,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM parts
)
SELECT u.page_id, u.host, u.path,
       max_by(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(max_by(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM urls u
LEFT JOIN rules r
  ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
GROUP BY u.page_id, u.host, u.path
"""
