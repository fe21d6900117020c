"""URL rules by host and path prefix, matched through short hash prefixes.

Each URL is expanded into expressions: every suffix of its host with every
prefix of its path that could be a rule's path. Expressions meet the rules in
an equi-join on the first four bytes of a digest; the full digest then confirms
the match, and the longest rule wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

#: Rules as (host, path, verdict).
DEFAULT_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise(F.lit(""))
    rest = F.regexp_extract(rest, r"^[^?#]*", 0)
    host = F.substring_index(rest, "/", 1)
    path = F.substring(rest, F.char_length(host) + 1, F.char_length(rest))
    return F.translate(host, UPPER, LOWER), path


def _digest(host: Column, path: Column) -> Column:
    # A line feed cannot stand in a rule's host, so host and path stay apart.
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """Apply block and allow rules to the column ``url`` of every row.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. The longest rule
    (host and path together) wins; at equal length the one with the longer host,
    then ``block``. A URL that no rule fits gets ``default`` and a null rule; so do
    null URLs and those without ``://``, whose host and path are empty. Rules with a
    null host or path are ignored. Returns the input columns and ``host``, ``path``,
    ``rule``, ``verdict``, which replace columns of the same names. Pass only the
    columns to keep: they are shuffled once when the matches of a row are merged.

    The distinct lengths of rule paths are read to the driver; they are fewer than
    the longest URL has characters.
    """
    rules = rules.where("host is not null and path is not null")
    lengths = sorted(r[0] for r in rules.select(F.char_length("path")).distinct().collect())
    taken = {"host", "path", "rule", "verdict"}
    kept = [c for c in pages.columns if c not in taken]
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.char_length("path"))
    prefixes = F.transform(fitting, lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = (
        rows.select("row", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("row", "suffix", F.explode("prefixes").alias("prefix"))
        .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
    )
    known = rules.select(
        _digest(F.col("host"), F.col("path")).alias("full"),
        F.struct(
            F.char_length(F.concat("host", "path")).alias("length"),
            F.char_length("host").alias("host_length"),
            (F.col("verdict") == BLOCK).alias("blocks"),
            F.concat("host", "path").alias("rule"),
            F.col("verdict").alias("verdict"),
        ).alias("match"),
    )
    hits = expressions.join(
        known, F.substring("digest", 1, 8) == F.substring("full", 1, 8)
    ).where(F.col("digest") == F.col("full"))
    best = hits.groupBy("row").agg(F.max("match").alias("match"))
    return rows.join(best, "row", "left").select(
        "page.*", "host", "path", "match.rule", F.coalesce("match.verdict", F.lit(default)).alias("verdict")
    )


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES) -> DataFrame:
    """Rules given as ``(host, path, verdict)`` as a table."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the default rules on every page's URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
