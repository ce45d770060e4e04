"""Judge URLs by rules on hosts and path prefixes, through an equi-join on short hashes.

Each URL is expanded into its host suffixes times the path prefixes that rules can have.
Expressions meet rules on the first digits of their digest; the full digest then confirms
the match, and the longest rule wins. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import beside, packed
from eventide.session import read_table

# (verdict, host, path prefix). A rule holds for its host and all subdomains.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# The verdict on a URL that no rule fits.
DEFAULT = "allow"
# Hexadecimal digits of the digest on which expressions and rules are joined.
PREFIX = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; these replace columns of the same names.

    ``rules`` has ``verdict``, ``host`` and ``path``. The rule with the most characters wins,
    then the longer host, then ``block`` before ``allow``. A URL without ``://``, or null, has an empty host and
    path, which only an empty rule fits. Each different address is judged once.
    """
    known = rules.select("verdict", F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
                         F.length("path").alias("path_length"),
                         F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest")).distinct()
    lengths = known.agg(F.collect_set("path_length").alias("lengths"))  # at most as many as a path has characters
    rows = packed(pages, host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = rows.select("host", "path").distinct().join(F.broadcast(lengths)).select(
        "host", "path", F.explode(suffixes).alias("suffix"), F.filter("lengths", lambda n: n <= F.length("path")).alias("lengths"))
    asked = asked.select("host", "path", "suffix", F.explode("lengths").alias("n")).select(
        "host", "path", F.sha2(F.concat_ws("\n", "suffix", F.expr("substring(path, 1, n)")), 256).alias("asked"))
    short = lambda c: F.substring(c, 1, PREFIX)
    fits = asked.join(known, (short("asked") == short("digest")) & (F.col("asked") == F.col("digest")))
    rank = F.struct(F.length("rule"), "host_length", "verdict", "rule")
    best = fits.groupBy("host", "path").agg(F.max(rank).alias("best"))
    return rows.join(best, ["host", "path"], "left").select(*beside(
        pages.columns, host=F.col("host"), path=F.col("path"), rule=F.col("best.rule"),
        verdict=F.coalesce("best.verdict", F.lit(default))))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its address, the rule that decides on it, and the verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge(pages, rules).drop("url")
