"""URL filters by hashed host and path expressions.

Rules name a host and the beginning of a path. Every URL is expanded into the
expressions by which a rule could name it: the ends of its host, each with the
beginnings of its path. Expressions and rules meet in an equi-join on the first
bytes of their digests; the full digest then confirms a match, and the longest
rule decides. Any number of rules works: Spark sends a short list to all tasks
and shuffles a long one.

Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idlefunds.llm.texts import read_table

#: Bytes of a digest that the join compares.
PREFIX_BYTES = 4
#: Verdict on URLs that no rule fits.
DEFAULT_VERDICT = "allow"

#: Rules of the page query: verdict, host and beginning of the path.
PAGE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """Rules given in code as a table of ``verdict``, ``host`` and ``path``."""
    rows = F.array(*(F.struct(*(F.lit(x).alias(name) for x, name in zip(rule, ("verdict", "host", "path"), strict=True))) for rule in rules))
    return spark.range(1).select(F.inline(rows))


def _digests(expression: Column) -> tuple[Column, Column]:
    digest = F.unhex(F.sha2(expression, 256))
    return F.substring(digest, 1, PREFIX_BYTES).alias("prefix"), digest.alias("digest")


def filter_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = DEFAULT_VERDICT, into: str = "url_filter") -> DataFrame:
    """``pages`` with a struct column ``into`` (replacing one of that name): ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule
    fits its host and all subdomains where the path starts with the rule's. The
    longest fitting rule decides, of equally long ones that with the longer
    host; of equal rules with different verdicts, block. URLs that no rule fits
    get the ``default`` verdict and a NULL rule.

    Rows stay one to one. A URL that is NULL or has no ``://`` has an empty
    host and path; a rule with a NULL in any column is ignored.
    """
    rules = rules.dropna(subset=["verdict", "host", "path"]).select("verdict", "host", "path")
    # A URL needs only expressions of the shapes that rules have: labels of the host, characters of the path.
    n_labels = lambda host: F.size(F.split(host, r"\."))
    shapes = sorted({tuple(row) for row in rules.select(n_labels(F.col("host")), F.length("path")).distinct().toLocalIterator()})
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    pages = pages.drop(into).withColumn("host of this url", host).withColumn("path of this url", path)
    host, path = F.col("`host of this url`"), F.col("`path of this url`")
    shape = F.explode(F.array(*(F.struct(F.lit(a).alias("labels"), F.lit(b).alias("chars")) for a, b in shapes or [(1, 0)])))
    expanded = pages.select(host, path, shape.alias("shape")).where(
        (host != "") & (n_labels(host) >= F.col("shape.labels")) & (F.length(path) >= F.col("shape.chars"))
    )
    host_end = F.array_join(F.slice(F.split(host, r"\."), -F.col("shape.labels"), F.col("shape.labels")), ".")
    expression = F.concat(host_end, F.substring(path, F.lit(1), F.col("shape.chars")))
    expanded = expanded.select(host, path, *_digests(expression))
    order = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"),
        F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("verdict"),
    )
    known = rules.select(*_digests(F.concat("host", "path")), order.alias("fit")).withColumnRenamed("digest", "rule_digest")
    fits = expanded.join(known, "prefix").where(F.col("digest") == F.col("rule_digest"))
    best = fits.groupBy(host, path).agg(F.max("fit").alias("fit of this url"))
    fit = F.col("`fit of this url`")
    verdict = F.struct(host.alias("host"), path.alias("path"), fit["rule"].alias("rule"), F.coalesce(fit["verdict"], F.lit(default)).alias("verdict"))
    judged = pages.join(best, ["host of this url", "path of this url"], "left").withColumn(into, verdict)
    return judged.drop("host of this url", "path of this url", "fit of this url")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host and path of its URL, the rule that decides, and the verdict."""
    pages = filter_urls(read_table(spark, folder, "pages").select("page_id", "url"), rule_table(spark, PAGE_RULES))
    return pages.select("page_id", "url_filter.*")
