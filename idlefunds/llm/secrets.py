"""Secret scans over an incremental ledger of text versions.

Every text is addressed by the SHA-256 of its content (its blob). A ledger
table remembers which blobs were scanned under which version of the rules, with
what was found. A scan reads only blobs that the ledger lacks for the current
rules, appends them, and joins the findings back to every row with that
content, so copies and unchanged texts cost nothing.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idlefunds.llm.texts import read_table
from idlefunds.session import work_folder


class SecretRule(NamedTuple):
    kind: str
    pattern: str
    gates: tuple[str, ...]  # lower-case text, one of which stands in every match; none: always searched
    group: int = 0  # the part whose length counts
    shortest: int = 1


#: In the order in which spans with one start are listed.
RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ("passw", "secret", "token", "api"),
        group=2,
        shortest=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", ("akia",), shortest=18),
    SecretRule("hex", r"[0-9a-f]{16,}", ()),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", ("private key",)),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_")),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", ("xox",)),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}", ("aiza",)),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", ("k_live_",)),
    SecretRule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*", ("eyj",)),
    SecretRule("url_password", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/:@]{3,100}@", ("://",)),
)
#: The kinds every scan reports by number; the others only add spans.
BASE_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def rules_version(rules: tuple[SecretRule, ...] = RULES) -> str:
    """A name for the rules that changes whenever any of them does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_spans(text: str, rules: list[tuple[SecretRule, re.Pattern]]) -> list[tuple[int, int, int]]:
    """Spans as (start, rule number, end) in order; those of one rule don't overlap."""
    lower = text.lower()
    spans = []
    for number, (rule, pattern) in enumerate(rules):
        if not rule.gates or any(gate in lower for gate in rule.gates):
            spans += [(m.start(), number, m.end()) for m in pattern.finditer(text) if len(m[rule.group]) >= rule.shortest]
    return sorted(spans)


def span_finder(rules: tuple[SecretRule, ...] = RULES):
    """Column function from a text to its secret spans, in code points."""

    def find(texts: pa.Array) -> pa.Array:
        compiled = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        offsets, kinds, starts, ends = [0], [], [], []
        for text in texts:
            for start, number, end in find_spans(text.as_py() or "", compiled):
                kinds.append(rules[number].kind)
                starts.append(start)
                ends.append(end)
            offsets.append(len(kinds))
        spans = pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["kind", "start", "end"]
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)

    return F.arrow_udf(find, SPANS)


def _address(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def update_ledger(versions: DataFrame, ledger: str, id_column: str, text_column: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan what ``ledger`` lacks and return its findings (``blob``, ``spans``) under the current rules.

    The ledger is a Parquet folder partitioned by rule version. Of the rows
    that hold an unseen blob, one with the smallest id is read; only texts with
    that id and that content reach the scan.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    seen = _ledger_rows(spark, ledger, version)
    addressed = versions.select(F.col(id_column).alias("id"), _address(F.col(text_column)).alias("blob"))
    unseen = addressed.groupBy("blob").agg(F.min("id").alias("id"))
    if seen is not None:
        unseen = unseen.join(seen.select("blob"), "blob", "left_anti")
    texts = versions.select(F.col(id_column).alias("text id"), F.col(text_column).alias("text"), _address(F.col(text_column)).alias("text blob"))
    # A hash table of ids and addresses is small beside the texts, which then needn't be sorted.
    of_blob = F.col("text id").eqNullSafe(F.col("id")) & (F.col("text blob") == F.col("blob"))
    scanned = texts.join(unseen.hint("shuffle_hash"), of_blob).select("blob", span_finder(rules)("text").alias("spans"))
    scanned.write.mode("append").parquet(f"{ledger}/rules={version}")
    return spark.read.schema(f"blob binary, spans {SPANS}").parquet(f"{ledger}/rules={version}").dropDuplicates(["blob"])


def _ledger_rows(spark: SparkSession, ledger: str, version: str) -> DataFrame | None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{ledger}/rules={version}")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema(f"blob binary, spans {SPANS}").parquet(path.toString())


def scan_secrets(
    versions: DataFrame, ledger: str | None = None, id_column: str = "doc_id", text_column: str = "text", rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """Per row of ``versions`` its id and ``spans``, the secrets found in its text.

    ``ledger`` names the ledger folder to read and extend; without one, a new
    ledger is begun in the shared work folder. Spans hold kind, start and end
    in code points, sorted by start, then in the order of the rules.

    A NULL text counts as empty and has no spans. Rows with equal texts get
    equal spans. Ids may be NULL or repeated, as those of several versions of a
    file are: each row gets the spans of its own text. An empty table gives an
    empty result.
    """
    return _scan_rows(versions, ledger, id_column, text_column, rules).select(F.col("id").alias(id_column), "spans")


def _scan_rows(
    versions: DataFrame, ledger: str | None = None, id_column: str = "doc_id", text_column: str = "text", rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """``id``, ``blob`` and ``spans`` of each row; arguments as in :func:`scan_secrets`."""
    ledger = ledger or work_folder(versions.sparkSession, "secret-ledger", fresh=True)
    findings = update_ledger(versions, ledger, id_column, text_column, rules).where(F.size("spans") > 0)
    addressed = versions.select(F.col(id_column).alias("id"), _address(F.col(text_column)).alias("blob"))
    return addressed.join(findings, "blob", "left").select("id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redact_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", mark: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every secret span in the text replaced by ``mark``; rows and columns stay as they are.

    Overlapping spans are replaced together. ``options`` as in :func:`scan_secrets`.
    """
    found = _scan_rows(docs, id_column=id_column, text_column=text_column, **options).where(F.size("spans") > 0).dropDuplicates(["id", "blob"])
    found = found.select(F.col("id").alias("id of this text"), F.col("blob").alias("blob of this text"), F.col("spans").alias("secrets of this text"))
    text, spans = F.col(text_column), F.col("`secrets of this text`")
    cut = F.aggregate(
        spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("until")),
        lambda acc, span: F.when(
            span["start"] >= acc["until"],
            F.struct(
                F.concat(acc["text"], F.substring(text, acc["until"] + 1, span["start"] - acc["until"]), F.lit(mark)).alias("text"),
                span["end"].alias("until"),
            ),
        ).otherwise(F.struct(acc["text"].alias("text"), F.greatest(acc["until"], span["end"]).alias("until"))),
        lambda acc: F.concat(acc["text"], F.substring(text, acc["until"] + 1, F.length(text))),
    )
    # With the id, copies of one text are spread over the tasks.
    of_text = F.col(id_column).eqNullSafe(F.col("id of this text")) & (_address(text) == F.col("blob of this text"))
    joined = docs.join(found.hint("shuffle_hash"), of_text, "left")
    return joined.withColumn(text_column, F.when(spans.isNull(), text).otherwise(cut)).select(*(F.col(f"`{c}`") for c in docs.columns))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets by base kind, a digest of their places, and all spans found."""
    found = scan_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
