"""Prepares a text corpus for training, stage by stage.

Documents whose language can't be told go, one document of each group of near
copies stays, documents that hold benchmark text go, secrets are blotted out,
and the sources are mixed to their target weights. Each stage's result is
written to the session's shared folder and read again by the next, so a lost
executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlefunds.llm.contamination import remove_contaminated
from idlefunds.llm.languages import keep_identified
from idlefunds.llm.mixing import mix_sources
from idlefunds.llm.near_duplicates import keep_one_of_each
from idlefunds.llm.secrets import redact_secrets
from idlefunds.llm.texts import read_table
from idlefunds.session import work_folder


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told from their text with enough certainty."""
    return keep_identified(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that near copies link: 80% of their five-word shingles in common."""
    return keep_one_of_each(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    redacted = redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with ``taken``: how many of their words, repeats counted (replacing a column of that name)."""
    # Ids may be missing or repeated, so the text belongs to the key; equal documents are gone by now.
    keyed = docs.drop("taken").withColumn("key of this text", F.xxhash64("doc_id", "text"))
    taken = mix_sources(keyed, id_column="key of this text").where("taken > 0").select("key of this text", "taken")
    return keyed.join(taken, "key of this text").drop("key of this text")


STAGES = [
    ("language_id", identified),
    ("jaccard_join", one_of_each),
    ("decontamination", uncontaminated),
    ("secret_scan", without_secrets),
    ("source_mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_folder(spark, "corpus", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
