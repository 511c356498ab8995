"""Quality rules with risk-controlled cutoffs.

A few measures of each text (share of symbols, of repeated lines, ...) are
compared with cutoffs that labelled texts select. The cutoffs of all measures
move together along one fixed path from lenient to strict. Every stratum
(language) gets the strictest place on it for which an exact binomial test
shows that all measures together reject few good texts, at a confidence that
holds for all strata. Too few labels thus mean no rejection, not a guess: four
strata need 217 good texts each.

Everything runs on built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from idlefunds.llm.texts import read_table
from idlefunds.session import ensure_checkpoint_dir

#: Share of a stratum's good texts that all measures together may reject, of those that don't fail outright.
MAX_FALSE_REJECTION = 0.02
#: Probability that any stratum breaks that limit.
MAX_ERROR = 0.05
#: Cutoffs are whole steps of 1/STEPS of a measure.
STEPS = 100
#: Texts with fewer words fail, as do those with a larger share of repeated words.
LEAST_WORDS = 50
MAX_REPEATED_PERCENT = 50

SPACE = r"[\x20\x09-\x0D]+"
#: Measures as shares: what is counted, and out of what. Larger is worse.
SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
}
#: Steps by which each cutoff grows from one place on the path to the next, in
#: proportion to customary limits for web text: 10% symbols, 30% of the others.
PATH = {"symbols": 1, "repeated_lines": 3, "repeated_words": 3, "capitals": 3}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )

    def repeated(ordered: Column) -> Column:
        same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
        return F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))

    places = F.sort_array(F.transform(_with(F.sort_array(windows), repeated), lambda x: x["at"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("until")),
        lambda acc, at: F.struct((acc["words"] + at + 3 - F.greatest(acc["until"], at)).alias("words"), (at + 3).alias("until")),
    )
    return covered["words"]


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; a NULL or empty text has none of anything.

    Words are separated by white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words inside
    three-word windows found twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("bigint")

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            count("[^#*$%&|<>]+").alias("n_symbols"),
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(words).cast("bigint").alias("n_repeat_words"),
            F.size(lines).cast("bigint").alias("n_lines"),
            count(r"[^\p{Lu}]+").alias("n_capitals"),
        )

    return _with(F.array_remove(F.split(text, SPACE), ""), measures)


def _log_factorial(n: Column) -> Column:
    """ln(n!), exact up to 20 and by Stirling's series (error below 1e-12) beyond."""
    x = n.cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * F.pi() * x) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``p``; 1 where ``k`` reaches the mean.

    Sums from ``k`` downwards until the terms no longer matter.
    """
    log_term = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    n_terms = F.least(k, F.ceil(12 * F.sqrt(n * p) + 50)).cast("bigint")
    total = F.aggregate(
        F.sequence(F.lit(0).cast("bigint"), n_terms),
        F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda acc, j: F.struct(
            (acc["sum"] + acc["term"]).alias("sum"), (acc["term"] * (k - j) / (n - k + j + 1) * ((1 - p) / p)).alias("term")
        ),
    )
    return F.when(k >= n * p, 1.0).otherwise(F.exp(log_term) * total["sum"])


def _steps(measures: Column) -> Column:
    """Each share of :data:`SHARES` in whole steps, rounded up."""
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("measure"),
                F.coalesce(F.ceil(F.try_divide(measures[part] * STEPS, measures[whole])), F.lit(0)).cast("int").alias("step"),
            )
            for name, (part, whole) in SHARES.items()
        )
    )


def select_cutoffs(good: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, max_error: float = MAX_ERROR) -> DataFrame:
    """Per stratum that passes the test the cutoff of each measure, as a map ``cutoffs``.

    ``good`` holds ``stratum`` and ``steps`` of texts labelled good. Places on
    the path are tried from the most lenient on, and the path doesn't depend on
    labels, so only strata need a correction for multiple tests (Bonferroni).
    """
    growth = F.create_map(*(F.lit(x) for pair in PATH.items() for x in pair))
    # The strictest place on the path that keeps the text.
    place = F.array_max(F.transform("steps", lambda x: F.ceil(x["step"] / growth[x["measure"]])))
    counts = good.select("stratum", F.col("steps.measure").alias("measures"), place.alias("place")).groupBy("stratum", "measures", "place").count()
    whole = Window.partitionBy("stratum")
    above = whole.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    tried = counts.select(
        "stratum",
        "measures",
        "place",
        F.coalesce(F.sum("count").over(above), F.lit(0)).alias("rejected"),
        F.sum("count").over(whole).alias("good"),
    )
    n_tests = good.agg(F.count_distinct("stratum").alias("n_tests"))
    passed = tried.join(F.broadcast(n_tests)).where(binomial_tail(F.col("rejected"), F.col("good"), max_false_rejection) * F.col("n_tests") <= max_error)
    strictest = passed.groupBy("stratum", "measures").agg(F.min("place").alias("place"))
    cutoffs = F.transform("measures", lambda measure: (F.col("place") * growth[measure]).cast("int"))
    return strictest.select("stratum", F.map_from_arrays("measures", cutoffs).alias("cutoffs"))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    label_column: str = "quality",
    **risk: float,
) -> DataFrame:
    """Per row of ``docs`` its id, ``measures``, the measures ``rejected_by``, ``base_failed`` and ``kept``.

    ``labels`` gives good texts the label 1, by id. A text fails outright with
    fewer than 50 words or when more than half of its words are repeated;
    otherwise it is kept unless a measure lies above its stratum's cutoff.

    A NULL stratum is a stratum of its own. Without (enough) labels nothing but
    the outright rule rejects. Labels that are NULL or of unknown ids don't
    count; ids labelled several times count once if any label is 1.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stratum = F.coalesce(F.concat(F.lit("="), F.col(stratum_column)), F.lit("")).alias("stratum")
    measured = docs.select(F.col(id_column).alias("id"), stratum, text_measures(F.col(text_column)).alias("measures"))
    # Read twice below; a checkpoint is small and saves measuring the texts again.
    measured = measured.withColumn("steps", _steps(F.col("measures"))).checkpoint()
    n_words, n_repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    failed = (n_words < LEAST_WORDS) | (n_repeated * 100 > n_words * MAX_REPEATED_PERCENT)
    good = labels.where(F.col(label_column) == 1).select(F.col(id_column).alias("id")).distinct()
    cutoffs = select_cutoffs(measured.where(~failed).select("id", "stratum", "steps").join(good, "id", "left_semi"), **risk)
    judged = measured.join(cutoffs, "stratum", "left")
    rejected = F.filter("steps", lambda x: F.coalesce(x["step"] > F.try_element_at(F.col("cutoffs"), x["measure"]), F.lit(False)))
    return judged.select(
        F.col("id").alias(id_column),
        "measures",
        rejected["measure"].alias("rejected_by"),
        failed.alias("base_failed"),
        (~failed & (F.size(rejected) == 0)).alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its counts, whether it fails outright, and whether the calibrated rules keep it."""
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"measures.{name}" for name in counts), "base_failed", "kept", "rejected_by")
