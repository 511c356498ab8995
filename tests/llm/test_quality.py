import math
import re
from collections import Counter

from pyspark.sql import functions as F

from idlefunds.llm.quality import binomial_tail, document_quality, judge_quality, select_cutoffs, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


TEXTS = [None, "", " \n\t", "a", "a a", "a a a a", "x y z\nx y z\n \nx y z", "é# *b\x0b$c\x1c d%&|<>", "one two three " * 4000, " lead\ntrail ", "a b c d a b c", "\r\na\r\nb\r\na\r\n"]


def test_measures_agree_with_brute_force(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    for i, m in docs.select("id", text_measures(F.col("text"))).collect():
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == expected(TEXTS[i]), TEXTS[i]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1, 0.3), (0, 100, 0.05), (2, 100, 0.05), (7, 400, 0.05), (150, 4000, 0.05), (3, 3, 0.05), (900, 20_000, 0.05)]
    rows = spark.createDataFrame([c[:2] for c in cases if c[2] == 0.05], "k long, n long")
    for k, n, got in rows.select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.05)).collect():
        logs = [math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(0.05) + (n - j) * math.log(0.95) for j in range(k + 1)]
        want = 1 if k >= n * 0.05 else math.fsum(map(math.exp, logs))
        assert math.isclose(got, want, rel_tol=1e-7), (k, n)


def test_cutoffs_follow_the_labels(spark):
    """Of 4,000 good texts one in a thousand has step 30, the others at most 5; a small stratum gives no cutoff."""
    step = F.when(F.col("id") % 1000 == 0, 30).otherwise(F.col("id") % 6).cast("int")
    good = spark.range(4020).select(
        F.when(F.col("id") < 4000, "=a").otherwise("=b").alias("stratum"), F.array(F.struct(F.lit("symbols").alias("measure"), step.alias("step"))).alias("steps")
    )
    got = {r.stratum: r.cutoffs for r in select_cutoffs(good, 0.02, 0.05).collect()}
    assert got == {"=a": {"symbols": 5}}


def test_few_hundred_labels_suffice_in_each_stratum(spark):
    """All measures share one risk: 217 good texts give a cutoff in each of four strata, 216 don't."""
    steps = F.array(*(F.struct(F.lit(name).alias("measure"), F.lit(step).alias("step")) for name, step in (("symbols", 2), ("capitals", 4))))
    good = spark.range(4 * 217 - 1).select((F.col("id") % 4).cast("string").alias("stratum"), steps.alias("steps"))
    got = {r.stratum: r.cutoffs for r in select_cutoffs(good, 0.02, 0.05).collect()}
    assert got == dict.fromkeys("012", {"symbols": 2, "capitals": 6})


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, kept string")
    labels = spark.createDataFrame([(3, 1), (3, 1), (4, None), (None, 1), (99, 1)], "doc_id long, quality int")
    rows = judge_quality(docs, labels).collect()
    assert len(rows) == len(TEXTS) and all(r.base_failed and not r.kept for r in rows)
    assert judge_quality(docs.limit(0), labels.limit(0)).count() == 0
    fine = docs.select("doc_id", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda x: F.concat(F.lit("w"), x)), " ").alias("text"), "lang")
    assert all(r.kept for r in judge_quality(fine, labels.limit(0)).collect())


def test_query_on_the_small_tables(spark, data_root):
    folder = str(data_root / "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_quality(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_good_documents_are_kept_and_bad_ones_found(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    judged = document_quality(spark, folder).where("not base_failed").join(labels, "doc_id")
    judged = judged.join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    kept = F.avg(F.col("kept").cast("int")).alias("kept")
    rows = {r.quality: r for r in judged.groupBy("quality").agg(kept).collect()}
    assert rows[1].kept >= 0.98
    assert rows[0].kept <= 0.1
    assert all(r.kept <= 0.5 for r in judged.where("quality = 0").groupBy("lang").agg(kept).collect())
