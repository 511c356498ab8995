import hashlib
import re

from idlefunds.llm.contamination import mark_contamination, remove_contaminated

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)


ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank"),
    (2, "Échec et mat, mon ami"),
    (10, "a a a a a a a a"),
    (3, ""),
    (4, None),
    (5, "the quick brown fox jumps high"),
]
TEXTS = [
    None,
    "",
    " ,;. ",
    "THE QUICK brown-fox... jumps over; the lazy dog near the river bank and home again",
    "quick brown fox jumps over the",
    "a a a a a a a",
    "b " * 400 + "a a a a a a a a a",
    "il dit échec et mat mon ami puis sort",
    "Échec et",
    "mat mon ami",
    "the quick brown fox jumps",
    "the quick brown fox jumps",
    "filler words " * 200 + "échec et mat mon ami the quick brown fox jumps over",
]


def test_marks_agree_with_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, contamination string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    for block_bytes in (1 << 20, 40):  # the second searches the benchmark in several blocks
        rows = mark_contamination(docs, items, window=5, block_bytes=block_bytes).collect()
        got = {r.doc_id: r.contamination for r in rows}
        assert len(rows) == len(TEXTS)
        for i, text in enumerate(TEXTS):
            assert (got[i].n_words, got[i].n_hit, got[i].item_ids, got[i].contaminated) == expected(text, ITEMS, 5), text


def test_reports_the_longest_match_and_its_place(spark):
    docs = spark.createDataFrame([("so the quick brown fox jumps over the lazy cat",)], "text string")
    items = spark.createDataFrame(ITEMS[:1], "item_id int, text string")
    [row] = mark_contamination(docs, items, window=4).collect()
    assert [tuple(m) for m in row.contamination.matches] == [("1", 1, 0, 8)]


def test_removal_keeps_clean_documents_and_columns(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    kept = remove_contaminated(docs, items, window=5)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(TEXTS) if not expected(t, ITEMS, 5)[3]}
    assert remove_contaminated(docs, items.limit(0)).count() == len(TEXTS)
    assert remove_contaminated(docs.limit(0), items).count() == 0


def test_query_on_the_small_tables(spark, data_root):
    from idlefunds.llm.contamination import benchmark_contamination

    folder = str(data_root / "odd")
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    windows = {}
    for item_id, text in items:
        item = words(text)
        for i in range(max(1, len(item) - 12) if item else 0):
            windows.setdefault(tuple(item[i : i + 13]), set()).add(str(item_id))
    assert all(len(w) == 13 for w in windows)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in benchmark_contamination(spark, folder).collect():
        doc, hit, found = words(texts[row.doc_id]), set(), set()
        for j in range(len(doc) - 12):
            if ids := windows.get(tuple(doc[j : j + 13])):
                hit.update(range(j, j + 13))
                found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(doc), len(hit), len(found), digest)
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(doc))
