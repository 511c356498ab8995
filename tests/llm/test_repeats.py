import hashlib
import random
from collections import Counter, defaultdict

from idlefunds.llm.repeats import document_repeats, remove_repeats


def expected(docs, window):
    """(id, bytes, bytes removed, runs removed, bytes kept) of every row, from all strings of ``window`` bytes."""
    order = lambda doc_id: float("inf") if doc_id is None else doc_id
    first = defaultdict(lambda: float("inf"))
    data = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    for doc_id, text in data:
        for i in range(len(text) - window + 1):
            first[text[i : i + window]] = min(first[text[i : i + window]], order(doc_id))
    rows = Counter()
    for doc_id, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if first[text[i : i + window]] < order(doc_id):
                gone[i : i + window] = b"\1" * window
        runs = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        rows[doc_id, len(text), sum(gone), runs, bytes(b for b, x in zip(text, gone, strict=True) if not x)] += 1
    return rows


def made_up_docs(seed):
    rng = random.Random(seed)
    make = lambda n: "".join(rng.choice("abcdefg é\n") for _ in range(n))
    passages = [make(n) for n in (49, 50, 51, 60, 75, 100, 400)]
    docs = [None, "", "short", "é" * 25, "é" * 26, "a" * 49, "a" * 50, "a" * 51, "a" * 400, "ab" * 200, passages[3], passages[3]]
    for _ in range(60):
        parts = [rng.choice((make(rng.randrange(80)), rng.choice(passages), rng.choice(passages)[rng.randrange(40) :])) for _ in range(rng.randrange(1, 7))]
        docs.append("".join(parts))
    rng.shuffle(docs)
    return [*enumerate(docs), (None, passages[-1]), (5, passages[-1]), (5, passages[-1])]


def test_removal_agrees_with_all_strings(spark):
    for seed, window in enumerate((50, 50, 12)):
        docs = made_up_docs(seed)
        table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, kept string").repartition(3)
        assert Counter(tuple(map(lambda x: bytes(x) if isinstance(x, bytearray) else x, r)) for r in remove_repeats(table, window=window).collect()) == expected(docs, window)
    assert remove_repeats(table.limit(0)).count() == 0


def test_a_text_longer_than_a_segment(spark):
    rng = random.Random(9)
    long = "".join(rng.choices("abcdefghij ", k=1_100_000))
    edge = 1 << 20
    docs = [(1, long[edge - 300 : edge + 200]), (2, long), (3, long[edge - 40 : edge + 70] + "\0" * 60), (4, "\0" * 70)]
    found = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert Counter((*r[:4], bytes(r.kept)) for r in found) == expected(docs, 50)


def test_query_on_the_small_tables(spark, data_root):
    folder = str(data_root / "odd")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    digests = Counter({(*row[:4], hashlib.sha256(row[4]).hexdigest()): n for row, n in expected(docs, 50).items()})
    assert Counter(tuple(r) for r in document_repeats(spark, folder).collect()) == digests
