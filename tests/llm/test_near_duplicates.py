import random
import re
from collections import Counter
from pathlib import Path

from idlefunds.llm.components import connected_components
from idlefunds.llm.near_duplicates import document_components, keep_one_of_each, link_similar
from idlefunds.session import checkpoint_root


def shingles(text, size):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(docs, size, percent):
    """(id, number of shingles, smallest reachable id) of every row, by comparing all pairs."""
    sets = [shingles(text, size) for _, text in docs]
    group = list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return Counter((doc_id, len(sets[i]), least.get(root(i)) if sets[i] else doc_id) for i, (doc_id, _) in enumerate(docs))


def made_up_docs(seed):
    """Families of copies with more and more changed words, some near the limit."""
    rng = random.Random(seed)
    docs = [None, "", " \t\n", "One", "one ", "one two", "one  TWO", "a b c", "a b c d", "A b\nc d", "x " * 300, "x " * 3000]
    passage = [f"p{i}" for i in range(60)]
    for family in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice((8, 30, 120, 500)))]
        words = words + passage if family % 3 == 0 else words
        for _ in range(9):
            docs.append(" ".join(words))
            words = list(words)
            for _ in range(rng.choice((0, 1, 1, len(words) // 60 + 1))):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
    return [(i, text) for i, text in enumerate(docs)]


def test_components_agree_with_all_pairs(spark):
    for seed, (size, percent) in enumerate(((4, 85), (2, 50))):
        docs = [*made_up_docs(seed), (None, "one"), (None, "alone in the world"), (3, "One"), (20, made_up_docs(seed)[20][1])]
        table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, node string, n int")
        got = link_similar(table, shingle_words=size, min_percent=percent).collect()
        assert Counter(tuple(r) for r in got) == expected(docs, size, percent)


def test_copies_around_one_text_with_edits_of_their_own(spark):
    rng = random.Random(3)
    core = [f"w{i}" for i in range(150)]
    docs = []
    for i in range(150):
        words = list(core)
        for place in rng.sample(range(150), i % 7):
            words[place] = f"n{rng.randrange(10**6)}"
        docs.append((i + 1, " ".join(words)))
    rng.shuffle(docs)
    got = link_similar(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=4, min_percent=85).collect()
    assert Counter(tuple(r) for r in got) == expected(docs, 4, 85)


def test_little_of_the_texts_is_kept_on_disk(spark):
    rng = random.Random(5)
    docs = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(500))) for i in range(400)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    size = lambda: sum(p.stat().st_size for p in folder.rglob("part-*"))
    before = size()
    assert link_similar(table).where("component_id = doc_id").count() == len(docs)
    assert size() - before < sum(len(text) for _, text in docs) / 10


def test_one_of_each_group_stays(spark):
    docs = [*made_up_docs(7), (3, "One")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, component_id string")
    kept = keep_one_of_each(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({least for _, _, least in expected(docs, 5, 80)})
    assert keep_one_of_each(table.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    texts = ["one two three four five six", "a b c d e f g", "red green blue white black grey"]
    rows = [(i, text) for i in (None, 1) for text in texts] + [(None, "seven eight nine ten"), (1, "h i j k l m")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([*((text, 1) for text in texts), rows[-2][::-1], rows[-1][::-1]])


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(1000, 1200)] + [(1100, 3)]
    links = spark.createDataFrame([*chain, *hub, (5, 5), (160, 99)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 99 for i in range(100, 161)} | {i: 3 for i in (7, *range(1000, 1200))}


def test_query_on_the_small_tables(spark, data_root):
    folder = str(data_root / "odd")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert Counter(tuple(r) for r in document_components(spark, folder).collect()) == expected(docs, 4, 85)
