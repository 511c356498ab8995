from collections import Counter, defaultdict

import pytest

from idlefunds.llm.mixing import document_mix, mix_sources, source_blocks


def expected_targets(sizes, weights=(1, 2, 3), most=3):
    """Share the total by weight, hold full sources at their limit, and share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        share = left / (sum(weight[s] for s in order if s not in full) or 1)
        over = {s for s in order if s not in full and weight[s] * share >= most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * share for s in order}
        full |= over


def check(rows, sources, texts, tolerance):
    sizes = Counter()
    for r in rows:
        assert r.size == len([w for w in (texts[r.doc_id] or "").translate({i: " " for i in range(9, 14)}).split(" ") if w])
        sizes[sources[r.doc_id]] += r.size
    targets, taken = expected_targets(sizes), defaultdict(int)
    for r in rows:
        source = sources[r.doc_id]
        assert r.source_size == sizes[source] and abs(r.target - targets[source]) < 1e-6 * max(1, targets[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= tolerance(target), (source, taken[source], target)


def test_odd_rows(spark):
    texts = [None, "", "  ", "one", *["w " * n for n in (5, 40, 400, 3000, 70, 20_000)]]
    sources = ["a", "b", None, "é", "a", None, "b", "z", "é", "b"]
    docs = spark.createDataFrame([(i, t, s, "x", 7) for i, (t, s) in enumerate(zip(texts, sources, strict=True))], "doc_id long, text string, source string, size string, shard int")
    for shard_words in (4_000_000, 5000):
        rows = mix_sources(docs, shard_words=shard_words).collect()
        assert len(rows) == len(texts)
        check(rows, sources, texts, lambda target: 40)
    assert mix_sources(docs.limit(0)).count() == 0
    assert {r.taken for r in mix_sources(docs.limit(2)).collect()} == {0}


@pytest.mark.parametrize("targets", [
    {"a": 53.0, "b": 24.0, "c": 23.0},
    {"a": 14.0, "b": 14.0, "c": 14.0, None: 14.0},
    {"a": 16.0, "b": 16.0, "c": 16.0, "d": 16.0, None: 16.0},
    {f"s{i:02}": 10.0 * (0.4 + i % 3) for i in range(40)},
    {f"s{i:02}": 10.0 * (0.6 + i % 4) for i in range(40)},
    {"a": 0.0, "b": 100_004.0, "c": 3.0},
    {},
])
def test_each_block_goes_to_the_highest_quotient(spark, targets):
    order = sorted(targets, key=lambda s: (s is None, s or ""))
    blocks = dict.fromkeys(order, 0)
    for _ in range(int(sum(targets.values()) / 10 + 0.5)):
        blocks[max(order, key=lambda s: targets[s] / (2 * blocks[s] + 1))] += 1
    table = spark.createDataFrame(list(targets.items()), "source string, target double")
    assert {r.source: r.blocks for r in source_blocks(table, block_words=10).collect()} == blocks


def test_query_on_the_small_tables(spark, data_root):
    folder = str(data_root / "odd")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_mix(spark, folder).collect()
    assert len(rows) == len(docs)
    check(rows, {k: r.source for k, r in docs.items()}, {k: r.text for k, r in docs.items()}, lambda target: 17 + 0.005 * target)
    again = mix_sources(spark.read.parquet(f"{folder}/documents.parquet").repartition(5, "n_chars")).collect()
    assert sorted(rows) == sorted(again)
