import random
from collections import Counter

from idlefunds.llm.spelling import group_variants, text_words


def edits(word, letters):
    """Every other word that is one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return near - {word}


def expected(words, min_length=6, min_count=5, ratio=5):
    vocabulary = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_length and n >= min_count}
    letters = set("".join(vocabulary))
    near = {w: [v for v in edits(w, letters) if v in vocabulary] for w in vocabulary}
    form = {w: min(near[w], key=lambda v: (-vocabulary[v], v), default=None) for w in vocabulary}
    form = {w: f if f and vocabulary[f] >= ratio * vocabulary[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), vocabulary.get(form[w])) for w, n in vocabulary.items()}


def made_up_words(seed, n_words):
    """Words over few letters, so that many are one letter apart, with very unequal counts."""
    rng = random.Random(seed)
    stems = ["".join(rng.choices("abé", k=rng.randrange(2, 9))) for _ in range(n_words)]
    return [w for w in stems for _ in range(int(1 / (rng.random() + 0.002)))]


def check(spark, words, **sizes):
    table = spark.createDataFrame([(w, 1) for w in words], "word string, form int").repartition(3)
    rows = group_variants(table, **sizes).collect()
    got = {r[0]: tuple(r)[1:] for r in rows}
    assert len(got) == len(rows)
    assert got == expected(words, **sizes)


def test_groups_agree_with_trying_every_edit(spark, monkeypatch):
    check(spark, made_up_words(1, 900) + [None, "", "a"])
    check(spark, made_up_words(2, 300), min_length=1, min_count=1, ratio=2)


def test_chains_of_forms_end_at_one_root(spark):
    chain = ["a" * (6 + i) for i in range(6)]
    check(spark, [w for i, w in enumerate(chain) for _ in range(2**i)], min_count=1, ratio=2)


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't SAY École×2 ÉCOLE_x"), (2, None), (3, "12 —"), (4, "")], "doc_id long, text string")
    rows = [(r.doc_id, r.word) for r in text_words(docs).collect()]
    assert rows == [(1, "don"), (1, "t"), (1, "say"), (1, "École×"), (1, "École"), (1, "x")]
    assert group_variants(text_words(docs.limit(0))).count() == 0
