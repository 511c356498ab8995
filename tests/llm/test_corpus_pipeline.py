"""All documents in this file, credentials included, are made up for the tests."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    n_before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder).checkpoint()
        assert result.columns == docs.columns, name
        n_after = result.count()
        assert 0.7 * n_before <= n_after <= n_before, name
        docs, n_before = result, n_after
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert mixed.columns == [*docs.columns, "taken"]
    assert 0 < mixed.count() <= n_before


def test_mixing_gives_each_document_back_once(spark):
    texts = ["one two three", "four five six", "seven eight nine ten"]
    rows = [(None, t, "a", 7) for t in texts] + [(1, t, None, 7) for t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    mixed = corpus_pipeline.mixed(spark, docs, "")
    got = [(r.doc_id, r.text, r.source) for r in mixed.collect()]
    assert len(set(got)) == len(got) and set(got) <= {r[:3] for r in rows}
    assert mixed.columns == ["doc_id", "text", "source", "taken"]
    assert corpus_pipeline.mixed(spark, docs.limit(0), "").count() == 0


def test_copies_benchmark_text_and_secrets_go(spark, tmp_path):
    rng = random.Random(4)
    words = {"en": "the and of house river walking under green small light".split(), "de": "der und das haus fluss gehen unter grün klein licht".split()}
    make = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice(("", "s", "en")) for _ in range(n))
    item = make("en", 30)
    docs = [(i, make(lang, 80), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 40)]
    docs += [(100, docs[0][1], "en", "s0"), (101, docs[1][1] + " ende", "de", "s1")]
    docs += [(102, f"{make('en', 20)} {item} {make('en', 20)}", "en", "s0")]
    docs += [(103, f"{make('en', 60)} password=abcdefghijklmnop1234", "en", "s0"), (None, make("en", 70), "en", None), (None, make("de", 70), None, "s1")]
    docs += [(104, None, "en", "s0"), (105, "", None, None)]
    table = [(i, t, lang, source, len(t or "")) for i, t, lang, source in docs]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ready = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in ready if r.doc_id is not None]
    assert len(ids) == len(set(ids)) > 20
    assert not {100, 101, 102, 104, 105} & set(ids)
    assert all("abcdefghijklmnop" not in r.text for r in ready)
