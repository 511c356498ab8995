import tracemalloc

import numpy as np
import pyarrow as pa

from idlefunds.llm.languages import FEATURES, count_grams, document_languages, identify_languages, keep_identified, pack_counts, train, unpack_counts

TEXTS = {
    "en": ["the cat and the dog went to the house with the others", "that was not what they had thought of it", "there is nothing in the world like this"],
    "fr": ["le chat et le chien sont dans la maison avec les autres", "ce n'était pas ce que nous avions pensé", "il n'y a rien dans le monde comme ça"],
}
ODD = [None, "", "123 !?", "Ж" * 40, "the and of", "le la les " * 20_000]


def test_odd_rows_and_clashing_columns(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([(t, lang) for lang, ts in TEXTS.items() for t in ts * 2])]
    labelled = spark.createDataFrame([*rows, (90, "no label", None), (91, None, "en")], "doc_id long, text string, lang string")
    model = train(labelled, "doc_id", "text", "lang")
    assert set(model.languages) == {"en", "fr"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, identified string")
    got = [r.identified for r in identify_languages(docs, model).collect()]
    assert [(r.language, r.score, r.accepted) for r in got[:3]] == [("und", 0, False)] * 3
    assert not got[3].accepted and got[3].language in ("en", "fr")
    assert [r.language for r in got[4:]] == ["en", "fr"]
    assert all(0 <= r.score <= 1 for r in got)
    none = train(labelled.limit(0), "doc_id", "text", "lang")
    assert {r.identified.language for r in identify_languages(docs, none).collect()} == {"und"}


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = document_languages(spark, folder).where("held_out").join(docs, "doc_id").where("lang is not null and text is not null").collect()
    assert len(rows) > 100
    right = sum(r.lang == r.lang_pred for r in rows) / len(rows)
    assert right >= 0.97, right


def test_clean_documents_are_kept(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    kept = keep_identified(docs)
    assert kept.columns == docs.columns
    assert kept.count() >= 0.99 * docs.count()


def test_counting_n_grams_takes_little_memory_for_long_texts():
    texts = pa.array([None, "the cat and the dog went home " * 100_000, "", "le chat"])
    tracemalloc.start()
    counts = count_grams(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32e6
    assert (counts.sum(axis=1) > 0).tolist() == [False, True, False, True]


def test_n_grams_are_the_same_wherever_texts_are_cut():
    texts = pa.array([*ODD[:5], "a", "", "été, l'hiver", *TEXTS["fr"]])
    whole = count_grams(texts)
    for size in (1, 2, 3, 7, 64):
        assert np.array_equal(count_grams(texts, piece_bytes=size), whole)
    assert np.array_equal(count_grams(texts[5:8]), whole[5:8])


def test_counts_are_small_on_their_way_to_the_driver():
    texts = pa.array([*ODD, *TEXTS["en"], *TEXTS["fr"]], pa.string())
    packed = pack_counts(texts)
    assert (unpack_counts(pa.chunked_array([packed])) == count_grams(texts)).all()
    assert packed.nbytes < len(texts) * FEATURES * 4 / 10
    assert unpack_counts(pa.chunked_array([], pa.binary())).shape == (0, FEATURES)
