import hashlib
import random

import pyarrow as pa
import pytest
import sentencepiece

from idlefunds.llm.pieces import document_pieces, encode, encode_texts, read_model

TEXTS = [
    None,
    "",
    " ",
    "   ",
    "a",
    " a  b   c ",
    "▁",
    "a▁b▁",
    "line\nline\r\n\tend ",
    "\x00 \x00x",
    "<s> </s> <unk> <0x41>",
    "ﬁ ① é Ａ x　y",
    "😀 𝒳😀​ �",
    "x" * 3000 + " " * 50 + "y",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())


def made_up_texts(seed):
    rng = random.Random(seed)
    parts = ["the", "ing", "ción", "é", "▁", " ", "  ", "\n", ".", "Über", "don't", "12", "😀", "\t", "中文"]
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400)]


def test_ids_and_texts_are_those_of_the_library(library):
    texts = TEXTS + made_up_texts(1)
    rows = encode(pa.array(texts), read_model()).to_pylist()
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode(text or "")
        assert row == {"ids": ids, "decoded": library.decode(ids)}, text


def test_a_piece_that_spans_words_makes_whole_texts_be_encoded(library, monkeypatch):
    monkeypatch.setattr("idlefunds.llm.pieces.load_model", lambda model: (library, False))
    rows = encode(pa.array(TEXTS), b"").to_pylist()
    assert [r["ids"] for r in rows] == [library.encode(t or "") for t in TEXTS]


def test_rows_stay_one_to_one(spark, library):
    docs = spark.createDataFrame([(i % 3, t, "x") for i, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string, pieces string")
    rows = encode_texts(docs, read_model()).collect()
    assert sorted((r.text or "", r.pieces.ids) for r in rows) == sorted((t or "", library.encode(t or "")) for t in TEXTS + TEXTS)
    assert encode_texts(docs.limit(0), read_model()).count() == 0


def test_query_on_the_small_tables(spark, data_root, library):
    folder = str(data_root / "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_pieces(spark, folder).collect()
    assert len(rows) == len(texts)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in rows:
        ids = library.encode(texts[row.doc_id])
        assert tuple(row)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
