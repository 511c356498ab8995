"""Encodes texts into the ids of a SentencePiece model and back, segmenting each distinct marked word once.

SentencePiece marks white space with ``▁``. Where no piece of the vocabulary
holds a marker after another character, no piece can reach from one marked word
into the next, so words are segmented independently of their neighbours. Each
block of texts is cut into marked words, the library encodes and decodes every
distinct one once, and the texts' ids are put together by position.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlefunds.llm.texts import block_by_block, read_table, text_bytes

MARKER = "▁"
ENCODED = "struct<ids:array<int>,decoded:string>"
#: Texts are worked on in blocks of about this many bytes: larger ones repeat more words, smaller ones take less memory.
WORD_BLOCK_BYTES = 8 << 20
#: Text whose white space and characters a normaliser that changes anything would alter.
PROBE = "  \ufb01 \u2460  e\u0301 \uff21\u00a0b\tc "


@lru_cache(maxsize=2)
def load_model(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The processor of a serialised model, and whether marked words can be segmented one by one."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    inside = any(MARKER in processor.id_to_piece(i).lstrip(MARKER) for i in range(len(processor)))
    plain = processor.normalize(PROBE) == MARKER + PROBE.replace(" ", MARKER)
    return processor, plain and not inside


def _after_space(texts: pa.Array) -> pa.Array:
    """``texts`` with a space before each."""
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(empty, texts, space)


def marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' words, each with the white space before it, and the number of words before each text.

    A space is set before every text, as the library does, so each word starts with one.
    """
    data, offsets = text_bytes(_after_space(pc.replace_substring(texts, MARKER, " ")))
    space = data == ord(" ")
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1]] = True
    start = np.flatnonzero(begins)
    ends = np.append(start, len(data)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(data))
    return words, np.searchsorted(start, offsets)


def encode(texts: pa.Array, model: bytes) -> pa.Array:
    """Each text's ids and the text that they decode to, as the library gives them for the whole text."""
    processor, by_word = load_model(model)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not by_word or not len(texts):
        ids = processor.encode(texts.to_pylist(), num_threads=1) if len(texts) else []
        return pa.array([{"ids": i, "decoded": processor.decode(i)} for i in ids], pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))
    words, first = marked_words(texts)
    found = words.dictionary_encode()
    place = found.indices.to_numpy()
    # The library sets the first marker itself when it encodes and takes it away when it decodes.
    ids = processor.encode(pc.utf8_slice_codeunits(found.dictionary, 1).to_pylist(), num_threads=1)
    # A marker that ends a text is no word that the library would encode by itself.
    alone = processor.encode("a ")[len(processor.encode("a")) :]
    segmented = pa.array([word or alone for word in ids], pa.large_list(pa.int32()))
    sizes, flat = segmented.value_lengths().to_numpy(), segmented.values.to_numpy()
    decoded = _after_space(pa.array(processor.decode(ids), pa.large_string()))
    lengths = sizes[place]
    lengths[first[:-1][pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)]] = 0
    return pa.StructArray.from_arrays([_joined_ids(flat, sizes, lengths, place, first), _joined_texts(decoded, place, first)], ["ids", "decoded"])


def _joined_ids(flat: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, place: np.ndarray, first: np.ndarray) -> pa.Array:
    """One list per text of the ids of its words; ``place`` names each word's row of the distinct ones."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    origin = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)[place]
    ids = flat[np.repeat(origin - ends[:-1], lengths) + np.arange(ends[-1])]
    return pa.ListArray.from_arrays(pa.array(ends[first].astype(np.int32)), pa.array(ids))


def _joined_texts(decoded: pa.Array, place: np.ndarray, first: np.ndarray) -> pa.Array:
    """One text per row from its decoded words, without the space before the first."""
    data, ends = text_bytes(decoded.take(pa.array(place)))
    texts = pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(ends[first].astype(np.int64)), pa.py_buffer(data))
    return pc.utf8_slice_codeunits(texts, 1).cast(pa.string())


def encode_texts(docs: DataFrame, model: bytes, text_column: str = "text", into: str = "pieces") -> DataFrame:
    """``docs`` with a struct column ``into`` (replacing one of that name): ``ids`` of each text and the text ``decoded`` from them.

    ``model`` is the content of a SentencePiece model file; it travels with the
    job, so executors need no copy. Neither begin nor end ids are set. Rows stay
    one to one; a NULL text counts as empty and has no ids. Texts are worked on
    in blocks of a few MB, a longer text by itself; time grows with its length,
    memory takes about 30 times its size. A vocabulary or normaliser by which a
    piece could reach into the next word makes the library encode whole texts.
    """
    work = F.arrow_udf(lambda texts: block_by_block(lambda block: encode(block, model), WORD_BLOCK_BYTES)(texts), ENCODED)
    return docs.withColumn(into, work(F.col(text_column)))


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file ``name`` of ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str, model: bytes | None = None) -> DataFrame:
    """Per document: the number of its ids, a digest of them, and one of the text they decode to."""
    docs = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), model or read_model())
    return docs.select(
        "doc_id",
        F.size("pieces.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("pieces.ids", ","), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )
