"""Language identification by nearest centroid.

Texts become vectors of hashed letter n-grams, weighted by how rare each n-gram
is (TF-IDF) and scaled to length 1. Each language has several centroids, found
by clustering its labelled texts, since a language is written in more than one
way (prose, tables, capitals). A text gets the language of the centroid with
the largest cosine; one that lies far from all centroids is rejected.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idlefunds.llm.texts import in_blocks, mix, read_table, text_bytes

#: Hashed n-gram features.
FEATURES = 1 << 12
#: Lengths of the n-grams, in bytes of the lower-case text.
GRAMS = (1, 2, 3, 4)
#: Labelled texts of each language used for training, at most about; the model is fitted on the Spark driver.
SAMPLE_PER_LANGUAGE = 600
CENTROIDS_PER_LANGUAGE = 4
#: Texts whose cosine is below this share of the least that training texts of the language reach are rejected.
REJECT_BELOW = 0.5
#: Name for texts without a language.
UNDETERMINED = "und"

_BYTES = np.arange(256)
#: Letters and bytes of non-ASCII characters keep their value, all else is a gap.
_LETTERS = np.where((_BYTES >= 128) | ((_BYTES >= 97) & (_BYTES <= 122)), _BYTES, 32).astype(np.uint64)


def count_grams(texts: pa.Array, piece_bytes: int = 1 << 18) -> np.ndarray:
    """Counts of each hashed n-gram, one row per text; memory beside the counts is bounded, since bytes are taken in pieces."""
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    counts = np.zeros((len(texts), FEATURES), np.int32)
    for begin in range(0, len(data), piece_bytes):
        # N-grams that begin in this piece may end in the next.
        end = min(begin + piece_bytes, len(data))
        letters = _LETTERS[data[begin : end + max(GRAMS) - 1]]
        first, last = np.searchsorted(offsets, [begin, end - 1], side="right") - 1
        text = np.searchsorted(offsets, np.arange(begin, begin + len(letters)), side="right") - 1 - first
        gram = np.zeros(len(letters), np.uint64)
        for size in range(1, max(GRAMS) + 1):
            n = min(end - begin, len(letters) - size + 1)
            if n <= 0:
                break
            ends = slice(size - 1, size - 1 + n)
            gram = (gram[:n] << np.uint64(8)) | letters[ends]
            if size in GRAMS:
                # Within one text, and not in a gap between words.
                whole = (text[:n] == text[ends]) & ~((letters[:n] == 32) & (letters[ends] == 32))
                feature = ((gram[whole] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 12)).astype(np.int64)
                found = np.bincount(text[:n][whole] * FEATURES + feature, minlength=(last - first + 1) * FEATURES)
                counts[first : last + 1] += found.reshape(-1, FEATURES)
    return counts


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1 (0 for texts without n-grams)."""
    vectors = np.sqrt(counts, dtype=np.float32)
    vectors *= idf
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None], 1e-12)
    return vectors


class LanguageModel(NamedTuple):
    idf: np.ndarray
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    least: np.ndarray  # cosine below which a text is rejected, by centroid


def cluster(vectors: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """Centres of length 1 of ``n`` groups by cosine; each new first centre is the vector farthest from the others."""
    centres = [vectors.mean(axis=0)]
    while len(centres) < min(n, len(vectors)):
        centres.append(vectors[np.argmin((vectors @ np.array(centres).T).max(axis=1))])
    centres = np.array(centres)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.array([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit(counts: np.ndarray, languages: np.ndarray, centroids: int = CENTROIDS_PER_LANGUAGE, reject_below: float = REJECT_BELOW) -> LanguageModel:
    """Fit the model to n-gram counts of labelled texts."""
    idf = (np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 0.1).astype(np.float32)
    vectors = weigh(counts, idf)
    names, centres, least = [], [], []
    for language in np.unique(languages):
        own = vectors[languages == language]
        found = cluster(own, centroids)
        near = (own @ found.T).max(axis=1)
        names += [str(language)] * len(found)
        centres.append(found)
        least += [reject_below * float(near.min())] * len(found)
    return LanguageModel(idf, names, np.concatenate(centres) if centres else np.zeros((0, FEATURES)), np.array(least))


def train(labelled: DataFrame, id_column: str, text_column: str, label_column: str, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on about ``sample`` texts of each language, chosen by a hash of the id.

    Rows without label or letters are left out. The bound holds whatever the
    size of the corpus; it limits only what the model learns from, while every
    text is classified whole.
    """
    labelled = labelled.where(F.col(label_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    # One row for each language, so the texts needn't move.
    sizes = labelled.groupBy(F.col(label_column).alias("label")).count()
    share = (F.xxhash64(F.col(id_column)).bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)).alias("share")
    drawn = labelled.select(F.col(label_column).alias("label"), F.col(text_column).alias("text"), share).join(F.broadcast(sizes), "label")
    drawn = drawn.where(F.col("share") * F.col("count") < sample)
    counts = F.arrow_udf(lambda texts: pack_counts(texts), "binary")
    rows = drawn.select("label", counts("text").alias("counts")).toArrow()
    order = np.lexsort((mix(np.arange(len(rows))), np.array(rows["label"].to_pylist(), dtype=str)))
    return fit(unpack_counts(rows["counts"])[order], np.array(rows["label"].to_pylist(), dtype=str)[order])


def _parts(texts: pa.Array):
    """Blocks of few enough texts for a dense count table."""
    for block in in_blocks(texts):
        for start in range(0, len(block), 1024):
            yield block.slice(start, 1024)


def pack_counts(texts: pa.Array) -> pa.Array:
    """Each text's n-gram counts, compressed: most are 0, and all of them pass through the Spark driver's memory."""
    return pa.array([zlib.compress(row.tobytes(), 1) for part in _parts(texts) for row in count_grams(part)], pa.binary())


def unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    """The counts that :func:`pack_counts` compressed, one row per text."""
    counts = np.zeros((len(packed), FEATURES), np.int32)
    for row, own in zip(counts, packed, strict=True):
        row[:] = np.frombuffer(zlib.decompress(own.as_py()), np.int32)
    return counts


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))


def predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """For each text its language, the cosine to the nearest centroid, and whether that is near enough."""
    languages, scores, accepted = [], [], []
    for part in _parts(texts):
        if not len(model.languages):
            languages += [UNDETERMINED] * len(part)
            scores.append(np.zeros(len(part)))
            accepted.append(np.zeros(len(part), bool))
            continue
        cosines = weigh(count_grams(part), model.idf) @ model.centroids.T.astype(np.float32)
        best, letters = np.argmax(cosines, axis=1), _has_letter(part)
        score = np.where(letters, np.clip(cosines[np.arange(len(part)), best], 0, 1), 0)
        languages += [model.languages[k] if known else UNDETERMINED for k, known in zip(best, letters, strict=True)]
        scores.append(score)
        accepted.append(letters & (score >= model.least[best]))
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    return pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()), pa.array(join(scores, float)), pa.array(join(accepted, bool))], ["language", "score", "accepted"]
    )


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text", into: str = "identified") -> DataFrame:
    """``docs`` with a struct column ``into`` (replacing one of that name): ``language``, ``score`` and ``accepted``.

    Rows stay one to one. A text that is NULL, empty or without letters is
    ``und`` with score 0 and isn't accepted; nor is one that lies far from all
    centroids, though it still gets the nearest language. Of equally near
    centroids the first language by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    udf = F.arrow_udf(lambda texts: predict(texts, shared.value), "struct<language:string,score:double,accepted:boolean>")
    return docs.withColumn(into, udf(F.col(text_column)))


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of the ids whose labels are kept from training."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def keep_identified(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> DataFrame:
    """``docs`` whose language can be told, with a model learnt from their own labels; columns unchanged."""
    model = train(docs.where(~held_out(id_column)), id_column, text_column, label_column)
    marked = identify_languages(docs, model, text_column, into="language of this text")
    return marked.where(F.col("`language of this text`.accepted")).drop("language of this text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, told from its text by a model that four fifths of the labels trained."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out()), "doc_id", "text", "lang")
    marked = identify_languages(docs.select("doc_id", "text"), model)
    return marked.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("identified.language").alias("lang_pred"),
        "identified.score",
        "identified.accepted",
    )
