"""Arrow and numpy helpers shared by the text operators: words, word hashes and packed results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Texts are worked on in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 4 << 20
#: Spark's setting by which a query deletes its shuffle files when it ends.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_BYTES = np.arange(256)
#: Letters A-Z lower-cased, every other byte as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: ASCII digits and letters and every byte of a non-ASCII character.
ALPHANUMERIC = (_BYTES >= 128) | np.isin(_BYTES, [*range(48, 58), *range(65, 91), *range(97, 123)])
#: Everything but space and the control characters tab to carriage return.
NON_SPACE = ~np.isin(_BYTES, [32, *range(9, 14)])

_RADIX = 0x9E3779B97F4A7C15 | 1
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows``, computed and written to the checkpoint folder; the shuffle files that this took are deleted at once.

    By default Spark deletes a step's shuffle files only some time after the
    driver's JVM has collected garbage, often steps later. A job of many steps
    would hold most of them on disk. Collecting garbage releases older
    checkpoints and shuffles of other steps.
    """
    spark = rows.sparkSession
    spark.sparkContext._jvm.System.gc()
    before = spark.conf.get(DELETE_SHUFFLES, None)
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        # A frame keeps the setting that it was made under.
        rows = rows.select("*")
    finally:
        if before is None:
            spark.conf.unset(DELETE_SHUFFLES)
        else:
            spark.conf.set(DELETE_SHUFFLES, before)
    return rows.checkpoint()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257))


@lru_cache(maxsize=4)
def _powers(base: int, log_length: int) -> np.ndarray:
    powers = np.full(1 << log_length, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the rolling hash's radix (or of its inverse) modulo 2**64."""
    return _powers(_RADIX_INVERSE if inverse else _RADIX, max(12, int(n).bit_length()))[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hash of ``data`` before each byte and after the last; see :func:`span_hashes`."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans from ``start`` to ``end``, wherever the spans lie."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix), inverse=True)[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes one after another, and the offset where each text starts (and the last ends)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """``texts`` cut into runs of whole texts of about ``block_bytes`` (a longer text stands alone)."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def block_by_block(work: Callable[[pa.Array], pa.Array], block_bytes: int = BLOCK_BYTES) -> Callable[[pa.Array], pa.Array]:
    """``work`` on one column of texts, called block by block so that its memory stays bounded."""

    def call(texts: pa.Array) -> pa.Array:
        parts = [work(block) for block in in_blocks(texts, block_bytes)]
        return pa.concat_arrays(parts) if parts else work(texts)

    return call


class Words(NamedTuple):
    """Words of several texts, in order."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # number of words before each text, and of all words


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The maximal runs of ``word_bytes`` within each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins, finishes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    finishes[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    first = np.searchsorted(start, offsets)
    return Words(np.repeat(np.arange(len(offsets) - 1), np.diff(first)), start, end, first)


def lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.Array:
    """One list per row of ``n`` from ``values`` sorted by ``owner``, the row each belongs to."""
    offsets = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)
