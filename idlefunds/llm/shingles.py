"""Shingle sets of texts, and the parts of sets by which a similarity join finds near copies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlefunds.llm.texts import LOWER, NON_SPACE, find_words, in_blocks, mix, prefix_hashes, span_hashes, text_bytes

#: Parts of a set beyond those in which a linked one may differ: the least number of equal parts.
SPARE_PARTS = 4


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted within the text, and the offset where each text starts.

    Words are separated by white space and compared without regard to the case
    of A-Z. A text of fewer than ``size`` words has one shingle, all its words.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets, NON_SPACE)
    hashes = span_hashes(prefix_hashes(data), words.start, words.end)
    n_words = np.diff(words.first)
    shingles, owners, run = [], [], hashes
    for length in range(1, size + 1):
        if length > 1:
            run = mix(run[:-1] * np.uint64(3) + hashes[length - 1 :]) if len(run) else run
        if length < size:
            own = np.flatnonzero(n_words == length)
            shingles.append(run[words.first[own]])
            owners.append(own)
        else:
            whole = words.text[: len(run)] == words.text[length - 1 :][: len(run)]
            shingles.append(run[whole])
            owners.append(words.text[: len(run)][whole])
    token, owner = np.concatenate(shingles), np.concatenate(owners)
    order = np.argsort(token)
    order = order[np.argsort(owner[order].astype(np.int32), kind="stable")]
    token, owner = token[order], owner[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
    token, owner = token[new], owner[new]
    return token, np.searchsorted(owner, np.arange(len(texts) + 1))


def most_different(sizes: np.ndarray, percent: int) -> np.ndarray:
    """In how many shingles two linked sets differ at most, ``sizes`` being the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def set_parts(token: np.ndarray, first: np.ndarray, level: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the parts that each set is cut into on its ``level`` (below 0: none), the offset where each set starts, and its number of sure parts.

    A linked set has as many equal parts as there are sure ones, less one at most
    for each shingle in which the two differ.

    A shingle's hash names its part. There are :data:`SPARE_PARTS` more parts than
    shingles in which two linked sets of less than 2 ** (level + 1) shingles
    can differ, so at least as many parts are equal. Empty parts are left out
    unless so many are empty that only these might be equal. The lowest
    bit of a hash tells whether the level is odd.
    """
    sizes = np.diff(first)
    limit = most_different(2 * (2 ** (np.maximum(level, 0) + 1) - 1), percent)
    n_parts = np.where(level >= 0, limit + SPARE_PARTS, 0)
    ends = np.cumsum(n_parts)
    owner = np.repeat(np.arange(len(sizes)), np.where(n_parts > 0, sizes, 0))
    used = token[np.repeat(n_parts > 0, sizes)]
    part = (ends - n_parts)[owner] + ((used >> np.uint64(20)) % n_parts[owner].astype(np.uint64)).astype(np.int64)
    content = np.zeros(n_parts.sum(), np.uint64)
    np.add.at(content, part, mix(used + np.uint64(0x632BE59BD9B4E019)))
    filled = np.bincount(part, minlength=len(content)) > 0
    of_set = np.repeat(np.arange(len(sizes)), n_parts)
    n_filled = np.bincount(of_set[filled], minlength=len(sizes))
    shown = filled | (n_filled <= limit)[of_set]
    number = np.arange(len(content)) - (ends - n_parts)[of_set]
    hashes = mix(content + mix(number * 64 + level[of_set] + 1))
    hashes = hashes & ~np.uint64(1) | (level[of_set] & 1).astype(np.uint64)
    # Where empty parts are listed, a linked set with a few more filled ones doesn't list its own.
    sure = np.where(n_parts > 0, np.maximum(n_filled, limit + 1), 0)
    return hashes[shown], np.concatenate([[0], np.cumsum(np.bincount(of_set[shown], minlength=len(sizes)))]), sure


def set_digests(token: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set, 0 for empty ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(token + np.uint64(0x5851F42D4C957F2D)))])
    sizes = np.diff(first)
    return np.where(sizes > 0, mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)), 0)


def maybe_among(key: Column, keys: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` without nearly all whose ``key`` isn't in the one column of ``keys``, before a join moves them.

    A Bloom filter with one hash and 2**25 bits (4 MB at most) is sent to all
    tasks. With more keys it lets more rows pass, never fewer.
    """
    slot = F.pmod(F.xxhash64(F.col(keys.columns[0])), F.lit(1 << 25))
    bits = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket of bits")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits of bucket"))
    own = F.pmod(F.xxhash64(key), F.lit(1 << 25))
    position = F.bitmap_bit_position(own).cast("int")
    byte = F.conv(F.hex(F.substring("bits of bucket", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = rows.withColumn("bucket of bits", F.bitmap_bucket_number(own)).join(F.broadcast(bits), "bucket of bits")
    return joined.where(F.getbit(byte, position % 8) == 1).drop("bucket of bits", "bits of bucket")
