"""Benchmark decontamination: find benchmark passages in training text with suffix arrays.

Each task turns a block of documents into one array of word numbers and sorts
its suffixes by their first words. Every benchmark suffix is then looked up by
binary search, which gives all places where its first words stand verbatim.
Neighbouring places on one diagonal join into the longest verbatim match.

The benchmark is what is searched for, so each task needs it whole: it is sent
to the tasks in blocks of bounded size (:data:`ITEM_BLOCK_BYTES`), one search
over the documents for each block. Text is never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idlefunds.llm.texts import (
    ALPHANUMERIC,
    LOWER,
    block_by_block,
    find_words,
    lists,
    prefix_hashes,
    read_table,
    span_hashes,
    text_bytes,
)

#: A benchmark passage of so many words counts as copied; shorter items count whole.
WINDOW_WORDS = 13
#: Documents with at least this share of copied words are contaminated (one in so many).
COPIED_ONE_IN = 20
#: Benchmark text sent to the tasks at once.
ITEM_BLOCK_BYTES = 32 << 20

FOUND = (
    "struct<n_words:bigint, spans:array<struct<first:int,last:int>>, items:array<string>,"
    " matches:array<struct<item_id:string,doc_word:int,item_word:int,n_words:int>>>"
)


class Passages(NamedTuple):
    """Benchmark windows of one length: word numbers, and which items hold each window where."""

    words: np.ndarray  # one row per distinct window
    first: np.ndarray  # start of each window's places in the next two
    item: np.ndarray
    place: np.ndarray


class Benchmark(NamedTuple):
    vocabulary: np.ndarray  # sorted hashes of all words of the items
    item_ids: list[str | None]
    passages: list[Passages]


def index_items(item_ids: list[str | None], texts: pa.Array, window: int = WINDOW_WORDS) -> Benchmark:
    """All windows of ``window`` words of the items; an item with fewer words is one window."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    vocabulary, numbers = np.unique(span_hashes(prefix_hashes(data), words.start, words.end), return_inverse=True)
    lengths = np.diff(words.first)
    passages = []
    for length in np.unique(np.minimum(lengths[lengths > 0], window)):
        whole = np.flatnonzero(lengths >= window if length == window else lengths == length)
        item = np.repeat(whole, lengths[whole] - length + 1)
        place = np.concatenate([np.arange(n) for n in lengths[whole] - length + 1])
        rows = (numbers + 1)[(words.first[item] + place)[:, None] + np.arange(length)]
        distinct, which = np.unique(rows, axis=0, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        first = np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1))
        passages.append(Passages(distinct, first, item[order], place[order]))
    return Benchmark(vocabulary, item_ids, passages)


def sort_suffixes(numbers: np.ndarray, depth: int) -> np.ndarray:
    """Suffix array of ``numbers`` by prefix doubling, ordered by the first ``depth`` entries at least."""
    rank, known = numbers.astype(np.int64), 1
    while known < depth:
        following = np.zeros_like(rank)
        following[:-known] = rank[known:]
        rank = np.unique(rank * (rank.max() + 1) + following, return_inverse=True)[1].astype(np.int64) + 1
        known *= 2
    return np.argsort(rank, kind="stable")


def look_up(suffixes: np.ndarray, numbers: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (passage, place) where a passage's words stand in ``numbers``, by binary search in its suffix array."""
    numbers = np.concatenate([numbers, np.zeros(passages.shape[1], numbers.dtype)])
    open_, low, high = np.arange(len(passages)), np.zeros(len(passages), np.int64), np.full(len(passages), len(suffixes))
    for depth in range(passages.shape[1]):
        wanted = passages[open_, depth]
        bounds = []
        for side in (0, 1):  # first suffix whose next word is not below, then the first above
            left, right = low.copy(), high.copy()
            while (going := left < right).any():
                middle = (left + right) // 2
                word = numbers[suffixes[np.minimum(middle, len(suffixes) - 1)] + depth]
                below = going & (word < wanted + side)
                left, right = np.where(below, middle + 1, left), np.where(going & ~below, middle, right)
            bounds.append(left)
        left = bounds[0] < bounds[1]
        open_, low, high = open_[left], bounds[0][left], bounds[1][left]
    counts = high - low
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(open_, counts), suffixes[np.repeat(low, counts) + within]


def candidate_text(numbers: np.ndarray, shortest: int) -> np.ndarray:
    """Places of the runs of at least ``shortest`` benchmark words (and the 0 that ends each run).

    A passage can stand nowhere else, so only these suffixes are sorted.
    """
    known = np.concatenate([[False], numbers > 0, [False]])
    edges = np.flatnonzero(known[1:] != known[:-1])
    begin, end = edges[::2], edges[1::2]
    long = end - begin >= shortest
    change = np.zeros(len(numbers) + 2, np.int32)
    np.add.at(change, begin[long], 1)
    np.add.at(change, end[long] + 1, -1)
    return np.flatnonzero(np.cumsum(change)[: len(numbers)] > 0)


def search(texts: pa.Array, benchmark: Benchmark) -> pa.Array:
    """For each text its number of words, copied word spans, items found, and each item's longest match."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets, ALPHANUMERIC)
    hashes = span_hashes(prefix_hashes(data), words.start, words.end)
    places: list[tuple[np.ndarray, ...]] = []
    spans = np.zeros((len(words.start) + 1,), np.int64)
    if len(benchmark.vocabulary) and len(hashes):
        number = np.searchsorted(benchmark.vocabulary, hashes)
        number[number == len(benchmark.vocabulary)] = 0
        # One 0 after each text keeps matches within texts.
        numbers = np.zeros(len(hashes) + len(texts), np.int64)
        numbers[np.arange(len(hashes)) + words.text] = np.where(benchmark.vocabulary[number] == hashes, number + 1, 0)
        kept = candidate_text(numbers, min(p.words.shape[1] for p in benchmark.passages))
        if len(kept):
            suffixes = sort_suffixes(numbers[kept], max(p.words.shape[1] for p in benchmark.passages))
            starts = words.first[:-1] + np.arange(len(texts))
            for passages in benchmark.passages:
                which, place = look_up(suffixes, numbers[kept], passages.words)
                text = np.searchsorted(starts, kept[place], side="right") - 1
                word, length = kept[place] - text, passages.words.shape[1]
                np.add.at(spans, word, 1)
                np.add.at(spans, word + length, -1)
                counts = passages.first[which + 1] - passages.first[which]
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                held = np.repeat(passages.first[which], counts) + within
                text, word = np.repeat(text, counts), np.repeat(word, counts)
                places.append((text, passages.item[held], word - words.first[text], passages.place[held], np.full(len(text), length)))
    hit = np.cumsum(spans)[:-1] > 0
    before, after = np.concatenate([[False], hit[:-1]]), np.concatenate([hit[1:], [False]])
    edges = words.first[1:-1][(words.first[1:-1] > 0) & (words.first[1:-1] < len(hit))]
    before[edges], after[edges - 1] = False, False
    first, last = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
    owner = words.text[first]
    span = pa.StructArray.from_arrays(
        [pa.array(first - words.first[owner], pa.int32()), pa.array(last - words.first[owner], pa.int32())], ["first", "last"]
    )
    text, item, doc_word, item_word, length = longest_matches(places)
    ids = pa.array(benchmark.item_ids, pa.string()).take(pa.array(item))
    match = pa.StructArray.from_arrays(
        [ids, *(pa.array(x, pa.int32()) for x in (doc_word, item_word, length))],
        ["item_id", "doc_word", "item_word", "n_words"],
    )
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.first)), lists(span, owner, len(texts)), lists(ids, text, len(texts)), lists(match, text, len(texts))],
        ["n_words", "spans", "items", "matches"],
    )


def longest_matches(places: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Per text and item the longest run of consecutive windows, as text, item, both first words and length."""
    if not places:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    text, item, doc_word, item_word, length = (np.concatenate(x) for x in zip(*places, strict=True))
    order = np.lexsort((doc_word, doc_word - item_word, item, text))
    text, item, doc_word, item_word, length = (x[order] for x in (text, item, doc_word, item_word, length))
    goes_on = np.zeros(len(text), bool)
    goes_on[1:] = (np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(doc_word) == 1) & (np.diff(item_word) == 1)
    start = np.flatnonzero(~goes_on)
    n_words = np.diff(np.append(start, len(text))) - 1 + length[start]
    order = np.lexsort((doc_word[start], -n_words, item[start], text[start]))
    start, n_words = start[order], n_words[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(text[start]) != 0) | (np.diff(item[start]) != 0)
    start = start[new]
    return text[start], item[start], doc_word[start], item_word[start], n_words[new]


def benchmark_blocks(items: DataFrame, id_column: str, text_column: str, window: int, block_bytes: int) -> list:
    """The indexed benchmark as Spark broadcasts, each of about ``block_bytes`` of item text at most."""
    spark = items.sparkSession
    items = items.select(F.col(id_column).cast("string").alias("item_id"), F.col(text_column).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + total // block_bytes
    blocks = []
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).toArrow()
        texts = part["text"].combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
        blocks.append(spark.sparkContext.broadcast(index_items(part["item_id"].to_pylist(), texts, window)))
    return blocks


def _searcher(block):
    def found(texts: pa.Array) -> pa.Array:
        return block_by_block(lambda part: search(part, block.value))(texts)

    return F.arrow_udf(found, FOUND)


def _covered(spans: Column) -> Column:
    """Number of words inside at least one of the spans."""
    state = F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(-1).alias("until")),
        lambda acc, span: F.struct(
            (acc["words"] + F.greatest(F.lit(0), span["last"] - F.greatest(acc["until"], span["first"] - 1))).alias("words"),
            F.greatest(acc["until"], span["last"]).alias("until"),
        ),
    )
    return state["words"]


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    copied_one_in: int = COPIED_ONE_IN,
    block_bytes: int = ITEM_BLOCK_BYTES,
    into: str = "contamination",
) -> DataFrame:
    """``docs`` with a struct column ``into`` (replacing one of that name) about benchmark text in each document.

    Words are runs of letters, digits and non-ASCII characters, compared
    without regard to the case of A-Z. The struct holds ``n_words``,
    ``n_hit`` (words inside a copied window), ``item_ids`` (items with a copied
    window, sorted as text), ``matches`` (per item the longest verbatim match
    and where it starts) and ``contaminated``: whether at least one word in
    ``copied_one_in`` is copied.

    Rows stay one to one, repeated ones included. A NULL or empty text has no
    words and is clean; items without words are never found; items of equal id
    count as one and an item without id adds to ``n_hit`` only; an empty
    benchmark leaves every document clean.
    """
    blocks = benchmark_blocks(benchmark, item_id_column, item_text_column, window, block_bytes)
    for k, block in enumerate(blocks):
        docs = docs.withColumn(f"{into} {k}", _searcher(block)(F.col(text_column)))
    found = [F.col(f"`{into} {k}`") for k in range(len(blocks))]
    n_words, n_hit = found[0]["n_words"], _covered(F.flatten(F.array(*(x["spans"] for x in found))))
    items = F.flatten(F.array(*(x["items"] for x in found)))
    marks = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.array_compact(items))).alias("item_ids"),
        F.flatten(F.array(*(x["matches"] for x in found))).alias("matches"),
        ((n_hit > 0) & (n_hit * copied_one_in >= n_words)).alias("contaminated"),
    )
    return docs.withColumn(into, marks).drop(*(f"{into} {k}" for k in range(len(found))))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the contaminated ones, columns unchanged; ``options`` as in :func:`mark_contamination`."""
    marked = mark_contamination(docs, benchmark, into="contamination of this text", **options)
    return marked.where(~F.col("`contamination of this text`.contaminated")).drop("contamination of this text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words copied from the benchmark, the items found, and whether it is contaminated."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("contamination.item_ids", ","), 256).alias("items_sha256"),
        "contamination.contaminated",
        "contamination.matches",
    )
