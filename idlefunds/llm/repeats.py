"""Removal of text that an earlier document holds, by prefix-free parsing.

A rolling hash over every text picks trigger places: of all short strings
inside a window, the one with the smallest hash. All windows with one trigger
make a phrase, and neighbouring phrases overlap so that each window lies whole
in one. Which trigger a window gets depends on its own bytes alone, so equal
windows end up in phrases with an equal trigger, wherever they stand.

Triggers are looked for in all texts first. Only phrases whose trigger stands
in several documents form the dictionary. A suffix array of each piece of it
puts the windows in alphabetical order, and the parse, which tells where phrases
stand, orders equal windows by document: the first of them is the one to keep.
The parse is cheap to repeat and carries the findings back to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlefunds.llm.texts import in_blocks, mix, prefix_hashes, read_table, span_hashes, text_bytes

#: Bytes that must recur for text to count as repeated.
WINDOW_BYTES = 50
#: Bytes of a trigger.
TRIGGER_BYTES = 24
#: Size of the filter of recurring triggers that all tasks get (16 MB). A fuller filter lets more phrases pass, never fewer.
FILTER_BITS = 1 << 27
#: Text from which one part of the triggers, or of the dictionary, is drawn.
PART_BYTES = 16 << 20
#: Pieces of a part of the dictionary, sorted one after another to save memory.
PIECES = 16
#: Text parsed at once. Parsing needs about a hundred times as much memory.
BLOCK_BYTES = 1 << 20
#: Stands for a missing id, which counts as the last.
NO_ID = (1 << 63) - 1


class Phrases(NamedTuple):
    """Phrases of several texts, in order; each holds the windows that start from ``start`` to ``last``."""

    text: np.ndarray
    start: np.ndarray
    last: np.ndarray
    trigger: np.ndarray
    digest: np.ndarray


def parse_segment(data: np.ndarray, offsets: np.ndarray, window: int) -> Phrases:
    """Cut texts into phrases; a text shorter than a window has none."""
    trigger = min(TRIGGER_BYTES, window)
    n = len(data) - window + 1
    if n <= 0:
        return Phrases(*(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64)))
    prefix = prefix_hashes(data)
    places = np.arange(len(data) - trigger + 1)
    hashes = span_hashes(prefix, places, places + trigger)
    # Smallest hash within reach, and where it stands: the place takes the lower half of the number.
    best = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width, wanted = 1, window - trigger + 1
    while width < wanted:
        step = min(width, wanted - width)
        best, width = np.minimum(best[:-step], best[step:]), width + step
    chosen = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts, ends = offsets[:-1], offsets[1:] - window + 1
    whole = ends > starts
    inside = np.zeros(n + 1, np.int32)
    np.add.at(inside, starts[whole], 1)
    np.add.at(inside, ends[whole], -1)
    inside = np.cumsum(inside)[:-1] > 0
    new, over = inside.copy(), inside.copy()
    changes = chosen[1:] != chosen[:-1]
    new[1:] &= changes | ~inside[:-1]
    over[:-1] &= changes | ~inside[1:]
    start, last = np.flatnonzero(new), np.flatnonzero(over)
    text = np.searchsorted(offsets, start, side="right") - 1
    return Phrases(text, start, last, mix(hashes[chosen[start]] + np.uint64(1)), span_hashes(prefix, start, last + window))


def parse(data: np.ndarray, offsets: np.ndarray, window: int) -> Iterator[Phrases]:
    """The phrases of a block of texts, segment by segment.

    Only a text that fills a block by itself has several segments. They begin at
    fixed places of the text and share no window, so each pass cuts it alike.
    """
    if len(data) <= BLOCK_BYTES:
        yield parse_segment(data, offsets, window)
        return
    for begin in range(0, len(data) - window + 1, BLOCK_BYTES):
        part = data[begin : begin + BLOCK_BYTES + window - 1]
        phrases = parse_segment(part, np.array([0, len(part)]), window)
        owner = np.searchsorted(offsets, phrases.start + begin, side="right") - 1
        yield phrases._replace(text=owner, start=phrases.start + begin, last=phrases.last + begin)


def power_of_two(least: int) -> int:
    return 1 << max(0, int(least - 1).bit_length())


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of an ordered array, and where the run of each begins (and the last ends)."""
    values, begins = np.unique(ordered, return_index=True)
    return values, np.append(begins, len(ordered))


def recurring_triggers(docs: DataFrame, window: int, parts: int) -> np.ndarray:
    """Filter of the triggers that stand in two rows or more, as packed bits by the leading bits of the trigger."""
    part_bits, slice_bits = parts.bit_length() - 1, (FILTER_BITS // parts).bit_length() - 1

    def list_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (block for batch in batches for block in in_blocks(batch.column(0), BLOCK_BYTES))
        for phrases in (phrases for block in texts for phrases in parse(*text_bytes(block), window)):
            order = np.argsort(phrases.trigger, kind="stable")
            trigger, text = phrases.trigger[order], phrases.text[order]
            # Two rows with a trigger are enough to tell that it recurs.
            new = np.ones(len(trigger), bool)
            new[1:] = trigger[1:] != trigger[:-1]
            group = np.cumsum(new) - 1
            second = np.zeros(len(trigger), bool)
            second[1:] = ~new[1:] & (text[1:] != text[:-1])
            twice = np.unique(group[second])
            trigger = np.sort(np.concatenate([trigger[new], trigger[new][twice]]))
            # The leading bits are the part's number; as parts grow in number with the corpus, 32 more tell a part's triggers apart.
            part = (trigger >> np.uint64(64 - part_bits)).astype(np.int64) if part_bits else np.zeros(len(trigger), np.int64)
            rest = ((trigger << np.uint64(part_bits)) >> np.uint64(32)).astype(np.uint32)
            held, edges = runs(part)
            packed = [rest[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.record_batch([pa.array(held, pa.int32()), pa.array(packed, pa.binary())], ["part", "packed"])

    def find_recurring(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for batch in batches for x in batch.column("packed")]))
        bits = np.zeros(1 << slice_bits, bool)
        bits[(rest[1:][rest[1:] == rest[:-1]] >> np.uint32(32 - slice_bits)).astype(np.int64)] = True
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["part", "packed"])

    schema = "part int, packed binary"
    found = docs.select("text").mapInArrow(list_triggers, schema).groupBy("part").applyInArrow(find_recurring, schema)
    bits = np.zeros((parts, (1 << slice_bits) // 8), np.uint8)
    for row in found.toLocalIterator():  # FILTER_BITS in all
        bits[row["part"]] = np.frombuffer(row["packed"], np.uint8)
    return bits.ravel()


def passes(trigger: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = (trigger >> np.uint64(64 - (FILTER_BITS.bit_length() - 1))).astype(np.int64)
    return (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1


#: One row for each segment of texts and part, with the fields of all its phrases packed.
DICTIONARY = "part int, piece binary, doc binary, phrase binary, windows binary, bytes binary"
FOUND = "doc bigint, phrase bigint, first int, last int"


def slices(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of ``data`` in the spans of ``size`` from ``begin``, one after another."""
    ends = np.cumsum(size)
    return data[np.repeat(begin - ends + size, size) + np.arange(size.sum())]


def dictionary(docs: DataFrame, window: int, parts: int, recurring) -> DataFrame:
    """Phrases with a recurring trigger, each once per segment of texts with its bytes and smallest document.

    For other documents of the segment that hold the phrase, no bytes are
    needed: it is a repeat. They go to any part, so a passage that stands in many
    documents sends each part no more than a row for each segment.
    """

    def pack(ids: np.ndarray, data: np.ndarray, phrases: Phrases) -> pa.RecordBatch:
        kept = np.flatnonzero(passes(phrases.trigger, recurring.value))
        doc, digest = ids[phrases.text[kept]], phrases.digest[kept]
        order = np.lexsort((doc, digest))
        kept, doc, digest = kept[order], doc[order], digest[order]
        new, other = np.ones(len(kept), bool), np.ones(len(kept), bool)
        new[1:] = digest[1:] != digest[:-1]
        other[1:] = new[1:] | (doc[1:] != doc[:-1])
        anywhere = digest[:1] % np.uint64(parts) * np.uint64(PIECES)
        home = np.where(new, phrases.trigger[kept] % np.uint64(parts * PIECES), anywhere).astype(np.int64)
        order = np.flatnonzero(other)[np.lexsort((doc[other], home[other]))]
        begin = phrases.start[kept[order]]
        n_windows = np.where(new[order], phrases.last[kept[order]] + 1 - begin, 0)
        size = np.where(new[order], n_windows + window - 1, 0)
        held, edges = runs(home[order] // PIECES)
        bounds = np.append(0, np.cumsum(size))[edges]
        column = lambda x, edges: pa.array([x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())
        fields = [(home[order] % PIECES).astype(np.uint8), doc[order], digest[order], n_windows.astype(np.min_scalar_type(window))]
        columns = [pa.array(held, pa.int32()), *(column(x, edges) for x in fields), column(slices(data, begin, size), bounds)]
        return pa.record_batch(columns, ["part", "piece", "doc", "phrase", "windows", "bytes"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, start = batch.column("doc").to_numpy(zero_copy_only=False), 0
            for block in in_blocks(batch.column("text"), BLOCK_BYTES):
                data, offsets = text_bytes(block)
                for phrases in parse(data, offsets, window):
                    yield pack(ids[start : start + len(block)], data, phrases)
                start += len(block)

    return docs.select("doc", "text").mapInArrow(collect, DICTIONARY)


def repeated_windows(doc: np.ndarray, size: np.ndarray, data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that a phrase of a smaller document holds too: number of the phrase, first and last window.

    ``data`` holds the phrases one after another, ordered by document.
    """
    n_windows = size - window + 1
    owner = np.repeat(np.arange(len(size)), n_windows)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    if not len(owner):
        return owner, within, within
    suffixes = np.lib.stride_tricks.sliding_window_view(data, window)[(np.cumsum(size) - size)[owner] + within]
    # Suffix array as deep as a window; being stable, it keeps equal windows in the order of their documents.
    order = np.argsort(suffixes.view(f"S{window}").ravel(), kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = (suffixes[order[1:]] != suffixes[order[:-1]]).any(axis=1)
    first_doc = doc[owner[order[new]]][np.cumsum(new) - 1]
    repeated = np.zeros(len(order) + 2, bool)
    repeated[order + 1] = doc[owner[order]] > first_doc
    edge = np.ones(len(order) + 1, bool)
    edge[1:-1] = owner[1:] != owner[:-1]
    first = np.flatnonzero(repeated[1:-1] & (~repeated[:-2] | edge[:-1]))
    last = np.flatnonzero(repeated[1:-1] & (~repeated[2:] | edge[1:]))
    return owner[first], within[first], within[last]


def find_repeats(window: int):
    """Grouped function that sorts one part of the dictionary, piece by piece, and tells what smaller documents hold."""

    def repeats(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"piece": np.uint8, "doc": np.int64, "phrase": np.int64, "windows": np.min_scalar_type(window), "bytes": np.uint8}
        columns: dict[str, list[np.ndarray]] = {name: [] for name in kinds}
        for batch in batches:
            for name, kind in kinds.items():
                columns[name] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(name)]
        piece, doc, phrase, n_windows, data = (np.concatenate(columns.pop(name)) for name in kinds)
        # Known repeats have no windows and no bytes here.
        known = n_windows == 0
        size = np.where(known, 0, n_windows.astype(np.int64) + window - 1)
        begin = np.cumsum(size) - size

        def found(*values: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array(x, kind) for x, kind in zip(values, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], ["doc", "phrase", "first", "last"])

        # Known repeats go whole; their length follows from the phrase.
        yield found(doc[known], phrase[known], np.zeros(known.sum(), np.int32), np.full(known.sum(), np.iinfo(np.int32).max))
        for number in range(PIECES):
            own = np.flatnonzero((piece == number) & ~known)
            own = own[np.argsort(doc[own], kind="stable")]
            which, first, last = repeated_windows(doc[own], size[own], slices(data, begin[own], size[own]), window)
            yield found(doc[own[which]], phrase[own[which]], first, last)

    return repeats


def cut(texts: pa.Array, found: pa.Array, window: int) -> pa.Array:
    """For each text its bytes, how many are repeats in how many runs, and the bytes that stay."""
    data, offsets = text_bytes(texts)
    phrases = Phrases(*map(np.concatenate, zip(*parse(data, offsets, window), strict=True)))
    lengths = np.asarray(found.value_lengths().fill_null(0), np.int64)
    flat = found.flatten()
    marks = np.zeros(len(data) + 1, np.int64)
    if len(flat):
        digest, first, last = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(3))
        # Findings meet every place of their phrase in the same text.
        names = np.concatenate([phrases.digest.view(np.int64), digest])
        owners = np.concatenate([phrases.text, np.repeat(np.arange(len(texts)), lengths)])
        number = np.unique(mix(names.view(np.uint64)) + owners.astype(np.uint64), return_inverse=True)[1]
        here, there = number[: len(phrases.digest)], number[len(phrases.digest) :]
        order = np.argsort(there, kind="stable")
        low, high = np.searchsorted(there[order], here), np.searchsorted(there[order], here, side="right")
        counts = high - low
        place = np.repeat(np.arange(len(here)), counts)
        which = order[np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)]
        begin = phrases.start[place] + first[which]
        end = np.minimum(phrases.start[place] + last[which].astype(np.int64), phrases.last[place]) + window
        np.add.at(marks, begin, 1)
        np.add.at(marks, end, -1)
    gone = np.cumsum(marks)[:-1] > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = gone[edges]
    total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
    kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(offsets), pa.int64()), pa.array(total(gone), pa.int64()), pa.array(total(begins), pa.int64()), pa.array(kept, pa.binary())],
        ["n_bytes", "n_removed", "n_spans", "kept"],
    )


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_BYTES) -> DataFrame:
    """Per row of ``docs`` its id, ``n_bytes``, ``n_removed`` of them in ``n_spans`` runs, and the bytes ``kept``.

    A byte goes if a string of ``window`` bytes that covers it also stands in a
    document with a smaller id. Strings are judged on the texts as given, and
    never reach from one text into another. What is kept may begin or end
    inside a character, so it is binary.

    Rows stay one to one. A NULL text is empty; texts shorter than the window
    stay whole; rows with the same id don't shorten each other; a NULL id
    counts as larger than all others. Very long texts are parsed in segments.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("doc"), F.col(text_column).alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(64, power_of_two(n_bytes // PART_BYTES + 1))
    recurring = spark.sparkContext.broadcast(recurring_triggers(docs, window, min(parts, FILTER_BITS // 64)))
    found = dictionary(docs, window, parts, recurring).groupBy("part").applyInArrow(find_repeats(window), FOUND)
    found = found.groupBy("doc").agg(F.collect_list(F.struct("phrase", "first", "last")).alias("found"))

    def cut_all(texts: pa.Array, found: pa.Array) -> pa.Array:
        start, results = 0, []
        for block in in_blocks(texts, BLOCK_BYTES):
            results.append(cut(block, found.slice(start, len(block)), window))
            start += len(block)
        return pa.concat_arrays(results) if results else cut(texts, found, window)

    result = F.arrow_udf(cut_all, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    joined = docs.join(found, "doc", "left")
    return joined.select(F.col("id").alias(id_column), result("text", "found").alias("result")).select(id_column, "result.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those that 50-byte strings of earlier documents cover, and a digest of the rest."""
    removed = remove_repeats(read_table(spark, folder, "documents"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
