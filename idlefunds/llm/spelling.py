"""Groups spelling variants: words one letter apart, of which one is far more frequent.

The vocabulary is indexed by position and letter: one bitset over its words for
each letter at each place. A word is compared with 64 others at a time by two
recurrences over these bitsets: words equal so far, and words with one error so
far, where an extra or missing letter shifts the positions read by one.

Of two words one letter apart, the first half or the rest of the shorter one's
letters are equal. So only words that share one of these are indexed together,
and each pair is found in exactly one place, however large the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlefunds.llm.texts import checkpointed
from idlefunds.session import ensure_checkpoint_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words that are indexed together, more only where more share half of their letters.
INDEX_WORDS = 1024
#: 64-bit words that one step of the recurrences works on.
STEP_WORDS = 1 << 17

NEAR = "word string, n_near bigint, best struct<n:bigint,word:string>"


def text_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a row for each word of the text: a run of letters, A-Z lower-cased, as column ``word``; the text itself goes.

    A NULL text and one without letters have no rows.
    """
    lowered = F.translate(text_column, UPPER, LOWER)
    others = [c for c in docs.columns if c not in (text_column, "word")]
    return docs.select(*others, F.explode(F.regexp_extract_all(lowered, F.lit(f"({LETTERS})"), 1)).alias("word"))


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its number of rows, of all words of at least these sizes."""
    long_enough = words.where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class Index:
    """Bitsets over ``words``, whose lengths are ``short`` or one more, by position and letter."""

    def __init__(self, words: np.ndarray, short: int):
        self.letters = np.frombuffer(words.astype(f"U{short + 1}").tobytes(), np.uint32).reshape(len(words), short + 1)
        self.long = self.letters[:, short] != 0
        self.short = short
        self.bits, self.rows = [], []
        for position in self.letters.T:
            letters, row = np.unique(position, return_inverse=True)
            self.bits.append(self._pack(np.arange(len(letters))[:, None] == row[None, :]))
            self.rows.append(dict(zip(letters.tolist(), range(len(letters)), strict=True)))

    def _pack(self, flags: np.ndarray) -> np.ndarray:
        packed = np.packbits(flags, axis=1, bitorder="little")
        return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each of ``letters`` the words that have it at ``position``."""
        known = self.rows[position]
        distinct, row = np.unique(letters, return_inverse=True)
        table = np.vstack([self.bits[position], np.zeros_like(self.bits[position][:1])])
        return table[np.array([known.get(letter, -1) for letter in distinct.tolist()])[row]]

    def near(self, queries: np.ndarray, long: bool, shared: int, first_half: bool) -> np.ndarray:
        """Bitsets of the words one letter from each of ``queries`` (rows of letters, all short or all ``long``).

        Only those with the same first ``shared`` letters if ``first_half``, else only those without.
        """
        equal = np.full((len(queries), self.bits[0].shape[1]), np.uint64(0xFFFFFFFFFFFFFFFF))
        replaced, shifted = np.zeros_like(equal), np.zeros_like(equal)
        same_start = equal
        for i in range(self.short + long):
            letter = queries[:, i]
            here = self.having(i, letter)
            if long:  # the query has a letter more: later ones stand one place earlier in the word
                shifted = (shifted & self.having(i - 1, letter) if i else shifted) | equal
            else:
                shifted = (shifted | equal) & self.having(i + 1, letter)
                replaced = (replaced & here) | (equal & ~here)
            equal = equal & here
            if i + 1 == shared:
                same_start = equal
        [is_long] = self._pack(self.long[None, :])
        [is_short] = self._pack(~self.long[None, :])
        found = shifted & is_short if long else (replaced & is_short) | ((shifted | equal) & is_long)
        return found & (same_start if first_half else ~same_start)


def near_words(words: np.ndarray, short: int, first_half: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each word the number of its near words that stand in ``words``, and the place of the first one (-1: none)."""
    count, first = np.zeros(len(words), np.int64), np.full(len(words), -1)
    letters = np.frombuffer(words.astype(f"U{short + 1}").tobytes(), np.uint32).reshape(len(words), short + 1)
    for start in range(0, len(words), STEP_WORDS):
        index = Index(words[start : start + STEP_WORDS], short)
        step = max(1, STEP_WORDS // index.bits[0].shape[1])
        for long in (False, True):
            rows = np.flatnonzero((letters[:, short] != 0) == long)
            for own in (rows[i : i + step] for i in range(0, len(rows), step)):
                found = index.near(letters[own], long, short // 2, first_half)
                count[own] += np.bitwise_count(found).sum(axis=1, dtype=np.int64)
                word = (found != 0).argmax(axis=1)
                bits = found[np.arange(len(own)), word]
                lowest = np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
                new = (bits != 0) & (first[own] < 0)
                first[own[new]] = start + 64 * word[new] + lowest[new]
    return count, first


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among rows sorted by ``short``, ``first_half`` and ``half``: whole halves are gathered until they fill an index."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= INDEX_WORDS:
            table = pa.Table.from_batches(waiting).combine_chunks()
            halves = _numbers(table)
            waiting = table.slice(int(np.searchsorted(halves, halves[-1]))).to_batches()  # the last half may go on
            yield from _search_table(table.slice(0, len(table) - sum(map(len, waiting))))
    if waiting:
        yield from _search_table(pa.Table.from_batches(waiting))


def _numbers(table: pa.Table, columns: tuple[str, ...] = ("short", "first_half", "half")) -> np.ndarray:
    """Numbers 0, 1, ... that grow wherever one of the sorted ``columns`` changes."""
    change = np.zeros(len(table), bool)
    for name in columns:
        values = table[name].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.cumsum(change)


def _search_table(table: pa.Table) -> Iterator[pa.RecordBatch]:
    halves, kinds = _numbers(table), _numbers(table, ("short", "first_half"))
    start = 0
    while start < len(table):
        same_kind = int(np.searchsorted(kinds, kinds[start], side="right"))
        # Up to the end of the half that fills the index, or of all with these lengths.
        stop = min(same_kind, int(np.searchsorted(halves, halves[min(start + INDEX_WORDS, len(table)) - 1], side="right")))
        part = table.slice(start, stop - start)
        words, n = part["word"].to_numpy().astype(str), part["n"].to_numpy()
        order = np.lexsort((words, -n))  # the first bit set is then the best near word
        words, n = words[order], n[order]
        count, first = near_words(words, part["short"][0].as_py(), part["first_half"][0].as_py())
        [own] = np.nonzero(count)
        best = pa.StructArray.from_arrays([pa.array(n[first[own]]), pa.array(words[first[own]], pa.string())], ["n", "word"])
        yield pa.record_batch([pa.array(words[own], pa.string()), pa.array(count[own]), best], ["word", "n_near", "best"])
        start = stop


def link_near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (words one letter apart) and ``best`` (``n`` and ``word`` of the most frequent one) where there are any.

    Ties go to the smallest word in code-point order.
    """
    length, half = F.char_length("word"), F.floor(F.col("short") / 2).cast("int")
    # A pair stands under the length of its shorter word, so each word stands under two lengths.
    keyed = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("short")).where("short > 0")
    keyed = keyed.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("first_half"))
    keyed = keyed.withColumn("half", F.when(F.col("first_half"), F.left("word", half)).otherwise(F.right("word", F.col("short") - half)))
    together = keyed.repartition("short", "first_half", "half").sortWithinPartitions("short", "first_half", "half")
    found = together.mapInArrow(_search, NEAR)
    best = F.min(F.struct((-F.col("best.n")).alias("rank"), F.col("best.word").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.rank")).alias("n"), "best.word").alias("best")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it, for the rows of ``forms`` (``word``, ``form``).

    Each step doubles the way, so a chain of 1,000 forms takes 10 steps.
    """
    ways = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = checkpointed(ways.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if ways.where("moved").isEmpty():
            return ways.drop("moved")
        ways = ways.drop("moved")


def group_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Words of the column ``word``, each with the spelling that it is probably a variant of.

    A word counts with at least ``min_length`` letters and ``min_count`` rows
    (``n``). ``form`` is the most frequent of the ``n_near`` words that differ by
    one inserted, deleted or replaced letter (ties: the smallest), if it has at
    least ``ratio`` (2 or more) times the rows, and ``form_n`` its rows, else both are NULL.
    ``root`` is where following the forms ends, the word itself if it has none.
    NULL words don't count, other columns are ignored, and an empty table gives
    an empty result. Words may have any length; time grows with it.
    """
    ensure_checkpoint_dir(words.sparkSession)
    vocabulary = checkpointed(count_words(words.select("word"), min_length, min_count))
    near = vocabulary.join(link_near_words(vocabulary), "word", "left")
    better = F.col("best.n") >= ratio * F.col("n")
    linked = checkpointed(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("best")).alias("best")))
    roots = follow_forms(linked.where("best is not null").select("word", F.col("best.word").alias("form")))
    return linked.join(roots, "word", "left").select(
        "word", F.col("best.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("best.n").alias("form_n")
    )
