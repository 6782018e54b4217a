"""Stretches of a text in which the same words come again and again.

A run is a stretch of words that repeats with some period and cannot be made
longer. Runs are found on a grammar of the text instead of the text itself:
pairs of neighbouring symbols that occur repeatedly are replaced by a new symbol
until none is left worth it, then neighbours are joined until one symbol spells
each whole text. Every run lies across the middle of some symbol, so each symbol
is searched once, around its middle, and what is found holds wherever the symbol
stands. Copies of a passage share their symbols, so they are searched once too.

Texts are independent of each other: each task works on small groups of whole
texts, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import parts_of
from contrail.sources.tables import read_table

MIN_WORDS = 6
MIN_PERIODS = 4
GROUP_BYTES = 1_000_000  # texts worked on together; a longer text stands alone
WORTHWHILE = 50  # stop replacing pairs when less than one symbol in this many is replaced
SPREAD = 0x9E3779B97F4A7C15  # an odd number whose multiples look random


class Sequence:
    """Word numbers of several texts, in one row, with hashes to compare stretches of them."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        values = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(SPREAD)
        values ^= values >> np.uint64(29)
        self._powers = np.full(len(words) + 1, 0xBF58476D1CE4E5B9, np.uint64)
        self._powers[0] = 1
        np.multiply.accumulate(self._powers, out=self._powers)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self._powers[:-1], dtype=np.uint64)])

    def alike(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` equal those ``shift`` further on, by their hashes."""
        sums = self._sums
        one, two = sums[at + length] - sums[at], sums[at + shift + length] - sums[at + shift]
        return one * self._powers[shift] == two

    def reach(self, at: np.ndarray, shift: np.ndarray, limit: np.ndarray, way: int) -> np.ndarray:
        """How many words in a row, at most ``limit``, equal those ``shift``
        further on, going from ``at`` forwards (way 1) or backwards (way -1)."""
        reached = np.zeros(len(at), np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step := step >> 1:
            more = reached + step
            fits = more <= limit
            start = at + reached if way > 0 else at - more
            fits[fits] = self.alike(start[fits], shift[fits], np.full(int(fits.sum()), step))
            reached[fits] = more[fits]
        return reached


def numbered_up_to(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry its index as often as it counts, and numbers from 1 beside it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + 1


def runs_across(seq: Sequence, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs within each stretch ``start`` to ``end`` that lie across its ``middle``.

    Returns the stretch's index and the run's start, end and period. At least
    two periods of a run stand on one side of the middle, so its first period
    there is followed by an equal one."""
    words, length = seq.words, end - start
    found = []
    for way, side in ((1, end - middle), (-1, middle - start)):
        longest = np.where(length >= MIN_WORDS, np.minimum(side // 2, length // MIN_PERIODS), 0)
        of, period = numbered_up_to(longest)
        near = middle[of] if way > 0 else middle[of] - 1
        same = words[near] == words[near + way * period]
        of, period, near = of[same], period[same], near[same]
        compared = np.maximum(period, 2)
        anchor = middle[of] if way > 0 else middle[of] - period
        first = anchor if way > 0 else anchor - compared
        fits = (first >= start[of]) & (first + compared + period <= end[of])
        fits[fits] = seq.alike(first[fits], period[fits], compared[fits])
        found.append((of[fits], period[fits], anchor[fits]))
    of, period, anchor = map(np.concatenate, zip(*found))
    run_start = anchor - seq.reach(anchor, period, anchor - start[of], -1)
    run_end = anchor + period + seq.reach(anchor, period, end[of] - anchor - period, 1)
    long_enough = run_end - run_start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    runs = smallest_periods(of[long_enough], run_start[long_enough], run_end[long_enough], period[long_enough])
    wrong = np.unique(runs[0][~confirmed(words, *runs[1:])])
    if len(wrong):  # different stretches had equal hashes; search these symbols word by word
        kept = ~np.isin(runs[0], wrong)
        exact = [(i, *run) for i in wrong for run in runs_by_words(words, start[i], middle[i], end[i])]
        runs = smallest_periods(*[np.concatenate([r[kept], e]) for r, e in zip(runs, np.array(exact, np.int64).reshape(-1, 4).T)])
    return runs


def smallest_periods(of: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """One run for each stretch: multiples of its period have the same start and end."""
    order = np.lexsort((period, end, start, of))
    of, start, end, period = of[order], start[order], end[order], period[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return of[new], start[new], end[new], period[new]


def confirmed(words: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether each run really repeats, word by word."""
    of, place = numbered_up_to(end - start - period)
    at = start[of] + place - 1
    right = np.ones(len(start), bool)
    right[of[words[at] != words[at + period[of]]]] = False
    return right


def runs_by_words(words: np.ndarray, start: int, middle: int, end: int) -> Iterator[tuple[int, int, int]]:
    """Runs across ``middle``, found without hashes."""
    for period in range(1, (end - start) // MIN_PERIODS + 1):
        breaks = start - 1 + np.flatnonzero(np.r_[True, words[start : end - period] != words[start + period : end], True])
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(MIN_WORDS, MIN_PERIODS * period)):
            if breaks[i] + 1 < middle < breaks[i] + 1 + lengths[i]:
                yield breaks[i] + 1, breaks[i] + 1 + lengths[i], period


class Grammar:
    """Symbols that spell the texts, each a word or two neighbouring symbols,
    and the runs found while they are made.

    ``words`` holds word numbers from ``texts`` + 1 on. The numbers below stand
    once each before, between and behind the texts."""

    def __init__(self, words: np.ndarray, texts: int) -> None:
        self.sequence, self.texts = Sequence(words), texts
        self.symbols, self.starts = words.astype(np.int64), np.arange(len(words))
        self.next = int(words.max()) + 1
        self.runs: list[tuple[np.ndarray, ...]] = []
        while len(pairs := self.repeated_pairs()) * WORTHWHILE >= len(self.symbols):
            self.replace(pairs)
        while len(pairs := self.neighbours()):
            self.replace(pairs)

    def repeated_pairs(self) -> np.ndarray:
        """Where to replace pairs: those that occur twice or more and are more
        frequent than the pairs they overlap with."""
        kind = pd.factorize(self.symbols[:-1] * self.next + self.symbols[1:])[0]
        times = np.bincount(kind)
        magnitude = np.frexp(times)[1].astype(np.int64)
        # Pairs about as frequent are put in an arbitrary order, so that many can go at once.
        rank = (magnitude << 32) + ((np.arange(len(times)) * (SPREAD & 0xFFFFFFFF)) & 0xFFFFFFFF)
        rank = np.where(times > 1, rank, 0)[kind]
        # In a row of one symbol a pair overlaps with itself; every other one is taken.
        first = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]])
        stretch = np.r_[0, rank[first], 0]
        best = (stretch[1:-1] > stretch[:-2]) & (stretch[1:-1] > stretch[2:])
        of, place = numbered_up_to(np.where(best, np.diff(np.r_[first, len(rank)]), 0))
        return (first[of] + place - 1)[place % 2 == 1]

    def neighbours(self) -> np.ndarray:
        """Every other pair of neighbours in each text."""
        edges = np.flatnonzero(self.symbols <= self.texts)
        of, place = numbered_up_to((np.diff(edges) - 1) // 2)
        return edges[of] + 2 * place - 1

    def replace(self, at: np.ndarray) -> None:
        """Make a symbol of each pair that begins ``at``, and find the runs across its middle."""
        kind, distinct = pd.factorize(self.symbols[at] * self.next + self.symbols[at + 1])
        example = np.empty(len(distinct), np.int64)
        example[kind[::-1]] = at[::-1]
        start = self.starts[example]
        of, run_start, run_end, period = runs_across(
            self.sequence, start, self.starts[example + 1], self.starts[example + 2]
        )
        if len(of):
            self.keep_maximal(self.starts[at], kind, of, run_start - start[of], run_end - start[of], period)
        self.symbols[at] = self.next + kind
        self.next += len(distinct)
        left = np.ones(len(self.symbols), bool)
        left[at + 1] = False
        self.symbols, self.starts = self.symbols[left], self.starts[left]

    def keep_maximal(self, places, kind, of, run_start, run_end, period) -> None:
        """Carry the runs of symbols to all places where these stand. A run that
        goes on outside is part of a longer one, found across a larger symbol."""
        each = np.bincount(of, minlength=int(kind.max()) + 1)
        first = np.cumsum(each) - each
        place, number = numbered_up_to(each[kind])
        run = first[kind[place]] + number - 1
        start, end, period = places[place] + run_start[run], places[place] + run_end[run], period[run]
        words = self.sequence.words
        maximal = (words[start - 1] != words[start - 1 + period]) & (words[end] != words[end - period])
        self.runs.append((start[maximal], end[maximal], period[maximal]))

    def all_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and period of every run, by start, then period."""
        start, end, period = map(np.concatenate, zip(*self.runs)) if self.runs else [np.zeros(0, np.int64)] * 3
        _, start, end, period = smallest_periods(np.zeros(len(start), np.int64), start, end, period)
        order = np.lexsort((period, start))
        return start[order], end[order], period[order]


def search_texts(texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], list[bytes]]:
    """For each text the number of its runs, their starts, lengths and periods
    (those of all texts in one row), and the text without repetitions."""
    split = [text.split() for text in texts]  # white space of ASCII, as bytes are split
    numbers = dict(zip(dict.fromkeys(chain.from_iterable(split)), count(len(texts) + 1)))
    sizes = np.array([len(words) for words in split])
    edges = np.r_[0, np.cumsum(sizes + 1)]
    row = np.empty(edges[-1] + 1, np.int32)
    row[edges] = np.arange(len(texts) + 1)
    is_word = np.ones(len(row), bool)
    is_word[edges] = False
    row[is_word] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int32, int(sizes.sum()))
    start, end, period = Grammar(row, len(texts)).all_runs()
    of = np.searchsorted(edges, start, "right") - 1
    repeated = np.zeros(len(row) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, end, -1)
    kept = np.cumsum(repeated) == 0
    counts = np.bincount(of, minlength=len(texts))
    for i in np.flatnonzero(counts).tolist():
        split[i] = [word for word, keep in zip(split[i], kept[edges[i] + 1 :].tolist()) if keep]
    return counts, [start - edges[of] - 1, end - start, period], [b" ".join(words) for words in split]


def find_runs(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for each row of ``docs``.

    Words are what ASCII white space separates. ``runs`` lists start (counted
    from 0), length and smallest period, in words, of every stretch that repeats
    at least four times and has six words or more, by start, then period.
    ``collapsed`` holds the words that are left when only the first period of
    each run stays, joined by blanks. NULL and empty texts have no words and no
    runs, repeated rows each give a row, other columns are not read, and an
    empty table gives an empty result."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches, 1, group_bytes):
            counts, columns, collapsed = search_texts([text or b"" for text in part.column(1).to_pylist()])
            offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(c.astype(np.int64))) for c in columns]
            texts = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), *lists, texts], ["id", "start", "length", "period", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    lists = "start array<long>, length array<long>, period array<long>"
    found = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(search, f"id {id_type}, {lists}, collapsed string")
    return found.select(F.col("id").alias("doc_id"), F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def runs_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs it has, the longest one (of equally long
    ones the first), and digests of all runs and of the text without repetitions."""
    found = find_runs(docs)
    longest = F.sort_array(
        F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", F.get(longest, F.lit(0)).alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.shorter")).alias("length"),
        "longest.period",
        F.floor(-1000 * F.col("longest.shorter") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of repeated words in every document."""
    return runs_report(read_table(spark, tables_dir, "documents"))
