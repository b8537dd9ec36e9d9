"""Periodic runs of words in documents, and texts with them folded.

A run is a longest stretch of words that repeats itself with some period, at
least twice over. Runs come from looping generators, broken scrapers and
templates, and a model learns to loop from them.

Squares (a word sequence twice in a row) are caught while words are appended.
Words are numbered so that equal ones have equal numbers. Each completed block
of ``size`` words, a power of two, is held by a catcher as long as its copy may
start a period of less than ``4 * size`` behind it; two catchers of each size
are alive at a time. Each appended word ends a new suffix of ``size`` words,
whose number is compared with theirs. Equal neighbouring blocks are joined, and
widened word by word to the whole stretch that keeps the period.
The comparisons of one size are made for all appended words of many texts at
once; a mark that equals nothing ends each text, so no run crosses it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clicklens.llm.tokens import batches_by_size
from clicklens.llm.workers import held

MIX = np.uint64(0x9E3779B97F4A7C15)
Run = tuple[int, int, int]


def word_numbers(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts, each as the place of its first occurrence, and a
    number of its own behind each text."""
    first: dict[bytes, int] = {}
    places = count()
    numbers: list[int] = []
    for i, words in enumerate(texts):
        numbers += map(first.setdefault, words, places)
        numbers.append(-1 - i)
    return np.array(numbers, np.int64)


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` share from their start on."""
    step, at = 64, 0
    while at < len(a):
        differ = np.flatnonzero(a[at : at + step] != b[at : at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return len(a)


class Runs:
    """The runs found so far in a text, smaller periods first."""

    def __init__(self, words: np.ndarray, least: int):
        self.words, self.least = words, least
        self.spans, self.count = np.empty((64, 3), np.int64), 0

    def within(self, start: int, end: int, room: int) -> bool:
        """Whether a run covers the span with a period of at most ``room``."""
        a, length, period = self.spans[: self.count].T
        return bool(((a <= start) & (a + length >= end) & (period <= room)).any())

    def merge(self, start: int, size: int, period: int) -> None:
        """Words ``start`` to ``start + size`` come again ``period`` later: widen
        this to a run, unless it is part of one, or a multiple of its period."""
        words, end = self.words, start + size
        if self.within(start, end + period, min(size, period)):
            return
        if not np.array_equal(words[start:end], words[start + period : end + period]):
            return
        start -= equal_words(words[:start][::-1], words[period : start + period][::-1])
        end += equal_words(words[end : len(words) - period], words[end + period :])
        length = end + period - start
        if length >= max(self.least, 2 * period) and not self.within(start, start + length, period):
            if self.count == len(self.spans):
                self.spans = np.concatenate((self.spans, np.empty_like(self.spans)))
            self.spans[self.count] = start, length, period
            self.count += 1


def periodic_runs(words: np.ndarray, least: int = 12, longest: int | None = None) -> list[Run]:
    """All runs of at least ``least`` words (5 or more) and two periods, as
    start, length and smallest period, in order of start and period. A run can't
    be widened on either side without breaking its period. No run is longer than
    ``longest``, where that is known."""
    n, runs = len(words) if longest is None else min(longest, len(words)), Runs(words, least)
    size, suffix = 1, words.astype(np.uint64)  # the number of the suffix of ``size`` words that starts at each place
    while 2 * size < n:
        # Suffixes of twice the size are numbered by their halves; equal numbers are verified.
        suffix = (suffix[:-size] * MIX) ^ (suffix[size:] + (suffix[:-size] >> np.uint64(29)))
        suffix *= MIX
        suffix ^= suffix >> np.uint64(32)
        size *= 2
        blocks = suffix[::size]
        caught = []
        for behind in range(0 if size == 2 else 2, 4):
            # The suffix that starts at ``(b + behind) * size + i`` against block b.
            later = suffix[behind * size :]
            whole = len(later) // size * size
            copies = later[:whole].reshape(-1, size) == blocks[: whole // size, None]
            rest = later[whole:] == blocks[whole // size] if len(later) > whole else np.empty(0, bool)
            at = np.flatnonzero(np.concatenate((copies.ravel(), rest)))
            caught.append(np.stack((behind * size + at % size, at // size)))
        period, block = np.concatenate(caught, axis=1)
        period, block = period[period > 0], block[period > 0]
        order = np.lexsort((block, period))
        period, block = period[order], block[order]
        new = np.ones(len(period), bool)
        new[1:] = (period[1:] != period[:-1]) | (block[1:] != block[:-1] + 1)
        first = np.flatnonzero(new)
        blocks_joined = np.diff(first, append=len(period))
        # A run repeats at least this many words, so it holds so many whole blocks.
        repeated = np.maximum(period[first], least - period[first])
        enough = blocks_joined >= np.maximum(1, (repeated - size + 1) // size)
        for i, joined in zip(first[enough].tolist(), blocks_joined[enough].tolist()):
            runs.merge(int(block[i]) * size, joined * size, int(period[i]))
    return sorted(map(tuple, runs.spans[: runs.count].tolist()), key=lambda r: (r[0], r[2]))


def repeated(count_of_words: int, runs: list[Run]) -> np.ndarray:
    """Whether each word stands in a run behind the run's first period."""
    depth = np.zeros(count_of_words + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return np.cumsum(depth[:-1]) > 0


def runs_of_texts(texts: list[str], least: int = 12) -> Iterator[tuple[list[Run], bytes]]:
    """The runs of each text, and its words joined by spaces with each run
    folded to one period."""
    words = [text.encode().split() for text in texts]
    found = periodic_runs(word_numbers(words), least, max(map(len, words), default=0))
    at, begin = 0, 0
    for own in words:
        end, first = begin + len(own), at
        while at < len(found) and found[at][0] < end:
            at += 1
        runs = [(start - begin, length, period) for start, length, period in found[first:at]]
        if runs:
            own = list(compress(own, ~repeated(len(own), runs)))
        yield runs, b" ".join(own)
        begin = end + 1


def find_runs(
    docs: DataFrame, least: int = 12, id_column: str = "doc_id", text_column: str = "text", texts: bool = False
) -> DataFrame:
    """One row per input row: its id, ``n_runs``, the longest run (``start`` in
    words, ``length``, ``period`` and ``exponent_milli``, its periods in
    thousandths; of equally long ones the first, then that with the smallest
    period), ``runs_sha256`` of all runs as lines ``start,length,period``, and
    ``collapsed_sha256`` of the text's words with each run folded to one period,
    joined by spaces. With ``texts``, that text follows as ``collapsed``.

    Words are split at ASCII white space. A null, empty or blank text has no
    words and no runs: nulls for the longest run. Repeated rows are searched
    each; an empty table gives no rows; other columns are not read. Memory
    grows with the longest text, not with the number of rows."""
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    numbers = ["n_runs", "start", "length", "period", "exponent_milli"]
    names = [*numbers, "runs_sha256", "collapsed_sha256", *(["collapsed"] if texts else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = held("periodic runs", lambda: runs_of_texts)
        for batch in batches:
            out = []
            groups = batches_by_size(pc.fill_null(batch.column(1), "").to_pylist())
            for runs, short in chain.from_iterable(search(group, least) for group in groups):
                longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
                best = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
                listed = "".join("%d,%d,%d\n" % r for r in runs).encode()
                digests = [hashlib.sha256(x).hexdigest() for x in (listed, short)]
                out.append((len(runs), *best, *digests, *([short.decode()] if texts else [])))
            kinds = [pa.int64() if n in numbers else pa.string() for n in names]
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], [id_column, *names]
            )

    columns = ", ".join(f"{n} {'bigint' if n in numbers else 'string'}" for n in names)
    return rows.mapInArrow(run, f"`{id_column}` {kind}, {columns}")
