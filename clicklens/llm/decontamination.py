"""Find benchmark items inside documents, also in part or with small edits.

An edit changes at most ``q`` of a passage's substrings of length ``q``, and
those it leaves lie near one diagonal of the comparison. So the q-grams that a
band of diagonals lacks tell how many edits a copy there has at least. Shared
q-grams are counted per section of an item in overlapping bands; only the
passages of the section that may still be within their budget of edits are
aligned, within the band, the most promising first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.chars import code_points, folds
from clicklens.llm.workers import held
from clicklens.sources.tables import read_table

Q = 8
BASE = np.uint64(0x9E3779B97F4A7C15)
BITMAP_BITS = 22
SLICE = 1 << 15
LEAST_ITEM = 24


def folded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points with runs of white space as one space, and each
    one's place in the text."""
    codes = folds()[code_points(text)]
    keep = np.flatnonzero((codes != 32) | (np.roll(codes, 1) != 32))
    return codes[keep], keep


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A polynomial hash of every substring of ``Q`` code points."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    one = codes.astype(np.uint64)
    two = one[:-1] * BASE + one[1:]
    four = two[:-2] * BASE**2 + two[2:]
    eight = four[:-4] * BASE**4 + four[4:]
    return (eight[:-4] * BASE**4 + four[8:]) * BASE


def least_edits(passage: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """The fewest edits that turn the passage into some part of the region, and
    where that part ends."""
    places = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for code in passage:
        new = row + 1
        np.minimum(new[1:], row[:-1] + (region != code), out=new[1:])
        row = np.minimum.accumulate(new - places) + places
    return int(row.min()), int(row.argmin())


def spans(size: int, shortest: int = 48, usual: int = 80, step: int = 10) -> list[tuple[int, int]]:
    """Start and end of the passages that stand for a section of ``size``
    characters: the whole, then overlapping parts of three fifths of it, but not
    under ``shortest``, which chance could repeat, nor over ``usual``."""
    part = min(usual, max(shortest, size * 3 // 5))
    last = size - part
    return [(0, size)] + [(a, a + part) for a in sorted({*range(0, last, step), last}) if last > 0]


@dataclass
class PassageIndex:
    """q-grams of a block of items' sections, sorted by hash. ``parts`` has for
    each section the starts, ends and budgets of its passages."""

    items: list
    sections: list[np.ndarray]
    parts: list[np.ndarray]
    least: int
    width: int
    hashes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    bitmap: np.ndarray
    short: dict[int, list[tuple[object, np.ndarray]]]  # by the hash of their first q-gram

    @classmethod
    def build(cls, items: pd.DataFrame, edits: float, longest: int) -> PassageIndex:
        """An item longer than ``longest`` gives sections of that length, each
        overlapping the next by half. ``edits`` is the budget as a share of a
        passage's length, less where fewer than four common q-grams would do."""
        names, sections, parts, short = [], [], [], {}
        for item in items.itertuples(index=False):
            codes, _ = folded(item.text.strip())
            if Q <= len(codes) < LEAST_ITEM:
                short.setdefault(int(gram_hashes(codes)[0]), []).append((item.id, codes))
            last = max(len(codes) - longest, 0)
            for a in sorted({*range(0, last, longest // 2), last}) if len(codes) >= LEAST_ITEM else ():
                names.append(item.id)
                sections.append(codes[a : a + longest])
                start, end = np.array(spans(len(sections[-1]))).T
                budget = np.minimum(edits * (end - start), (end - start - 3) // Q - 1).astype(np.int64)
                parts.append(np.stack([start, end, budget]))
        needed = [int((end - start + 1 - Q * (budget + 1)).min()) for start, end, budget in parts]
        grams = [gram_hashes(s) for s in sections] or [np.zeros(0, np.uint64)]
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        bitmap = np.zeros(1 << BITMAP_BITS, bool)
        bitmap[hashes >> np.uint64(64 - BITMAP_BITS)] = True
        return cls(
            names, sections, parts, min(needed, default=0), 1 + max((int(p[2].max()) for p in parts), default=0),
            hashes[order], np.repeat(np.arange(len(sections)), [len(g) for g in grams][: len(sections)])[order],
            np.concatenate([np.arange(len(g)) for g in grams])[order], bitmap, short,
        )

    def candidates(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Least possible edits, section, passage and lowest diagonal of every
        passage that a band of diagonals may hold."""
        grams = gram_hashes(codes)
        at = np.flatnonzero(self.bitmap[grams >> np.uint64(64 - BITMAP_BITS)])
        first = np.searchsorted(self.hashes, grams[at], "left")
        count = np.searchsorted(self.hashes, grams[at], "right") - first
        where = np.repeat(at, count)
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        offset = self.offsets[entry]
        above = max(map(len, self.sections)) + self.width
        band = self.owners[entry] * (1 << 40) + (where - offset + above) // self.width
        keys = np.concatenate([band, band - 1])
        order = np.argsort(keys)
        keys = keys[order]
        bounds = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
        for k in np.flatnonzero(np.diff(bounds) >= self.least).tolist():
            key = int(keys[bounds[k]])
            i, low = key >> 40, (key & ((1 << 40) - 1)) * self.width - above
            shared = np.unique(offset[order[bounds[k] : bounds[k + 1]] % len(offset)])
            start, end, budget = self.parts[i]
            inside = np.searchsorted(shared, end - Q + 1) - np.searchsorted(shared, start)
            fewest = -(-(end - start + 1 - Q - inside) // Q)
            for j in np.flatnonzero(fewest <= budget).tolist():
                yield int(fewest[j]), i, j, low

    def find_short(self, codes: np.ndarray, places: np.ndarray) -> Iterator[tuple[object, int, int, int]]:
        """Short items that stand in the text as they are, between word ends."""

        def inside_word(at: int) -> bool:
            return 0 < at < len(codes) and chr(codes[at - 1]).isalnum() and chr(codes[at]).isalnum()

        grams = gram_hashes(codes)
        for at in np.flatnonzero(np.isin(grams, np.array(list(self.short), np.uint64))).tolist():
            for item, own in self.short[int(grams[at])]:
                end = at + len(own)
                if np.array_equal(codes[at:end], own) and not inside_word(at) and not inside_word(end):
                    yield item, int(places[at]), int(places[end - 1]) + 1, 0

    def find(self, text: str) -> Iterator[tuple[object, int, int, int]]:
        """Item, first and last place in the text, and edits, of the passage with
        the fewest edits of every section found. Long texts are searched in
        overlapping slices, which bounds the memory."""
        codes, places = folded(text)
        if self.short:
            yield from self.find_short(codes, places)
        if len(codes) < Q or not self.sections:
            return
        best: dict[int, tuple[int, int, int]] = {}
        overlap = max(map(len, self.sections)) + self.width
        for at in range(0, max(len(codes) - overlap, 1), SLICE - overlap):
            own = codes[at : at + SLICE]
            for fewest, i, j, low in sorted(self.candidates(own)):
                if i in best and best[i][0] <= fewest:
                    continue
                start, end, budget = self.parts[i][:, j].tolist()
                a = max(low + start - budget, 0)
                edits, stop = least_edits(self.sections[i][start:end], own[a : low + 2 * self.width + end + budget])
                if edits <= budget and (i not in best or edits < best[i][0]):
                    best[i] = edits, at + max(a + stop - (end - start), 0), at + a + stop - 1
        for i, (edits, start, end) in best.items():
            yield self.items[i], int(places[start]), int(places[end]) + 1, edits


def benchmark_blocks(
    benchmark: DataFrame, edits: float, longest: int, block_chars: int, item_column: str
) -> Iterator[tuple[str, Broadcast]]:
    """A name and the shared index of each block of the benchmark."""
    items = benchmark.where("text is not null").select(F.col(item_column).alias("id"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        yield uuid.uuid4().hex, benchmark.sparkSession.sparkContext.broadcast(PassageIndex.build(rows, edits, longest))


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    edits: float = 0.1,
    longest: int = 200,
    block_chars: int = 2_000_000,
    id_column: str = "doc_id",
    item_column: str = "item_id",
) -> DataFrame:
    """One row per document and benchmark item found in it: both ids, ``start``
    and ``end`` of the best passage in the text, and its ``edits``.

    Letter case and the kind and amount of white space don't count. An item is
    found whole or by a part: about 90 characters in a row, or two thirds of an
    item under 130, are enough, with edits in up to a tenth of them. Items under
    50 characters are found only whole, and those under 24 are too short to tell
    from chance and are skipped, as are null texts on either side. Rows
    with equal ids are reported together. Other columns are not read.

    The benchmark is matched in blocks of about ``block_chars`` characters,
    each sent to all tasks; a larger one takes more blocks, not more memory."""
    texts = docs.where("text is not null").select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    kinds = texts.schema["id"].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    schema = f"`{id_column}` {kinds[0]}, `{item_column}` {kinds[1]}, start bigint, end bigint, edits int"
    found = None
    for name, index in benchmark_blocks(benchmark, edits, longest, block_chars, item_column):

        def run(batches: Iterator[pd.DataFrame], index=index, name=name) -> Iterator[pd.DataFrame]:
            find = held(name, lambda: index.value).find
            for batch in batches:
                out = [(i, *hit) for i, text in zip(batch["id"], batch["text"]) for hit in find(text)]
                yield pd.DataFrame(out, columns=[id_column, item_column, "start", "end", "edits"])

        own = texts.mapInPandas(run, schema)
        found = own if found is None else found.unionByName(own)
    best = F.min(F.struct("edits", "start", "end")).alias("best")
    return found.groupBy(id_column, item_column).agg(best).select(
        id_column, item_column, "best.start", "best.end", "best.edits"
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents, with their places."""
    return find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    edits: float = 0.1,
    longest: int = 200,
    block_chars: int = 2_000_000,
    item_column: str = "item_id",
) -> DataFrame:
    """The documents that hold no benchmark item, by the rules of
    ``find_passages``. Each row is judged by its own text, whatever its id; a
    null text holds nothing."""

    def holds_none(name: str, index: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def clean(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
            find = held(name, lambda: index.value).find
            for texts in series:
                yield pd.Series([not t or next(find(t), None) is None for t in texts], dtype=bool)

        return clean("text")

    for name, index in benchmark_blocks(benchmark, edits, longest, block_chars, item_column):
        docs = docs.where(holds_none(name, index))
    return docs
