"""How the tokens of two tokenizers cover the same texts.

Tokens are intervals of bytes. All tokens of both tokenizers, sorted by start,
fall into groups: a group ends where the next start reaches the furthest end so
far, that is where both tokenizers end a token. Tokens link inside a group
where their bytes overlap. Over a corpus, the documents that link a pair of ids
are counted, which tells for each id of one vocabulary its best counterpart in
the other.

Both tokenizers start a new token at a space between visible characters, so
texts are cut there, and each different piece of a chunk of documents is
aligned once. A chunk becomes one row that lists its different pairs, and by
number those of each text. Only the chunk's pairs meet the counts of the whole
corpus, not the pairs of every document, and the counts return to the chunk's row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.tables import written
from clicklens.llm.tokens import TokenIds, batches_by_size, tokenizer_file
from clicklens.llm.workers import held
from clicklens.sources.tables import read_table

CHUNK_CHARS = 4_000_000
ALIGNED_BYTES = 250_000  # of pieces that are aligned at once
CHUNKS_PER_TASK = 2  # on average, when the counts of pairs return to them
# A chunk's row has megabytes. By default, a writer looks at its memory every hundred rows only.
SMALL_ROW_GROUPS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
SIGNS = np.zeros(256, bool)  # first bytes of characters that are surely visible
SIGNS[[*range(33, 127), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its count."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def cut_texts(texts: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Texts, each with a space in front, cut before single spaces that a visible
    character follows: the number of each piece, the different pieces, and the
    first piece of each text and of the end."""
    array = pa.array([" " + t for t in texts], pa.large_string())
    _, ends, raw = array.buffers()
    bounds = np.frombuffer(ends, np.int64, len(texts) + 1)
    data = np.frombuffer(raw, np.uint8, int(bounds[-1]))
    at = np.flatnonzero(data[:-1] == 32)
    at = at[SIGNS[data[at + 1]]]
    at = at[(at > 0) & (data[at - 1] != 32)]
    starts = np.union1d(at, bounds[:-1])
    offsets = pa.py_buffer(np.append(starts, bounds[-1]).astype(np.int64).tobytes())
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, raw]).dictionary_encode()
    return (
        pieces.indices.to_numpy(),
        pieces.dictionary.to_numpy(zero_copy_only=False).tolist(),
        np.searchsorted(starts, bounds),
    )


class Aligned(NamedTuple):
    """Tokens, groups and links of some texts, counted for each text, with the
    groups as text and the links' pairs of ids (that of A in the high bits)."""

    sound: np.ndarray
    counts: np.ndarray
    groups: list[str]
    pairs: np.ndarray


class Aligner:
    """Align a byte-level tokenizer (A) with a ``sentencepiece`` model (B)."""

    def __init__(self, tokenizer: str, model: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = TokenIds(tokenizer, plain=True), SentencePieceProcessor(model_file=model)
        if not self.a.ranks:
            raise ValueError(f"not a byte-level tokenizer with ordered merges: {tokenizer}")
        self.a_bytes = [b""] * (max(self.a.ranks.values()) + 1)
        for token, i in self.a.ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]

    def _piece_bytes(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[bytes]) -> Aligned:
        """Align texts that each start with a space. A text is sound if the
        tokens of both sides spell it; others count as without tokens."""
        strings = [t.decode() for t in texts]
        a_ids = [np.frombuffer(x, "<u4").tolist() for x in self.a.encode(strings)]
        b_ids = self.b.encode([s[1:] for s in strings], num_threads=1)
        a_of, b_of = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        sound = np.array([b"".join(map(b_of, b)) == t == b"".join(map(a_of, a)) for t, a, b in zip(texts, a_ids, b_ids)], bool)
        kept = np.flatnonzero(sound)
        ids, starts, ends, owner = [], [], [], []
        for side, table in ((a_ids, self.a_bytes), (b_ids, self.b_bytes)):
            flat = np.array([i for n in kept.tolist() for i in side[n]], np.int64)
            end = np.cumsum(np.array([len(t) for t in table])[flat])
            ids.append(flat)
            ends.append(end)
            starts.append(np.concatenate(([0], end[:-1])) if len(end) else end)
            owner.append(np.repeat(kept, [len(side[n]) for n in kept.tolist()]))

        # Coalesce: a group breaks where a start reaches the running maximum.
        side = np.repeat([0, 1], [len(i) for i in ids])
        start, end = np.concatenate(starts), np.concatenate(ends)
        order = np.lexsort((side, start))
        furthest = np.maximum.accumulate(end[order])
        new = np.ones(len(order), bool)
        new[1:] = start[order][1:] >= furthest[:-1]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(new)

        # Written out, each token is followed by the mark that the next one needs.
        order = np.lexsort((start, side, group))
        token, of, at_side = np.concatenate(ids)[order], group[order], side[order]
        last = np.append(of[1:] != of[:-1], True) if len(of) else np.empty(0, bool)
        turn = np.append(at_side[1:] != at_side[:-1], True) if len(of) else last
        marks = np.where(last, ";", np.where(turn, "|", ",")).tolist()
        words = [f"{i}{m}" for i, m in zip(token.tolist(), marks)]
        tokens_of = np.bincount(np.concatenate(owner), minlength=len(texts))
        stops = np.cumsum(tokens_of).tolist()
        groups = ["".join(words[b - n : b]) for b, n in zip(stops, tokens_of.tolist())]

        # Overlaps of each A token: from the first B token that ends behind its start.
        low = np.searchsorted(ends[1], starts[0], "right")
        links = np.searchsorted(starts[1], ends[0], "left") - low
        pairs = (np.repeat(ids[0], links) << 32) | ids[1][spread(low, links)]
        counts = np.stack([
            np.bincount(owner[0], minlength=len(texts)),
            np.bincount(owner[1], minlength=len(texts)),
            np.bincount(np.concatenate(owner)[order][last], minlength=len(texts)),
            np.bincount(owner[0], links, minlength=len(texts)).astype(np.int64),
        ])
        return Aligned(sound, counts, groups, pairs)

    def align_all(self, texts: list[bytes]) -> Aligned:
        """Like ``align``, for any number of texts: the tokens of only some of
        them are in memory together."""
        parts = [self.align(some) for some in batches_by_size(texts, ALIGNED_BYTES)] or [self.align([])]
        sound, counts, groups, pairs = zip(*parts)
        return Aligned(np.concatenate(sound), np.concatenate(counts, axis=1), [g for x in groups for g in x], np.concatenate(pairs))


def aligned_chunk(aligner: Aligner, texts: list[str]) -> dict[str, list]:
    """A chunk of texts: what is known of each text, the different pairs of the
    chunk with the number of texts that link each, and, to place the corpus's
    counts later, the different pairs that each text links and how often."""
    which, pieces, first = cut_texts(texts)
    found = aligner.align_all(pieces)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    bad = np.bincount(owner, ~found.sound[which], minlength=len(texts)) > 0
    bad |= np.array([not t for t in texts])
    sums = np.concatenate((np.zeros((4, 1), np.int64), np.cumsum(found.counts[:, which], axis=1)), axis=1)
    totals = np.where(bad, 0, sums[:, first[1:]] - sums[:, first[:-1]])
    del sums
    digests = [
        "" if odd else hashlib.sha256("".join([found.groups[p] for p in which[a:b].tolist()])[:-1].encode()).hexdigest()
        for odd, a, b in zip(bad.tolist(), first.tolist(), first[1:].tolist())
    ]
    kept = ~bad[owner]
    text, piece = owner[kept], which[kept]
    links = found.counts[3]
    pairs, numbers = np.unique(found.pairs, return_inverse=True)
    linked = numbers[spread((np.cumsum(links) - links)[piece], links[piece])]
    linked += np.repeat(text * len(pairs), links[piece])
    linked, times = np.unique(linked, return_counts=True)
    text, linked = np.divmod(linked, max(1, len(pairs)))
    return {
        "n_a": totals[0].tolist(), "n_b": totals[1].tolist(), "n_groups": totals[2].tolist(), "n_links": totals[3].tolist(),
        "groups_sha256": digests, "pairs": pairs, "texts": np.bincount(linked, minlength=len(pairs)),
        "pairs_of": np.bincount(text, minlength=len(texts)), "linked": linked, "times": times,
    }


NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
LINKED = ("pairs_of", "linked", "times")  # of each text: how many pairs, their numbers in the chunk, and how often it links each


def align_tokens(
    docs: DataFrame, tokenizer: str, model: str, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every text, with a space in front, under the
    byte-level ``tokenizer`` (A) and the ``sentencepiece`` ``model`` (B).

    Returns two tables. The first has a row per input row: its id, ``n_a`` and
    ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links to the
    counterpart that most documents link with their A id, ties included),
    ``count_sum`` (over links, the documents that link the same ids) and
    ``groups_sha256`` of the groups as ``a1,a2|b1;a3|b2,b3``. The second has a
    row per pair of ids: ``a_id``, ``b_id``, ``n_docs`` and ``best``.

    Texts that are null or empty, or that the tokens of a side don't spell
    exactly, have no tokens: zeros and an empty digest. Repeated rows count
    each; empty tables give empty ones; other columns are not read. A worker
    holds one chunk of about four million characters, or one longer text, and a
    task joins a few chunks to their counts, however many the corpus has."""
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = held(("aligner", tokenizer, model), lambda: Aligner(tokenizer, model))
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in batches_by_size((x.as_py() or "" for x in batch.column(1)), CHUNK_CHARS):
                row = aligned_chunk(aligner, texts)
                columns = {"chunk": pa.array([chunk]), "ids": pa.array([batch.column(0).slice(at, len(texts)).to_pylist()], pa.list_(batch.column(0).type))}
                for name, value in row.items():
                    item = pa.string() if name == "groups_sha256" else pa.int32() if name in LINKED else pa.int64()
                    columns[name] = pa.array([value], pa.list_(item))
                yield pa.RecordBatch.from_pydict(columns)
                at, chunk = at + len(texts), chunk + 1

    lists = ", ".join(f"{n} array<bigint>" for n in NUMBERS)
    linked = ", ".join(f"{n} array<int>" for n in LINKED)
    schema = f"chunk bigint, ids array<{kind}>, {lists}, groups_sha256 array<string>, pairs array<bigint>, texts array<bigint>, {linked}"
    chunks = written(rows.mapInArrow(run, schema), "aligned", SMALL_ROW_GROUPS)
    tasks = chunks.count() // CHUNKS_PER_TASK + 1

    held_pairs = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "texts")).alias("place", "held")).select(
        "chunk", "place", F.col("held.pairs").alias("pair"), F.col("held.texts").alias("texts")
    )
    a_id = F.shiftright("pair", 32)
    highest = F.max("n_docs").over(Window.partitionBy("a_id"))  # at most a row per id of B
    counts = held_pairs.groupBy("pair").agg(F.sum("texts").alias("n_docs")).withColumn("a_id", a_id)
    counts = written(counts.withColumn("best", F.col("n_docs") == highest), "pair-counts")

    known = F.sort_array(F.collect_list(F.struct("place", "n_docs", "best")))
    returned = held_pairs.select("chunk", "place", "pair").join(counts, "pair").repartition(tasks, "chunk")
    returned = returned.groupBy("chunk").agg(known.alias("known"))
    returned = returned.select(
        F.col("chunk").alias("of_chunk"), F.col("known.n_docs").alias("docs_of_pair"), F.col("known.best").alias("best_pair")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                pairs_of, linked, times = (row[n].flatten().to_numpy() for n in LINKED)
                ends, both = np.cumsum(pairs_of), []
                for name in ("best_pair", "docs_of_pair"):
                    value = row[name].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                    sums = np.concatenate(([0], np.cumsum(value[linked] * times)))
                    both.append(pa.array(sums[ends] - sums[ends - pairs_of], pa.int64()))
                columns = [row[n].flatten() for n in ("ids", *NUMBERS)]
                yield pa.RecordBatch.from_arrays([*columns, *both, row["groups_sha256"].flatten()], names)

    names = [id_column, *NUMBERS, "n_best", "count_sum", "groups_sha256"]
    whole = chunks.drop("pairs", "texts").repartition(tasks, "chunk")
    whole = whole.join(returned, whole.chunk == returned.of_chunk, "left")
    numbers = ", ".join(f"{n} bigint" for n in names[1:-1])
    result = whole.mapInArrow(place, f"`{id_column}` {kind}, {numbers}, groups_sha256 string")
    pairs = counts.select("a_id", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b_id"), "n_docs", "best")
    return result, pairs


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """All documents aligned between the byte-level and the piece vocabulary."""
    docs = read_table(spark, root, "documents")
    return align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))[0]
