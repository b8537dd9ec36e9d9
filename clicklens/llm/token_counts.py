"""Token counts of whole texts.

Only lengths leave the Python workers. Inside a worker, texts are encoded in
groups of about equal size, and a very long text is first cut at spaces where
the tokenizer can't join the two sides, so one text never needs much memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.tokens import batches_by_size, token_ids, tokenizer_file
from clicklens.llm.workers import held
from clicklens.sources.tables import read_table

LONG_TEXT = 50_000


class PieceCounter:
    """Counts for a ``sentencepiece`` model, without begin or end tokens."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        # With no piece across a word start, a word after a single space is
        # encoded as it would be at the start of a text.
        self.cuts = not any("▁" in n.lstrip("▁") for n in names) and self.model.encode("a a") == 2 * self.model.encode("a")

    def parts(self, text: str) -> Iterator[str]:
        a = 0
        while self.cuts and len(text) - a > LONG_TEXT:
            b = text.find(" ", a + LONG_TEXT // 2)
            while 0 < b < len(text) - 1 and (text[b - 1].isspace() or text[b + 1].isspace()):
                b = text.find(" ", b + 1)
            if not 0 < b < len(text) - 1:
                break
            yield text[a:b]
            a = b + 1
        yield text[a:]

    def count(self, texts: list[str]) -> list[int]:
        parts = [(i, p) for i, t in enumerate(texts) for p in self.parts(t)]
        counts, at = [0] * len(texts), 0
        for group in batches_by_size(p for _, p in parts):
            for ids in self.model.encode(group, num_threads=1):
                counts[parts[at][0]] += len(ids)
                at += 1
        return counts


class IdCounter:
    """Counts for a ``tokenizers`` file."""

    def __init__(self, path: str):
        self.ids = token_ids(path)

    def count(self, texts: list[str]) -> list[int]:
        return [len(x) // 4 for group in batches_by_size(texts) for x in self.ids.encode(group)]


def counter(path: str) -> PieceCounter | IdCounter:
    if path.endswith(".model"):
        return held(("piece counts", path), lambda: PieceCounter(path))
    return IdCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty: zero bytes and tokens. Repeated rows are
    counted each. Other columns are not read."""
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer).count
        for batch in batches:
            text = pc.fill_null(batch.column(1), "")
            n = pa.array(count(text.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(text).cast(pa.int64()), n, pc.greater(n, limit)],
                [id_column, "n_bytes", "n_tokens", "over_limit"],
            )

    return rows.mapInArrow(run, f"`{id_column}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of each text; a null text has none."""

    @F.pandas_udf("bigint")
    def run(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(tokenizer).count
        for texts in series:
            yield pd.Series(count(texts.fillna("").tolist()), dtype="int64")

    return run(text)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, for budgets and length limits."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
