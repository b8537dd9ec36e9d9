"""Language of a text by cross-parsing.

A sample of labelled text per language becomes a suffix automaton, which knows
every substring of the sample. A new text is parsed into the longest phrases
that occur there. Text in the sample's language has long matches and so needs
few phrases: the language with the fewest, each weighted with the bits that
name a place in the sample, wins. Where even the winner needs far more than for
labelled texts of its own, the text is in none of the languages.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.chars import code_points, folds, letters
from clicklens.llm.tokens import batches_by_size
from clicklens.llm.workers import held
from clicklens.sources.tables import read_table

UNKNOWN = "und"
OTHER = 1
BLOCK = 256
LENGTHS = [4, 16, 64, 256, 1024]


def suffix_automaton(codes: list[int], symbols: int) -> np.ndarray:
    """Transitions of the automaton that accepts all substrings of ``codes``:
    a row per state, a column per symbol, -1 where there is none."""
    nexts: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for c in codes:
        new = len(nexts)
        nexts.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and c not in nexts[at]:
            nexts[at][c] = new
            at = links[at]
        if at >= 0:
            to = nexts[at][c]
            if lengths[to] == lengths[at] + 1:
                links[new] = to
            else:
                copy = len(nexts)
                nexts.append(nexts[to].copy())
                links.append(links[to])
                lengths.append(lengths[at] + 1)
                while at >= 0 and nexts[at].get(c) == to:
                    nexts[at][c] = copy
                    at = links[at]
                links[to] = links[new] = copy
        last = new
    table = np.full((len(nexts), symbols), -1, np.int32)
    for state, row in enumerate(nexts):
        for c, to in row.items():
            table[state, c] = to
    return table


@dataclass
class Languages:
    """Parsers of all languages. ``symbol`` maps code points to the automata's
    alphabet: 0 for all but letters, ``OTHER`` for letters no sample has. One
    more symbol, ``end``, fills up a text's last block and starts no phrase.
    ``limits`` has for each language the most bits a letter may take in texts of
    up to each of the ``LENGTHS``, and in longer ones."""

    names: list[str]
    symbol: np.ndarray
    steps: list[np.ndarray]
    weights: list[float]
    end: int
    limits: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def learn(cls, samples: dict[str, str], most_symbols: int = 128) -> Languages:
        folded = {name: folds()[code_points(text)] for name, text in samples.items()}
        seen = Counter(c for text in folded.values() for c in text[letters()[text]].tolist())
        known = [c for c, _ in seen.most_common(most_symbols - 3)]
        by_fold = np.where(letters(), OTHER, 0).astype(np.uint8)
        by_fold[known] = np.arange(2, len(known) + 2)
        end = len(known) + 2
        symbols = end + 1
        out = cls(sorted(samples), by_fold[folds()], [], [], end)
        for name in out.names:
            codes = by_fold[folded[name]]
            codes = codes[(codes != 0) | (np.roll(codes, 1) != 0)]
            table = suffix_automaton(codes.tolist(), symbols)
            table[:, OTHER] = -1
            table[:, end] = np.arange(len(table))
            # Where no phrase goes on, a new one starts at the root. A step is
            # the next row's start, doubled, plus 1 if it starts a phrase.
            restart = np.maximum(table[0], 0) * symbols * 2 + 1
            out.steps.append(np.where(table >= 0, table * symbols * 2, restart).astype(np.int32).ravel())
            out.weights.append(float(np.log2(max(len(codes), 2))))
        return out

    def limit(self, labelled: dict[str, list[str]]) -> None:
        """Fit the limits on texts that are not in the samples, each also cut to
        shorter ones. A language without such texts gets no limit, nor do texts
        of up to four letters, which fit any language."""
        for name, texts in labelled.items():
            cut = [text[:n] for text in texts for n in (*LENGTHS, None)]
            if not cut:
                continue
            _, size, least = self.costs(cut)
            group = np.searchsorted(LENGTHS, size)
            limits = np.full(len(LENGTHS) + 1, np.inf)
            for k in range(1, len(limits)):
                own = least[(group == k) & (size > 0)]
                if len(own):
                    limits[k] = max(1.5 * own.mean(), own.mean() + 6 * own.std())
                else:
                    limits[k] = limits[k - 1]
            self.limits[name] = limits

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text and language the bits a letter takes, the number of
        letters, and the bits a letter takes if each block is parsed in the
        language that suits it best, as in texts of several languages. Phrases
        end every ``BLOCK`` characters, in all languages alike, so that blocks
        are parsed side by side."""
        codes, owners, size = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = self.symbol[code_points(text)]
            own = own[(own != 0) | (np.roll(own, 1) != 0)]
            size[i] = np.count_nonzero(own)
            count = -(-len(own) // BLOCK)
            codes.append(np.pad(own, (0, count * BLOCK - len(own)), constant_values=self.end))
            owners.append(np.full(count, i))
        rows = np.ascontiguousarray(np.concatenate(codes).reshape(-1, BLOCK).T).astype(np.int32)
        owner = np.concatenate(owners)
        bits = np.zeros((len(texts), len(self.names)))
        least = np.full(rows.shape[1], np.inf)
        for k, (steps, weight) in enumerate(zip(self.steps, self.weights)):
            state = np.zeros(rows.shape[1], np.int32)
            phrases = np.ones(rows.shape[1], np.int32)
            for row in rows:
                step = steps[state + row]
                phrases += step & 1
                state = step >> 1
            bits[:, k] = np.bincount(owner, phrases, len(texts)) * weight
            least = np.minimum(least, phrases * weight)
        letters_in = np.maximum(size, 1)
        return bits / letters_in[:, None], size, np.bincount(owner, least, len(texts)) / letters_in

    def predict(self, texts: list[str], limited: bool = False) -> list[tuple[str, float]]:
        """Language and score of each text: how much cheaper the best language
        is than the next, from 0 (a tie; the first name wins) to 1. Texts without
        letters are ``und``, as are, if ``limited``, those beyond the limit of
        their best language."""
        costs, size, least = self.costs(texts)
        group = np.searchsorted(LENGTHS, size)
        out = []
        for i, own in enumerate(costs):
            if not size[i] or not self.names:
                out.append((UNKNOWN, 0.0))
                continue
            order = np.argsort(own, kind="stable")
            limits = self.limits.get(self.names[order[0]]) if limited else None
            if limits is not None and least[i] > limits[group[i]]:
                out.append((UNKNOWN, 0.0))
                continue
            margin = 1 - own[order[0]] / own[order[1]] if len(order) > 1 else 1.0
            out.append((self.names[order[0]], float(margin)))
        return out


def learn_languages(
    labelled: DataFrame, sample_rows: int = 60, sample_chars: int = 40_000, id_column: str = "doc_id"
) -> Languages:
    """Fit on a bounded sample: of each value of ``lang`` the texts first in
    order of their ids' hashes. Every fourth serves to fit the limits, as do some
    after the first ``sample_rows`` others, which give ``sample_chars``
    characters, an equal share from each text at least."""
    known = labelled.where("lang is not null and text is not null")
    known = known.select("lang", F.xxhash64(id_column).alias("nth"), "text")
    # Only hashes go to one task per language; the texts follow where theirs is low enough.
    order = F.row_number().over(Window.partitionBy("lang").orderBy("nth"))
    last = known.select("lang", "nth").withColumn("place", order).where(F.col("place") <= 4 * sample_rows)
    last = last.groupBy(F.col("lang").alias("of_lang")).agg(F.max("nth").alias("last"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("nth", "text"))
    rows = (
        known.join(F.broadcast(last), (F.col("lang") == F.col("of_lang")) & (F.col("nth") <= F.col("last")))  # a row per language
        .withColumn("place", place)
        .where(F.col("place") <= 4 * sample_rows)
        .withColumn("outside", (F.col("place") % 4 == 0) | (F.col("place") > sample_rows * 4 / 3))
        .withColumn("chars", F.when(F.col("outside"), 4000).otherwise(sample_chars))
        .select("lang", "place", "outside", F.expr("substring(text, 1, chars)").alias("text"))
        .toPandas()
    )
    samples, outside = {}, {}
    for lang, own in rows.sort_values("place").groupby("lang"):
        outside[lang] = own.text[own.outside].tolist()
        texts = sorted(own.text[~own.outside], key=len)
        held = []
        for left, text in zip(range(len(texts), 0, -1), texts):
            share = (sample_chars - sum(map(len, held))) // left
            held.append(text[:share])
        samples[lang] = " ".join(held)
    languages = Languages.learn(samples)
    languages.limit(outside)
    return languages


def language_of(spark: SparkSession, languages: Languages, text: Column, limited: bool = False) -> Column:
    """A struct ``lang_pred, score`` for each text. Null texts and texts without
    letters give ``und`` and 0; if ``limited``, so do those in no language."""
    shared = spark.sparkContext.broadcast(languages)  # bounded by the samples' size
    model = uuid.uuid4().hex

    @F.pandas_udf("lang_pred string, score double")
    def predict(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = held(model, lambda: shared.value)
        for texts in series:
            found = [x for group in batches_by_size(texts.fillna("")) for x in known.predict(group, limited)]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document. A quarter of them, chosen by a
    checksum of their ids, is held out of the fit."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    languages = learn_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_of(spark, languages, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def with_known_language(docs: DataFrame, least: float = 0.002) -> DataFrame:
    """The documents whose text is in one of the languages that the table's own
    ``lang`` column names: no letters, far more bits a letter than labelled texts
    take, or hardly a difference between two languages, rejects."""
    found = language_of(docs.sparkSession, learn_languages(docs), F.col("text"), limited=True)
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least)).select("row.*")
