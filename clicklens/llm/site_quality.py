"""Document quality from the text and from where it comes.

A classifier of the text gives each document evidence for or against. Where it
comes from gives the odds before reading it: the labelled documents of its host,
and of the path within the host. A site with few labels tells little, so its
share of good documents is shrunk towards that of the level above, the more the
less sites differ (empirical Bayes).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.tables import written
from clicklens.llm.workers import held
from clicklens.sources.tables import read_table

PAIRS = 1024
FEATURES = PAIRS + 2
FEW_BYTES = 100


def features(text: str) -> np.ndarray:
    """Shares of hashed pairs of neighbouring bytes, as a unit vector of their
    square roots; then the shares of words that repeat the word before them and
    of words seen earlier in the text beyond what its length explains."""
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    pairs = ((raw[:-1] * 256 + raw[1:]) * np.uint32(2654435761)) >> np.uint32(22)
    out = np.empty(FEATURES, np.float32)
    out[:PAIRS] = np.sqrt(np.bincount(pairs, minlength=PAIRS) / max(len(pairs), 1))
    words = text.split()
    out[PAIRS] = np.sqrt(sum(map(eq, words, words[1:])) / max(len(words), 1))
    out[PAIRS + 1] = 1 - np.log1p(len(set(words))) / np.log1p(max(len(words), 1))
    return out


def certainty(text: str) -> float:
    """From 0 to 1: a short text is weak evidence, whatever it holds."""
    return len(text) / (len(text) + FEW_BYTES)


@dataclass
class TextEvidence:
    """Logistic regression whose score is the logarithm of how much likelier
    the text is among good documents than among others."""

    weights: np.ndarray
    center: np.ndarray
    bias: float

    @classmethod
    def fit(cls, texts: list[str], good: np.ndarray, steps: int = 400, decay: float = 1e-4) -> TextEvidence:
        w, center, b = np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32), 0.0
        if len(set(good.tolist())) < 2:
            return cls(w, center, b)
        x = np.stack([features(t) for t in texts])
        center = x.mean(0)
        x = (x - center) * np.array([certainty(t) for t in texts], np.float32)[:, None]
        share = good.mean()
        balance = np.where(good == 1, 0.5 / share, 0.5 / (1 - share)) / len(good)
        speed, speed_b = np.zeros_like(w), 0.0
        for _ in range(steps):
            error = ((1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - good) * balance).astype(np.float32)
            speed = np.float32(0.9) * speed - np.float32(20) * (error @ x + np.float32(decay) * w)
            speed_b = 0.9 * speed_b - 0.5 * float(error.sum())
            w, b = w + speed, b + speed_b
        return cls(w, center, b)

    def score(self, text: str | None) -> float:
        if not text:
            return 0.0
        return float(certainty(text) * ((features(text) - self.center) @ self.weights) + self.bias)


def fit_evidence(docs: DataFrame, labels: DataFrame, sample_rows: int, id_column: str) -> TextEvidence:
    """Fit on the ``sample_rows`` labelled documents first in order of their
    ids' hashes."""
    chosen = labels.orderBy(F.xxhash64(id_column), "good").limit(sample_rows)
    texts = docs.where("text is not null").select(id_column, "text")
    rows = texts.join(F.broadcast(chosen), id_column).orderBy(F.xxhash64(id_column), "text", "good").toPandas()
    return TextEvidence.fit(rows["text"].tolist(), rows["good"].to_numpy(float))


def shrunk(sites: DataFrame, prior: Column) -> DataFrame:
    """Add ``share``: the good share among a site's ``n`` labels, shrunk towards
    ``prior``. The prior counts as many labels as the sites' differences allow:
    many where the sites' shares differ no more than chance makes them."""
    spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - prior, 2))
    chance = F.sum(prior * (1 - prior))
    within = F.sum(F.col("n") * prior * (1 - prior))
    between = (spread - chance) / F.sum("n")
    strength = sites.agg(
        F.when(between > 0, F.least(F.greatest(within / F.sum("n") / between - 1, F.lit(2.0)), F.lit(1000.0)))
        .otherwise(1000.0)
        .alias("strength")
    )
    return sites.crossJoin(F.broadcast(strength)).withColumn(  # one row
        "share", (F.col("good") + F.col("strength") * prior) / (F.col("n") + F.col("strength"))
    ).drop("strength")


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    id_column: str = "doc_id",
    host_column: str = "source",
    path_column: str = "lang",
) -> DataFrame:
    """The documents with ``evidence`` (log odds from the text), ``site_share``
    (good share expected at its path) and ``quality`` (probability that the
    document is good).

    ``labels`` has the id and ``quality`` 0 or 1; rows with nulls are ignored.
    A null or empty text has no evidence; a null host or path is a site of its
    own; a site without labels takes the share of its host, or of all. Without
    labels every share is one half. All columns and repeated rows are kept;
    columns with the three new names are replaced."""
    new = ["evidence", "site_share", "quality"]
    docs = docs.drop(*new)
    known = labels.where(F.col(id_column).isNotNull() & F.col("quality").isNotNull())
    known = known.groupBy(id_column).agg(F.max("quality").cast("int").alias("good"))
    evidence = docs.sparkSession.sparkContext.broadcast(fit_evidence(docs, known, sample_rows, id_column))
    model = uuid.uuid4().hex

    @F.pandas_udf("double")
    def score(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = held(model, lambda: evidence.value)
        for texts in series:
            yield pd.Series([known.score(t) for t in texts], dtype=float)

    host, path = F.coalesce(F.col(host_column).cast("string"), F.lit("")), F.coalesce(F.col(path_column).cast("string"), F.lit(""))
    places = docs.select(id_column, host.alias("site_host"), path.alias("site_path")).join(known, id_column)
    counts = [F.sum("good").alias("good"), F.count(F.lit(1)).alias("n")]
    # Written, so that the labels are joined once and Spark knows the sites' size.
    paths = written(places.groupBy("site_host", "site_path").agg(*counts), "sites")
    hosts = paths.groupBy("site_host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    sums = hosts.agg(F.sum("good"), F.sum("n")).first()
    overall = F.lit((sums[0] + 0.5) / (sums[1] + 1) if sums[1] else 0.5)
    hosts = shrunk(hosts, overall).select(F.col("site_host"), F.col("share").alias("host_share"))
    hosts = written(hosts, "hosts")
    paths = shrunk(paths.join(hosts, "site_host"), F.col("host_share"))
    paths = written(paths.select("site_host", "site_path", F.col("share").alias("path_share")), "paths")
    scored = (
        docs.select(F.struct("*").alias("row"), host.alias("site_host"), path.alias("site_path"), score("text").alias("evidence"))
        .join(hosts, "site_host", "left")
        .join(paths, ["site_host", "site_path"], "left")
        .withColumn("site_share", F.coalesce("path_share", "host_share", overall))
    )
    odds = F.log(F.col("site_share") / (1 - F.col("site_share"))) + F.col("evidence")
    return scored.withColumn("quality", 1 / (1 + F.exp(-odds))).select("row.*", *new)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is good, and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    found = score_documents(docs, read_table(spark, root, "labels"))
    return found.select("doc_id", "evidence", "site_share", "quality", (F.col("quality") >= 0.5).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that are good with a probability of at least ``least``."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("row"))
    return score_documents(rows, labels).where(F.col("quality") >= least).select("row.*")
