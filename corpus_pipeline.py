"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and the folder of tables,
and all but the last return the columns of ``documents``, whatever else these are.
Each row is judged by itself: repeated rows and rows with null or repeated ids
take part like any other, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.llm import decontamination, language, packing, simhash, site_quality
from clicklens.llm.tables import written
from clicklens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably of low quality. A null or empty text is
    judged by its source and language alone."""
    return site_quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the corpus's languages, null texts
    and those without letters among them."""
    return language.with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest
    id, where a null id counts as the largest."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark. A null text holds none."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences. A null text packs as an end mark."""
    return packing.pack_table(docs)


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the written result
    of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
