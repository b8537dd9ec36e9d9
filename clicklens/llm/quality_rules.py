"""Quality rules as a short-circuit cascade.

A document is rejected by the first rule that it breaks, so the order of the
rules changes no verdict but the work: rules that reject many documents at
little cost go first. Both are estimated on a sample. The measures are computed for
every document; rules that read the text again run only for documents that no
earlier rule rejects. All of it is built from Spark's own functions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.sources.tables import read_table

WORDS = r"filter(split(text, r'[\x20\x09-\x0D]+'), w -> w != '')"

# Per text, from its words and lines. n_repeat_words counts the words in runs of
# five that the text has twice: run hashes with their places in the low bits are
# sorted, and neighbours with equal hashes and words are repeats.
MEASURES = {
    "n_words": "cast(size(words) as bigint)",
    "word_chars": "cast(length(array_join(words, '')) as bigint)",
    "n_symbols": "cast(length(regexp_replace(text, '[^#*$%&|<>]+', '')) as bigint)",
    "n_dup_lines": r"""
        transform(array(filter(split(text, '\n'), l -> l rlike r'[^\x20\x09-\x0D]')),
                  l -> cast(size(l) - size(array_distinct(l)) as bigint))[0]""",
    "n_repeat_words": """
        CASE WHEN size(words) < 6 OR size(array_distinct(runs)) = size(runs) THEN 0L ELSE
        transform(array(named_struct('bits', length(bin(size(words))), 'runs', runs)), r ->
          transform(array(sort_array(transform(r.runs, (h, i) -> shiftleft(h, r.bits) | i))), s ->
            transform(array(sort_array(transform(
              filter(s, (x, i) ->
                (i > 0 AND shiftright(x, r.bits) = shiftright(get(s, i - 1), r.bits)
                  AND slice(words, cast(x & (shiftleft(1L, r.bits) - 1) as int) + 1, 5)
                    = slice(words, cast(get(s, i - 1) & (shiftleft(1L, r.bits) - 1) as int) + 1, 5))
                OR (i < size(s) - 1 AND shiftright(x, r.bits) = shiftright(get(s, i + 1), r.bits)
                  AND slice(words, cast(x & (shiftleft(1L, r.bits) - 1) as int) + 1, 5)
                    = slice(words, cast(get(s, i + 1) & (shiftleft(1L, r.bits) - 1) as int) + 1, 5))),
              x -> x & (shiftleft(1L, r.bits) - 1)))), p ->
              aggregate(transform(p, (x, i) -> least(5L, coalesce(get(p, i + 1) - x, 5L))), 0L, (a, x) -> a + x)
            )[0])[0])[0] END""",
}
RUNS = """transform(sequence(0, greatest(size(words) - 5, 0)), i ->
  xxhash64(get(words, i), get(words, i + 1), get(words, i + 2), get(words, i + 3), get(words, i + 4)))"""


@dataclass(frozen=True)
class Rule:
    """A name and the SQL condition that rejects a document."""

    name: str
    rejects: str


RULES = (
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated lines", r"10 * n_dup_lines > 3 * size(split(text, '\n'))"),
    Rule("word length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("letters", r"10 * size(filter(words, w -> w rlike r'\p{L}')) < 6 * n_words"),
    Rule("links", "10 * size(filter(words, w -> contains(w, '://'))) > 3 * n_words"),
    Rule("stretched characters", r"10 * length(regexp_replace(text, r'(\S)\1{9,}', '')) < 7 * length(text)"),
    Rule("cut lines", r"10 * size(filter(split(text, '\n'), l -> l rlike r'(\.\.\.|…)\s*$')) > 3 * size(split(text, '\n'))"),
    Rule("list items", r"10 * size(filter(split(text, '\n'), l -> l rlike r'^\s*[•●▪‣*-]\s')) > 9 * size(split(text, '\n'))"),
)


def measured(docs: DataFrame) -> DataFrame:
    """Rows with ``words`` and ``MEASURES`` of their ``text``; a null text has none."""
    rows = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = rows.withColumn("words", F.expr(WORDS)).withColumn("runs", F.expr(RUNS))
    return rows.withColumns({name: F.expr(sql) for name, sql in MEASURES.items()}).drop("runs")


def cheapest_first(rejected: dict[Rule, set[int]], seconds: dict[Rule, float]) -> list[Rule]:
    """The rules in the order of rejections per second, where a rule is credited
    only with documents that no rule before it rejects."""
    order, gone, left = [], set(), list(rejected)
    while left:
        # Of rules that reject nothing more, the cheapest goes first.
        best = max(left, key=lambda r: (len(rejected[r] - gone) / seconds[r], -seconds[r]))
        order.append(best)
        left.remove(best)
        gone |= rejected[best]
    return order


def ordered(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 1000, longest: int = 20_000
) -> list[Rule]:
    """The rules in the cascade's order, as tried on a sample: up to ``sample_rows``
    texts of at most ``longest`` characters, from as few partitions as hold them. Its
    measures are kept while the rules run over it, so a rule's time holds none of the
    time that the measures take."""
    texts = docs.select(F.col("text").cast("string").alias("text")).where(F.length("text") <= longest).take(sample_rows)
    sample = measured(docs.sparkSession.createDataFrame(texts, "text string").coalesce(1)).persist()
    try:
        verdicts = sample.select(*[F.coalesce(F.expr(r.rejects), F.lit(False)) for r in rules]).collect()

        def seconds(condition: str) -> float:
            times = []
            for _ in range(3):
                began = time.perf_counter()
                sample.agg(F.count_if(F.expr(condition))).collect()
                times.append(time.perf_counter() - began)
            return min(times)

        reading = seconds("n_words < 0")
        cost = {rule: max(seconds(rule.rejects) - reading, 1e-3) for rule in rules}
    finally:
        sample.unpersist()
    return cheapest_first({rule: {i for i, v in enumerate(verdicts) if v[k]} for k, rule in enumerate(rules)}, cost)


def first_broken(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects, or null. Later conditions are
    not evaluated for a rejected document."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(F.expr(rule.rejects), F.lit(rule.name)).otherwise(verdict)
    return verdict


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """The documents with their measures and ``broken``, the first rule in the
    cascade's order that they break, or null. The order follows measured times, so
    of several broken rules another one may be named in another run; whether a
    document breaks any never changes.

    A null text counts as empty and breaks no rule by itself. Repeated rows are
    judged each, and an empty table gives an empty result. The documents' columns
    stay as they are, but for those named like a measure or ``broken``, which are
    replaced."""
    rows = measured(docs.select(F.struct("*").alias("document"), F.col(text_column).alias("text")))
    own = [F.col("document").getField(c).alias(c) for c in docs.columns if c not in (*MEASURES, "broken")]
    return rows.select(*own, *MEASURES, first_broken(ordered(rows, rules)).alias("broken"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document. Texts of under ten words, or with
    over a fifth of their words in repeated runs, fail before the cascade."""
    rows = judged(read_table(spark, root, "documents").select("doc_id", "text"))
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return rows.select(
        "doc_id", *MEASURES, failed.alias("base_failed"), (~failed & F.col("broken").isNull()).alias("kept")
    )
