"""The cascade of quality rules. All texts are made up."""

import pytest
from pyspark.sql import functions as F

from clicklens.llm import quality_rules
from clicklens.llm.quality_rules import RULES, Rule, cheapest_first, first_broken

PROSE = "The old mill by the river was sold last spring to a family from the north"
BROKEN = {
    "symbols": "# $ % & | < > * # words and more of them here",
    "repeated lines": "same line here\n" * 6 + "another one",
    "word length": "a b c d e f g h i j k l",
    "letters": "12 345 67 890 12 345 67 890 word 11",
    "links": "see http://a.example/x http://b.example/y http://c.example/z for more of it",
    "stretched characters": "well noooooooooooooooooooooooooooooooooooooooooo way that is so long",
    "cut lines": "The first line ends early...\nThe second does too…\nThe third is whole",
    "list items": "- one thing\n- another thing\n* and a third",
}


def test_each_rule_rejects_its_text_and_leaves_prose(spark):
    assert set(BROKEN) == {r.name for r in RULES}
    for rule in RULES:
        texts = [(1, BROKEN[rule.name]), (2, PROSE), (3, ""), (4, None)]
        rows = quality_rules.measured(spark.createDataFrame(texts, "doc_id long, text string"))
        assert [r.doc_id for r in rows.where(rule.rejects).collect()] == [1], rule.name


def test_a_rejected_document_meets_no_later_rule(spark):
    fails = Rule("fails when run", "raise_error('a later rule ran') IS NULL")
    rows = spark.createDataFrame([(1, "bad")], "doc_id long, text string")
    first = Rule("first", "text = 'bad'")
    assert rows.select(first_broken([first, fails])).first()[0] == "first"
    with pytest.raises(Exception, match="a later rule ran"):
        rows.select(first_broken([fails, first])).collect()


def test_rules_are_ordered_by_new_rejections_per_second():
    a, b, c, d = (Rule(x, "true") for x in "abcd")
    rejected = {a: {1, 2, 3, 4}, b: {1, 2, 3}, c: {5}, d: set()}
    # b rejects most per second at first; what a adds to it is then worth less than c.
    assert cheapest_first(rejected, {a: 2.0, b: 1.0, c: 0.9, d: 0.1}) == [b, c, a, d]


def test_columns_of_the_documents_stay(spark):
    rows = [(1, None, "mine", 5, 7), (1, None, "mine", 5, 7), (None, PROSE, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, runs long, n_words int")
    got = quality_rules.judged(docs)
    assert got.columns == ["doc_id", "text", "words", "runs", *quality_rules.MEASURES, "broken"]
    assert sorted(map(str, map(tuple, got.select("doc_id", "text", "words", "runs", "n_words").collect()))) == sorted(
        map(str, [(1, None, "mine", 5, 0)] * 2 + [(None, PROSE, None, None, 16)])
    )


def test_verdicts_of_the_query(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text")
    got = quality_rules.document_rules(spark, small_root).join(docs, "doc_id")
    symbols = F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    wrong = (F.coalesce(symbols, F.lit(0)) != F.col("n_symbols")) | (failed != F.col("base_failed")) | (failed & F.col("kept"))
    assert got.count() == docs.count() and got.where(wrong).count() == 0
