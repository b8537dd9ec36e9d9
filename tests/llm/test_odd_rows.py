"""Stages on rows with null, repeated and clashing values. All texts are made up."""

from collections import Counter

from clicklens.llm import decontamination, language, sharding, simhash, site_quality
from tests.llm.test_corpus import made_up_language

CLASHING = "found string, row_key string, row string, evidence string, quality string, site_host string, host_share string"


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_documents_are_judged_by_their_own_text(spark):
    short, item = "What is 17 times 23?", "Which river runs through the old town of the northern province?"
    bench = spark.createDataFrame([(1, short), (2, item), (3, "a"), (4, None)], "item_id int, text string")
    rows = [(None, "He asked: what  is 17 TIMES 23? Nobody knew."), (None, "clean"), (5, "clean too"), (5, f"x {item} y"), (6, None)]
    rows += [(7, "(What is 17 times 23?)"), (8, ""), (9, "xWhat is 17 times 23?")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    kept = decontamination.without_benchmark(docs, bench)
    assert rows_of(kept) == Counter([(None, "clean"), (5, "clean too"), (6, None), (8, ""), rows[7]])
    found = decontamination.find_passages(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(None, 1, 0), (5, 2, 0), (7, 1, 0)}


def test_clashing_columns_pass_unchanged(spark):
    one, two = made_up_language(1), made_up_language(2)
    rows = [(i, make(30 + i), lang, "s", *"abcdefg") for i, (make, lang) in enumerate([(one, "one"), (two, "two")] * 40)]
    docs = spark.createDataFrame(rows, f"doc_id int, text string, lang string, source string, {CLASHING}")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 80, 3)], "doc_id int, quality int")
    bench = spark.createDataFrame([(1, "x" * 50)], "item_id int, text string")
    for kept in (
        language.with_known_language(docs), simhash.without_near_duplicates(docs),
        site_quality.good_documents(docs, labels), decontamination.without_benchmark(docs, bench),
    ):
        assert kept.columns == docs.columns and rows_of(kept) == Counter(rows)


def test_texts_with_letters_always_get_a_language():
    known = language.Languages.learn({"one": made_up_language(1)(2000), "two": made_up_language(2)(2000)})
    known.limit({"one": [made_up_language(1)(50)], "two": [made_up_language(2)(50)]})
    texts = ["zzzqqqxxx" * 30, "é", "", "12 !"]
    assert [lang != "und" for lang, _ in known.predict(texts)] == [True, True, False, False]
    assert known.predict(texts, limited=True)[0] == ("und", 0.0)


def test_equal_texts_share_a_shard_if_they_fit(spark):
    texts = [f"group {i % 12} " * 40 for i in range(120)] + [f"single {i}" * 9 for i in range(900)] + ["flood " * 50] * 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = sharding.shard_documents(docs, 4).collect()
    shards, sizes = {}, Counter()
    for r in rows:
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for t, s in shards.items() if not t.startswith("flood"))
    assert max(sizes.values()) < 1.05 * min(sizes.values())
