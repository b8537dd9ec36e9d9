"""Periodic runs of words against brute force. All texts are made up."""

import random

from clicklens.llm import periodic
from tests.llm.test_corpus import ODD, table


def plain_runs(words, least):
    """Every period at every place, smaller periods first."""
    found = []
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, 2 * p) and not any(a <= i and a + n >= j + p for a, n, _ in found):
                found.append((i, j + p - i, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_brute_force():
    rng = random.Random(6)
    texts = []
    for _ in range(1500):
        words = [rng.choice("abcde"[: rng.choice([1, 2, 3, 5])]) for _ in range(rng.randint(0, 90))]
        if len(words) > 5 and rng.random() < 0.6:
            a = rng.randrange(len(words))
            p = rng.randint(1, max(1, (len(words) - a) // 2))
            words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        texts.append(" ".join(words))
    for least in (5, 12):
        for text, (runs, short) in zip(texts, periodic.runs_of_texts(texts, least)):
            words = text.split()
            assert runs == plain_runs(words, least)
            kept = [w for i, w in enumerate(words) if not any(a + p <= i < a + n for a, n, p in runs)]
            assert short.decode() == " ".join(kept)


def test_periodic_runs_of_odd_rows(spark):
    texts = [*ODD, "head " + "a b c " * 5 + "a tail"]
    rows = {r.doc_id: r for r in periodic.find_runs(table(spark, texts), texts=True).collect()}
    assert len(rows) == len(texts)
    assert [rows[i].n_runs for i in range(len(texts))] == [0] * 8 + [1, 1]
    assert all(rows[i].start is None and rows[i].collapsed == " ".join((ODD[i] or "").split()) for i in (0, 1, 2, 3, 5))
    last = rows[len(texts) - 1]
    assert (last.start, last.length, last.period, last.exponent_milli, last.collapsed) == (1, 16, 3, 5333, "head a b c tail")
    assert periodic.find_runs(table(spark, ["x"]).where("false")).count() == 0
