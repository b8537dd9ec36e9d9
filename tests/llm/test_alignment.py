"""Token alignment against plain Python over whole texts. All texts are made up."""

import hashlib
import random
from collections import Counter, defaultdict

from clicklens.llm import alignment
from clicklens.llm.tokens import tokenizer_file
from tests.llm.test_corpus import ODD, table

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain_alignment(texts):
    """Groups and links of each text, token by token, without cutting it."""
    known = alignment.Aligner(*FILES)
    out = []
    for text in texts:
        sides = []
        for ids, spelt in (
            (known.a.tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, known.a_bytes),
            (known.b.encode(text or ""), known.b_bytes),
        ):
            ends, at = [], 0
            for i in ids:
                ends.append((i, at, at := at + len(spelt[i])))
            sides.append((ends, b"".join(spelt[i] for i in ids)))
        (a, a_text), (b, b_text) = sides
        if not text or not a_text == b_text == (" " + text).encode():
            out.append(None)
            continue
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        spans = list(zip([0, *ends], ends))
        groups = ["|".join(",".join(str(i) for i, s, e in x if lo <= s and e <= hi) for x in (a, b)) for lo, hi in spans]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        out.append((len(a), len(b), ";".join(groups), links))
    return out


def test_alignment_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 300)
    rng = random.Random(9)
    texts = [*ODD[:-1], "x y " * 30, "a ▁b", "same words here", "same words here", "naïve  Überfall's\r\n\r\n don't stop 12345"]
    texts += ["".join(rng.choice(["the ", "and", " ", "ing", "é", "日", "\n", ".", "42", "　", "🙂 ", "Wort"]) for _ in range(25)) for _ in range(60)]
    plain = plain_alignment(texts)
    held = Counter(pair for row in plain if row for pair in set(row[3]))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    rows, pairs = alignment.align_tokens(table(spark, texts), *FILES)
    got = {r.doc_id: tuple(r)[1:] for r in rows.collect()}
    assert len(got) == len(texts)
    for i, row in enumerate(plain):
        if row is None:
            assert got[i] == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = row
        best = sum(held[x] == highest[x[0]] for x in links)
        digest = hashlib.sha256(groups.encode()).hexdigest()
        assert got[i] == (n_a, n_b, groups.count(";") + 1, len(links), best, sum(held[x] for x in links), digest)
    assert {(r.a_id, r.b_id): (r.n_docs, r.best) for r in pairs.collect()} == {
        x: (n, n == highest[x[0]]) for x, n in held.items()
    }


def test_alignment_of_nothing(spark):
    for some in (table(spark, ["x"]).where("false"), table(spark, [None, ""])):
        rows, pairs = alignment.align_tokens(some, *FILES)
        assert rows.count() == some.count() and pairs.count() == 0


def test_memory_does_not_grow_with_the_corpus(spark, monkeypatch):
    texts = [f"word{i} number {i * i}" for i in range(60)]
    aligner = alignment.Aligner(*FILES)
    whole = alignment.aligned_chunk(aligner, texts)
    sizes, align = [], aligner.align
    monkeypatch.setattr(alignment, "ALIGNED_BYTES", 100)
    monkeypatch.setattr(aligner, "align", lambda some: sizes.append(sum(map(len, some))) or align(some))
    parts = alignment.aligned_chunk(aligner, texts)
    assert max(sizes) <= 100 and len(sizes) > 5
    assert all(list(parts[k]) == list(whole[k]) for k in whole)

    # Each text is a chunk here: more of them make more tasks, not larger ones.
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 1)
    rows, _ = alignment.align_tokens(table(spark, texts), *FILES)
    assert rows.rdd.getNumPartitions() >= len(texts) // alignment.CHUNKS_PER_TASK
    assert rows.count() == len(texts)


def test_a_chunk_lists_each_pair_of_a_text_once():
    # What travels to the counts is a list of pairs for each text, however often its words repeat.
    texts = ["other words", "", "", "the same words, " * 200, "the same words, "]
    row = alignment.aligned_chunk(alignment.Aligner(*FILES), texts)
    assert sum(len(row[n]) for n in alignment.LINKED) <= len(texts) + 2 * len(row["pairs"]) * len(texts)
    ends = row["pairs_of"].cumsum()
    for end, n, links in zip(ends, row["pairs_of"], row["n_links"]):
        assert len(set(row["linked"][end - n : end])) == n
        assert row["times"][end - n : end].sum() == links
    assert list(row["pairs_of"][1:3]) == [0, 0]
