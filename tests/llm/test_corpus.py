"""Corpus operators against brute force, round trips and held-out labels.

All texts here are made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import chat, decontamination, language, packing, quality_rules, sharding, simhash, site_quality
from clicklens.llm import token_counts, token_files
from clicklens.llm.tokens import TokenIds, tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, part string, length string"
ODD = [None, "", " ", "a", "a", "  two  spaces \n\n lines\t", "<|endoftext|> </s> [INST]", "日本語 texte ß", "x y " * 3000]


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, None, "p", "l") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def ids():
    return TokenIds(tokenizer_file("byte_bpe_50k.json"))


def test_quick_ids_equal_the_library(ids):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab1 \n\t.,'é　s—𝒳") for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    texts += [t or "" for t in ODD] + [" " * 200_000 + "x"]
    assert ids.quick and ids.encode(texts) == [ids.whole(t) for t in texts]
    plain = TokenIds(tokenizer_file("byte_bpe_50k.json"), plain=True)
    assert plain.encode(texts) == [plain.whole(t) for t in texts]


def test_packing_is_whole_gapless_and_tight(spark, ids):
    rng = random.Random(1)
    texts = ODD + [" ".join("word" for _ in range(rng.randint(1, 60))) for _ in range(200)]
    rows = packing.pack_documents(table(spark, texts), tokenizer_file("byte_bpe_50k.json"), capacity=64).collect()
    pieces = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert b"".join(r.tokens for r in own) == ids.whole(text or "") + bytes(4)
        assert all(r.length == 64 for r in own[1:])
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    room = []  # what plain best-fit-decreasing leaves in its sequences
    for n in sorted((r.length for r in rows), reverse=True):
        best = min((i for i, free in enumerate(room) if free >= n), key=room.__getitem__, default=None)
        if best is None:
            room.append(64 - n)
        else:
            room[best] -= n
    assert max(ends.values()) <= 64 and len(ends) <= len(room)


def test_token_counts(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    model = token_counts.PieceCounter(path).model
    texts = ODD + ["long words here " * 20_000]
    for r in token_counts.count_tokens(table(spark, texts), path).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))


def test_token_files_round_trip(spark, ids, scratch):
    path = os.path.join(scratch, "ids")
    token_files.write_token_files(table(spark, ODD[::-1]), path, tokenizer_file("byte_bpe_50k.json"))
    start = 0
    for r in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        assert r.tokens == ids.whole(ODD[::-1][r.doc_id] or "") + np.array([2], "<u4").tobytes()
        assert r.start == start
        start += r.n_tokens


@pytest.mark.parametrize("top", [1, 2, 300, 70_000, 2**32 - 1])
def test_frames_round_trip(top):
    values = np.random.default_rng(0).integers(0, top, 1000, dtype=np.uint32)
    values[::97] = top
    for share in (0.5, 0.99):
        assert (token_files.unpack_frame(memoryview(token_files.pack_frame(values, share))) == values).all()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    base = [f"w{rng.randint(0, 9999)}" for _ in range(300)]
    texts = list(ODD)
    for i in range(80):
        words = list(base)
        for _ in range(i % 8):
            words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    bits = [simhash.fingerprint(t, 4) & (2**64 - 1) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= 4) for a in bits]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert got == dict(enumerate(label))


def test_fingerprint_index_is_never_broadcast(spark):
    prints = spark.createDataFrame([(i,) for i in range(50)], "bits bigint")
    plan = simhash.near_pairs(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_row_stays_of_each_group_whatever_the_ids(spark):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(50)) for w in ("red", "blue", "green", "grey"))
    rows = [(7, one), (7, one), (None, two), (None, two), (3, three), (5, three), (5, four), (None, four)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(7, one), (None, two), (3, three), (5, four)])


def test_benchmark_passages(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    item, other = " ".join(words[:40]), " ".join(words[40:80])
    edited = item[:50] + "X" + item[52:120] + item[121:]
    texts = [None, "", item, "before " + edited.upper().replace(" ", "\n ") + " after", " ".join(words[100:])]
    bench = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id int, text string")
    found = decontamination.find_passages(table(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2, 1), (3, 1)}


def test_parts_of_benchmark_items_and_reworded_ones(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(9000)]
    items, copies = [], []
    for i, n in enumerate([14, 18, 25, 32, 60, 90]):
        item = words[i * 100 : i * 100 + n]
        items.append((i, " ".join(item)))
        changed = [*item[: n // 2], "zuvor", *item[n // 2 + 1 :]]
        copies += [(i, part) for part in (item[-(-n // 10) :], item[: n - n // 4], changed)]
    texts = [" ".join(["before", *part, "after"]) for _, part in copies]
    texts.append(" ".join([*words[1000:], *copies[0][1]]))  # longer than one slice
    clean = [" ".join(words[k : k + 200]) for k in range(1000, 8000, 200)]
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_passages(table(spark, texts + clean), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*enumerate(i for i, _ in copies), (len(copies), 0)}


def test_rules_equal_plain_python(spark):
    texts = [*ODD, "a b c d e " * 5 + "f g", "one two\none two\n \n \nthree", "| $ x " * 9]
    for r in quality_rules.judged(table(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = text.split() if text.isascii() else text.replace("　", "_").split()
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)
        )
    assert quality_rules.judged(table(spark, texts)).where("doc_id = 11").first().broken is not None


def test_languages_and_quality_on_held_out_labels(spark, mid_root):
    found = language.document_languages(spark, mid_root).join(spark.read.parquet(f"{mid_root}/documents.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{mid_root}/labels.parquet")
    docs = spark.read.parquet(f"{mid_root}/documents.parquet")
    told = F.crc32(F.col("doc_id").cast("string")) % 3 > 0
    scored = site_quality.score_documents(docs, labels.where(told)).select("doc_id", F.col("quality").alias("p"))
    held = scored.join(labels.where(~told), "doc_id").agg(F.avg(((F.col("p") >= 0.5) == (F.col("quality") == 1)).cast("int")))
    assert held.first()[0] > 0.95


def made_up_language(seed, letters="abcdefghijklmnoprstu"):
    """Texts of given numbers of words from a vocabulary of 400 syllable pairs."""
    rng = random.Random(seed)
    syllables = ["".join(rng.choice(letters) for _ in range(3)) for _ in range(40)]
    words = [rng.choice(syllables) + rng.choice(syllables) for _ in range(400)]
    return lambda n: " ".join(rng.choice(words) for _ in range(n))


def test_short_texts_where_one_language_has_a_small_sample():
    one, two = made_up_language(1), made_up_language(2)
    known = language.Languages.learn({"one": one(5000), "two": two(300)})
    assert [x for x, _ in known.predict([one(5) for _ in range(50)])] == ["one"] * 50
    assert [x for x, _ in known.predict([two(5) for _ in range(50)])] == ["two"] * 50


def test_texts_in_no_labelled_language_are_dropped(spark):
    one, two, other = map(made_up_language, (1, 2, 3))
    rows = [(i, make(20 + i), lang) for i, (make, lang) in enumerate([(one, "one"), (two, "two"), (other, None)] * 60)]
    rows.append((len(rows), one(60) + " " + two(60), None))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = {r.doc_id for r in language.with_known_language(docs).collect()}
    assert kept == {i for i, _, lang in rows if lang} | {len(rows) - 1}


def test_shards_are_even_and_slots_gapless(spark):
    texts = ODD + ["copy"] * 300 + [f"text {i} " * (i % 50) for i in range(600)]
    rows = sharding.shard_documents(table(spark, texts), 4).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        assert r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(texts) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_have_even_tokens_without_plain_spaces(spark):
    texts = [f"{i:04}" + "\t7" * 200 for i in range(300)] + [f"{i:04}" + "information" * 36 + "info" for i in range(300)]
    rows = sharding.shard_documents(table(spark, texts), 4).collect()
    count = token_counts.PieceCounter(tokenizer_file("piece_bpe_32k.model")).count(texts)
    tokens = Counter()
    for r in rows:
        tokens[r.shard] += count[r.doc_id]
    assert max(tokens.values()) < 1.04 * min(tokens.values())


def test_conversations_round_trip_with_shared_turns(spark, scratch):
    rows = [(c, t, r, x) for c in range(6) for t, (r, x) in enumerate([("user", "hi"), ("assistant", f"<|end|> {c % 3} \\|>")])]
    rows += [(9, None, None, None), (9, 1, "user", "hi"), (9, 1, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").coalesce(1)
    path, tokenizer = os.path.join(scratch, "chat"), tokenizer_file("byte_bpe_50k.json")
    chat.write_conversations(turns, path, tokenizer)
    texts, members = chat.read_conversations(spark, path, tokenizer)
    for r in members.join(texts, "tree_key").collect():
        own = [(b or "", x or "") for c, _, b, x in rows if c == r.id]
        assert chat.read_turns(r.formatted) == own
        assert r.trained == "".join(x for b, x in own if b == "assistant")


def test_empty_tables(spark):
    empty = table(spark, ["x"]).where("false")
    path = tokenizer_file("byte_bpe_50k.json")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    results = [
        packing.pack_documents(empty, path), token_counts.count_tokens(empty, path), simhash.near_duplicates(empty),
        decontamination.find_passages(empty, bench), quality_rules.judged(empty), sharding.shard_documents(empty, 4),
        site_quality.score_documents(empty, labels), language.with_known_language(empty),
    ]
    assert [r.count() for r in results] == [0] * len(results)
