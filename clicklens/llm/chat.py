"""Conversations as training data that stores shared turns once.

Conversations that begin alike form a prefix tree. Its turns are written depth
first, so a turn follows its parent's earlier branches. What a turn may attend
to is then not simply all before it, but the spans of its ancestors; and its
positions count on from its parent's end, as if the conversation stood alone.

A turn is written ``<|role|>text<|end|>``. Where a role or text holds something
that could be read as such a mark, a backslash keeps its characters apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.tokens import batches_by_size, token_ids, tokenizer_file
from clicklens.sources.tables import read_table, work_dir

END = "<|end|>"
TURN = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>", re.DOTALL)


def escaped(text: str) -> str:
    """The text with ``<|`` and ``|>`` broken up by a backslash, and with one
    backslash more where some stand between already."""
    return re.sub(r"([<|]\\*)(?=[|>])", r"\1\\", text)


def unescaped(text: str) -> str:
    return re.sub(r"([<|]\\*)\\(?=[|>])", r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in TURN.findall(formatted)]


def common_turns(one: Sequence[str], other: Sequence[str]) -> int:
    """How many turns two conversations share from their start on."""
    return next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


SPAN = "array<struct<begin:bigint,end:bigint>>"
TURNS = (
    "struct<turn_no:int,depth:int,begin:bigint,end:bigint,position:bigint,"
    f"attends:{SPAN},loss_begin:bigint,loss_end:bigint,tokens:binary>"
)


def write_conversations(
    turns: DataFrame, path: str, tokenizer: str, trained_role: str = "assistant", id_column: str = "conv_id"
) -> None:
    """Write all conversations to the new folder ``path``.

    ``turns`` has a row per turn: the conversation's id, ``turn`` (its order),
    ``role`` and ``text``. Null roles and texts count as empty; a null turn
    comes first; turns with equal numbers follow in order of role and text, and
    repeated rows are turns of their own. Other columns are not read.

    ``trees`` holds, for each different conversation, its path as numbers of
    turns in its file part, and the turns first needed by it: ``begin`` and
    ``end`` in the part's stream of tokens, ``position`` of the first token,
    ``attends`` (the ancestors' spans, joined where they touch), the span under
    the loss mask, and the tokens. ``members`` names the conversations of each.
    Each part is complete: a tree that spans two parts has its common turns in
    both."""
    turn = F.struct(
        F.col("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    whole = turns.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    keys = F.transform("turns", lambda t: F.sha2(F.concat(F.sha2(t["role"], 256), t["text"]), 256))
    whole = whole.withColumn("keys", keys).withColumn("tree_key", F.sha2(F.array_join("keys", ""), 256))
    whole.select("id", "tree_key").write.parquet(f"{path}/members")

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, part = token_ids(tokenizer), TaskContext.get().partitionId()
        last: Sequence[str] = []
        stack: list[tuple[int, int, int, int]] = []  # turn_no, begin, end, position
        count = at = 0
        for batch in batches:
            out = []
            shared = [common_turns(a, b) for a, b in zip([last, *batch["keys"]], batch["keys"])]
            texts = (
                text
                for same, turns_of in zip(shared, batch["turns"])
                for t in turns_of[same:]
                for text in (f"<|{escaped(t['role'])}|>", escaped(t["text"]), END)
            )
            encoded = (p for group in batches_by_size(texts) for p in ids.encode(group))
            for tree_key, same, turns_of in zip(batch["tree_key"], shared, batch["turns"]):
                del stack[same:]
                spans: list[list[int]] = []
                for _, a, b, _ in stack:
                    if spans and spans[-1][1] == a:
                        spans[-1][1] = b
                    else:
                        spans.append([a, b])
                new = []
                for depth, t in enumerate(turns_of[same:], same):
                    pieces = [next(encoded) for _ in range(3)]
                    head, body, tail = (len(p) // 4 for p in pieces)
                    position = stack[-1][3] + stack[-1][2] - stack[-1][1] if stack else 0
                    loss = (at + head, at + head + body) if t["role"] == trained_role else (at, at)
                    end = at + head + body + tail
                    attends = [{"begin": a, "end": b} for a, b in spans]
                    new.append((count, depth, at, end, position, attends, *loss, b"".join(pieces)))
                    if spans and spans[-1][1] == at:
                        spans[-1][1] = end
                    else:
                        spans.append([at, end])
                    stack.append((count, at, end, position))
                    count, at = count + 1, end
                names = ("turn_no", "depth", "begin", "end", "position", "attends", "loss_begin", "loss_end", "tokens")
                out.append((tree_key, part, [s[0] for s in stack], [dict(zip(names, n)) for n in new]))
            if len(batch):
                last = batch["keys"].iloc[-1]
            yield pd.DataFrame(out, columns=["tree_key", "part", "path", "turns"])

    trees = whole.select("tree_key", "keys", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    trees.dropDuplicates(["tree_key"]).repartitionByRange("keys").sortWithinPartitions("keys").mapInPandas(
        emit, f"tree_key string, part int, path array<int>, turns array<{TURNS}>"
    ).write.parquet(f"{path}/trees")


def read_conversations(spark: SparkSession, path: str, tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """What ``write_conversations`` wrote: ``tree_key``, the ``formatted`` text
    and the ``trained`` texts of each different conversation, and the ``id`` and
    ``tree_key`` of every conversation."""
    trees = spark.read.parquet(f"{path}/trees")
    turns = trees.select("part", F.inline("turns")).select(
        "part", "turn_no", "tokens", (F.col("loss_begin") - F.col("begin")).alias("a"), (F.col("loss_end") - F.col("begin")).alias("b")
    )
    steps = trees.select("tree_key", "part", F.posexplode("path").alias("nth", "turn_no"))
    step = F.struct("nth", "tokens", "a", "b")
    whole = steps.join(turns, ["part", "turn_no"]).groupBy("tree_key").agg(F.sort_array(F.collect_list(step)).alias("steps"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = token_ids(tokenizer).tokenizer.decode
        for batch in batches:
            out = []
            for tree_key, own in zip(batch["tree_key"], batch["steps"]):
                ids = [np.frombuffer(s["tokens"], "<u4") for s in own]
                text = decode(np.concatenate(ids).tolist(), skip_special_tokens=False)
                masked = [i[s["a"] : s["b"]].tolist() for i, s in zip(ids, own) if s["a"] < s["b"]]
                trained = [unescaped(decode(m, skip_special_tokens=False)) for m in masked]
                out.append((tree_key, text, "".join(trained)))
            yield pd.DataFrame(out, columns=["tree_key", "formatted", "trained"])

    return whole.mapInPandas(run, "tree_key string, formatted string, trained string"), spark.read.parquet(f"{path}/members")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return for each the number
    of turns and checksums of its turns and of the text under the loss mask."""
    spark = turns.sparkSession
    path, tokenizer = work_dir(spark, "chat"), tokenizer_file("byte_bpe_50k.json")
    write_conversations(turns, path, tokenizer)
    texts, members = read_conversations(spark, path, tokenizer)

    @F.pandas_udf("n_turns bigint, turns string")
    def parsed(series: pd.Series) -> pd.DataFrame:
        found = [read_turns(text) for text in series]
        return pd.DataFrame({"n_turns": map(len, found), "turns": ["".join(f"{r}\n{t}\n" for r, t in f) for f in found]})

    digests = texts.withColumn("parsed", parsed("formatted")).select(
        "tree_key", "parsed.n_turns", F.sha2("parsed.turns", 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    return members.join(digests, "tree_key").select(F.col("id").alias("conv_id"), *digests.columns[1:])


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all conversations after formatting and reading back."""
    return conversation_digests(read_table(spark, root, "conversations"))
