"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them.

For a byte-level tokenizer whose merges stand in the order of their ids, the
``tiktoken`` library gives the same ids in about a fifth of the time. ``TokenIds``
uses it where the tokenizer's file allows, and ``tokenizers`` for the rest.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

from clicklens.llm.workers import held

# How a byte-level tokenizer splits texts, without needless backtracking.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
LONG_SPACE = re.compile(r"\s{50000}")  # for such runs the pattern needs too much stack


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def batches_by_size(texts: Iterable[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Group texts in order so that a group holds about ``chars`` characters;
    a longer text forms a group alone."""
    group: list[str] = []
    size = 0
    for text in texts:
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def byte_signs() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: visible
    ones for themselves, the others from code point 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenIds:
    """Encode texts to little-endian unsigned 32-bit ids, without adding
    special tokens. Special strings inside a text are handled as the library
    handles them by default, or with ``plain`` like any other text."""

    def __init__(self, path: str, plain: bool = False):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain
        added = spec.get("added_tokens") or []
        self.added = [t["content"] for t in added if not (plain and t.get("special"))]
        self.ranks = self._ranks(spec, {t["content"] for t in added})
        self.quick = None
        if self.ranks:
            from tiktoken import Encoding

            self.quick = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @staticmethod
    def _ranks(spec: dict, added: set[str]) -> dict[bytes, int] | None:
        """The bytes and id of every token, if the ids alone tell the merges."""
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        usual = (
            model["type"] == "BPE"
            and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
            and split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space")
            and split.get("use_regex", True)
            and spec.get("normalizer") is None
        )
        if not usual:
            return None
        vocab, signs = model["vocab"], byte_signs()
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        if [vocab[m] for m in merged] != list(range(256, 256 + len(merged))):
            return None
        return {bytes(signs[c] for c in token): i for token, i in vocab.items() if token not in added}

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def one(self, text: str) -> bytes:
        if any(t in text for t in self.added) or (len(text) > 50_000 and LONG_SPACE.search(text)):
            return self.whole(text)
        return np.array(self.quick.encode_ordinary(text), "<u4").tobytes()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text, as bytes."""
        return list(map(self.one if self.quick else self.whole, texts))


def token_ids(path: str, plain: bool = False) -> TokenIds:
    """The encoder for ``path``, kept between tasks."""
    return held(("token ids", path, plain), lambda: TokenIds(path, plain))
