"""Byte-level BPE by a tokenization automaton.

The automaton reads tokens instead of bytes, and accepts exactly the sequences that BPE
produces.  It starts with one state and an arc for every byte.  Each merge, in order, adds
a gadget: after the left token the right one can no longer follow, since the merged token
takes their place; the merged token gets arcs wherever the left one had any, and leads to
where the right one led.  States are copied that way tens of thousands of times, so a state
is kept as its chain of gadgets, and the table holds the arcs that texts have asked for.

A text is split into words as the vocabulary's pre-tokenizer does.  The one accepted path
through a word's bytes gives its tokens, and the labels of its arcs give the bytes back.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
WORDS = regex.compile(SPLIT)
#: A space beside which white space may belong to the same word of the splitter.
WIDE_SPACE = re.compile(r" (?:\s|\Z)")
#: Entries of a task's tables of known words and arcs; a full table starts anew.
KNOWN = 300_000
SHORT_WORD = 64
PLAIN_MARKS = tuple(".,;:!?")
SHORTEST = (2, 1)


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a vocabulary file: printable bytes for themselves,
    the others in order from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Automaton:
    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        letters = byte_letters()
        label = {token: bytes(letters[c] for c in token) for token in vocabulary}
        self.labels = {i: label[token] for token, i in vocabulary.items()}
        self.gadgets: dict[int, tuple[int, int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.tokens = {label[c]: vocabulary[c] for c in letters if c in vocabulary}
        for step, (left, right) in enumerate(merges):
            u, v, w = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if w in self.gadgets:
                self.merged.setdefault((u, v), step)
                continue
            reachable = label[left] in self.tokens and label[right] in self.tokens and self._follows(u, v, step)
            self.gadgets[w] = (step, u, v)
            self.merged[u, v] = step
            if reachable:
                self.tokens[label[left + right]] = w
        self.packed = {i: np.uint32(i).tobytes() for i in self.labels}
        self.paths: dict[tuple[int, bytes], bytes | None] = {}
        longer: dict[bytes, set[int]] = {}
        for token in self.tokens:
            if len(token) > 2:
                longer.setdefault(token[:3], set()).add(len(token))
        #: The lengths of the tokens that start with three bytes, longest first.
        self.lengths = {start: (*sorted(sizes, reverse=True), *SHORTEST) for start, sizes in longer.items()}

    def _follows(self, a: int, b: int, before: int) -> bool:
        """Whether b has an arc from the state after a, once all gadgets before a step are in."""
        while True:
            if self.merged.get((a, b), before) < before:
                return False
            made_a, made_b = self.gadgets.get(a), self.gadgets.get(b)
            if made_a is None and made_b is None:
                return True
            if made_b is None or made_a is not None and made_a[0] > made_b[0]:
                before, a = made_a[0], made_a[2]
            else:
                before, b = made_b[0] + 1, made_b[1]

    def arc(self, a: int, b: int) -> bool:
        found = self.arcs.get((a, b))
        if found is None:
            if len(self.arcs) >= KNOWN:
                self.arcs.clear()
            found = self.arcs[a, b] = self._follows(a, b, 1 << 60)
        return found

    def encode(self, word: bytes) -> bytes:
        """The ids on the accepted path, as little-endian unsigned 32-bit numbers."""
        if word in self.tokens:
            return self.packed[self.tokens[word]]
        found = self._rest(-1, word) if len(word) <= SHORT_WORD else self._long(word)
        if found is None:
            raise ValueError(f"the vocabulary lacks a byte of {word[:40]!r}")
        return found

    def _rest(self, last: int, rest: bytes) -> bytes | None:
        """The path from the state after a token through the rest of a word, if there is one.

        Words share their ends, so the table of these paths answers most new words."""
        key = last, rest
        if key in self.paths:
            return self.paths[key]
        out, tokens = None, self.tokens
        for n in self.lengths.get(rest[:3], SHORTEST):
            token = tokens.get(rest[:n]) if n <= len(rest) else None
            if token is not None and (last < 0 or self.arc(last, token)):
                tail = self._rest(token, rest[n:]) if n < len(rest) else b""
                if tail is not None:
                    out = self.packed[token] + tail
                    break
        if last >= 0:
            if len(self.paths) >= KNOWN:
                self.paths.clear()
            self.paths[key] = out
        return out

    def _long(self, word: bytes) -> bytes | None:
        """The same without recursion: no state is entered twice at one place."""
        path: list[tuple[int, int]] = []
        at, size, last, failed = 0, len(word), -1, set()
        while at < len(word):
            for n in self.lengths.get(word[at: at + 3], SHORTEST):
                token = self.tokens.get(word[at: at + n]) if n <= min(size, len(word) - at) else None
                if token is not None and (last < 0 or self.arc(last, token)) and (at + n, token) not in failed:
                    path.append((at, token))
                    at, last, size = at + n, token, len(word)
                    break
            else:
                if not path:
                    return None
                failed.add((at, last))
                size = at - path[-1][0] - 1
                at, _ = path.pop()
                last = path[-1][1] if path else -1
        return b"".join([self.packed[token] for _, token in path])


class Table(dict):
    """Results of a function by argument, started anew when full."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= KNOWN:
            self.clear()
        out = self[key] = self.function(key)
        return out


class Tokenizer:
    """Encodes and decodes whole texts as the vocabulary file describes."""

    def __init__(self, description: str):
        parts = json.loads(description)
        model, split = parts["model"], parts["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or parts["normalizer"] or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE without a normalizer or a prefix space is supported")
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = Automaton(model["vocab"], pairs)
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in parts["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        labels = self.automaton.labels | {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
        self.labels = [labels.get(i, b"") for i in range(max(labels) + 1)]
        self.words = Table(lambda word: self.automaton.encode(word.encode()))
        self.stretches = Table(lambda text: b"".join([self.words[w] for w in WORDS.findall(text)]))
        self.spaced = Table(self._after_space)

    def special_ids(self) -> dict[str, int]:
        return {token: int.from_bytes(packed, "little") for token, packed in self.special.items()}

    def ranks(self) -> dict[bytes, int]:
        """Every token's bytes with its id, where ids follow the order of merges."""
        steps = [step for _, (step, _, _) in sorted(self.automaton.gadgets.items())]
        if steps != sorted(steps):
            raise ValueError("the vocabulary does not number its tokens in the order of merges")
        return {label: i for i, label in self.automaton.labels.items() if i not in self.special_ids().values()}

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit numbers."""
        if self.specials and self.specials.search(text):
            return b"".join([self.special.get(part) or self._ordinary(part) for part in self.specials.split(text) if part])
        return self._ordinary(text)

    def _after_space(self, text: str) -> bytes:
        """The ids of a space and what follows up to the next; letters alone are one word."""
        if text.isalpha():
            return self.words[" " + text]
        if text[-1:] in PLAIN_MARKS and text[:-1].isalpha():
            return self.words[" " + text[:-1]] + self.words[text[-1]]
        return self.stretches.function(" " + text)

    def _ordinary(self, text: str) -> bytes:
        if WIDE_SPACE.search(text):
            return self.stretches.function(text)
        first, *others = text.split(" ")
        return self.stretches.function(first) + b"".join(map(self.spaced.__getitem__, others))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def tokenizer(description: str) -> Tokenizer:
    """One tokenizer for all tasks of a Python process."""
    return Tokenizer(description)


def read_description(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids and decoded (the text that the ids give back) of every document.

    `vocabulary` is the path of a tokenizer's JSON file, which the driver reads.  A null
    text counts as empty and has no ids.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(read_description(vocabulary))

    def encode(batches):
        own = tokenizer(broadcast.value)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                ids = [own.encode(text or "") for text in part.column("text").to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": lists, "decoded": pa.array([own.decode(x) for x in ids], pa.string())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def bpe_round_trip(spark, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    found = encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary or default_vocabulary())
    joined = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
