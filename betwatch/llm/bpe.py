"""Byte-pair encoding in linear time, and decoding through an offset table.

A split of a word into tokens is the one that merging in rank order gives
exactly if merging also keeps every two neighbours apart. So the encoder takes
the longest token at each place, as one Aho-Corasick pass finds them, and goes
back to a shorter one where the pair-compatibility table forbids a neighbour.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betwatch.llm.text import map_batches

#: Encoded words and checked token pairs that a task keeps at most; they only save time.
KNOWN_WORDS = 200_000
KNOWN_PAIRS = 400_000
WORD_END = "</w>"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


class WordBpe:
    """Encoder of one word-level BPE vocabulary file.

    Tokens are strings with one character a byte; the last byte of a word is
    shifted by 256, as words have vocabulary entries of their own for it.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        if model["end_of_word_suffix"] != WORD_END or parts["decoder"] is not None:
            raise ValueError("only word-end BPE vocabularies without a decoder are supported")
        byte_of = {c: chr(b) for b, c in enumerate(byte_characters())}

        def plain(token: str) -> str:
            ends = token.endswith(WORD_END) and len(token) > len(WORD_END)
            out = "".join(byte_of[c] for c in (token[: -len(WORD_END)] if ends else token))
            return out[:-1] + chr(ord(out[-1]) + 256) if ends else out

        ids = {plain(t): i for t, i in model["vocab"].items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        for rank, (left, right) in enumerate(merges):
            a, b = ids[plain(left)], ids[plain(right)]
            self.rank[a, b] = rank
            self.parts.setdefault(ids[plain(left) + plain(right)], (a, b, rank))
        self.never = len(self.rank)
        self.fits: dict[tuple[int, int], bool] = {}
        usable = {t: i for t, i in ids.items() if i not in self.parts or self._apart(*self.parts[i])}
        self.matches = ahocorasick.Automaton()
        for token, i in usable.items():
            self.matches.add_word(token, (i, len(token)))
        self.matches.make_automaton()
        #: The longest token that begins a token, and its length.
        self.shorter = {i: self._prefix(t, usable) for t, i in usable.items()}

        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.added = added
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self.word = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.known: dict[str, tuple[str, bytes]] = {}

    @staticmethod
    def _prefix(token: str, usable: dict[str, int]) -> tuple[int, int] | None:
        return next(((usable[token[:n]], n) for n in range(len(token) - 1, 0, -1) if token[:n] in usable), None)

    def _apart(self, a: int, b: int, until: int | None = None) -> bool:
        """Whether merging keeps the border between tokens ``a`` and ``b`` before rank ``until``.

        The border is crossed if a part at the end of ``a`` and one at the
        start of ``b`` can merge before either merges inside its own token;
        of two equal merges the left one comes first.
        """
        until = self.never if until is None else until
        left, left_end = a, until
        while True:
            right, right_end = b, until
            while True:
                rank = self.rank.get((left, right))
                if rank is not None and rank < left_end and (rank < until if right_end == until else rank <= right_end):
                    return False
                if right not in self.parts:
                    break
                right, _, right_end = self.parts[right]
            if left not in self.parts:
                return True
            _, left, left_end = self.parts[left]

    def _fit(self, a: int, b: int) -> bool:
        found = self.fits.get((a, b))
        if found is None:
            if len(self.fits) >= KNOWN_PAIRS:
                self.fits.clear()
            found = self.fits[a, b] = self._apart(a, b)
        return found

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word of the split pattern."""
        data = word.encode().decode("latin-1")
        data = data[:-1] + chr(ord(data[-1]) + 256)
        tokens: list[tuple[int, int]] = []
        at, last, found, dead = 0, None, None, set()
        while at < len(data):
            found = found or next(self.matches.iter_long(data, at))[1]
            while found and (at + found[1] in dead or last is not None and not self._fit(last, found[0])):
                found = self.shorter[found[0]]
            if found:
                tokens.append(found)
                at += found[1]
                last, found = found[0], None
            else:  # no token fits here, so the one before must end elsewhere
                dead.add(at)
                found = tokens.pop()
                at -= found[1]
                last = tokens[-1][0] if tokens else None
        return [token for token, _ in tokens]

    def _word(self, word: str) -> tuple[str, bytes]:
        """A word's ids as decimal text and as 32-bit numbers."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            ids = self.encode_word(word)
            found = self.known[word] = " ".join(map(str, ids)), np.array(ids, np.int32).tobytes()
        return found

    def encode(self, text: str | None) -> tuple[str, np.ndarray]:
        """Ids of a text, as decimals joined by spaces and as an array."""
        words: list[tuple[str, bytes]] = []
        for part in self.split_added.split(text or ""):
            if part in self.added:
                words.append((str(self.added[part]), np.int32(self.added[part]).tobytes()))
            elif part:
                # Character by character, so a final capital sigma is no special case.
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                words += map(self._word, self.word.findall(lower))
        return " ".join([w[0] for w in words]), np.frombuffer(b"".join([w[1] for w in words]), np.int32)


class TokenTexts:
    """Decoder of a vocabulary file: all entries in one buffer, found by an offset table."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        names = {i: t for t, i in parts["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}
        texts = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.offsets = np.cumsum([0, *map(len, texts)])
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary entries of ``ids`` joined by spaces."""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ids) else 0) + np.repeat(starts - ends + sizes, sizes)
        return self.bytes[places].tobytes()[:-1].decode()


_built: dict[tuple[type, int], WordBpe | TokenTexts] = {}


def load(spark: SparkSession, path: str, kind: type) -> Callable[[], WordBpe | TokenTexts]:
    """A function for tasks that returns ``kind`` of the vocabulary file, built once a worker."""
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def built() -> WordBpe | TokenTexts:
        key = kind, hash(definition.value)
        if key not in _built:
            _built[key] = kind(definition.value)
        return _built[key]

    return built


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of whole texts: one row per row of ``docs`` with its id,
    ``ids`` (array of int) and ``ids_text`` (decimals joined by one space).

    ``vocabulary`` is the path of a tokenizer definition that the driver can
    open. Null texts are empty and have no ids. Other columns are ignored.
    """
    bpe = load(docs.sparkSession, vocabulary, WordBpe)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, ids = zip(*map(bpe().encode, batch["body"].to_pylist()))
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
        return pa.RecordBatch.from_arrays([batch["id"], lists, pa.array(texts, pa.string())], ["id", "ids", "ids_text"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    return map_batches(rows, run, "id long, ids array<int>, ids_text string").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids in column ``into``; null ids give null."""
    table = load(encoded.sparkSession, vocabulary, TokenTexts)
    columns = encoded.columns
    ids_at = columns.index(ids_col)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists, decode = batch.column(ids_at), table().decode
        texts = [None if not x.is_valid else decode(x.values.to_numpy()) for x in lists]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*columns, into])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return map_batches(encoded, run, f"{schema}, {into} string")
