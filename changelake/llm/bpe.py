"""Byte-pair encoding by compatible neighbours, and decoding.

Tokens are the encoding of a word exactly if each is compatible with the one
before it: no merge of lower rank would have joined text across their border.
So a word is encoded from its start, trying at each position the tokens that
begin there, longest first. As the encoding of a prefix is unique, a position
from which no token leads on is never tried again. This takes time linear in
the word's length, without replaying the merges.

Texts are cut into words by the tokenizer's split pattern. Ids of recent words
are remembered in each Python worker, up to a fixed number.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.tables import read

#: Split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 1_000_000
LONGEST_REMEMBERED = 48


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


def short_split_pattern() -> str:
    """``SPLIT_PATTERN`` for texts of 16-bit characters, with its classes spelled out.

    The standard library's ``re`` has no classes for letters and digits, but
    splits at more than twice the speed of ``regex`` when they are given as ranges.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def ranges(kind: str) -> str:
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(f"{kind}+", every))

    letter, digit, space = map(ranges, (r"\p{L}", r"\p{N}", r"\s"))
    # Contractions start with a sign, so letters and digits can be tried before them.
    return (
        rf" ?[{letter}]+| ?[{digit}]+|'(?:[stmd]|re|ve|ll)| ?[^{space}{letter}{digit}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


class _PairMemory(dict):
    """Compatibility of (left id, right id), computed when first asked for."""

    def __init__(self, codec: ByteBpe):
        self.codec = codec

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) > REMEMBERED_PAIRS:
            self.clear()
        self[pair] = found = self.codec.compatible(*pair)
        return found


class _WordMemory(dict):
    """Ids of a word as little-endian 32-bit integers, computed when first asked for."""

    def __init__(self, codec: ByteBpe):
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        found = np.array(self.codec.encode_word(word), "<u4").tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) > REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found


class ByteBpe:
    """Encoder and decoder of one byte-level vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        code, vocabulary = printable_bytes(), file["model"]["vocab"]
        special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        size = 1 + max([*vocabulary.values(), *special.values()])
        self.bytes_of = [b""] * size
        for token, i in vocabulary.items():
            if token not in special:
                self.bytes_of[i] = bytes(map(code.__getitem__, token))
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        for text, i in special.items():
            self.bytes_of[i] = text.encode()
        self.length = list(map(len, self.bytes_of))
        #: For merged tokens: the rank of the merge, and the tokens it joined.
        self.rank, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(file["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            i, pair = vocabulary[a + b], (vocabulary[a], vocabulary[b])
            self.merge_rank[pair] = rank
            if self.rank[i] < 0:
                self.rank[i], (self.left[i], self.right[i]) = rank, pair
        self._index_prefixes([i for t, i in vocabulary.items() if t not in special])
        self.pairs = _PairMemory(self)
        self.words = _WordMemory(self)
        self.split_short = re.compile(short_split_pattern()).findall
        self.split_any = regex.compile(SPLIT_PATTERN).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")").split if special else None

    def _index_prefixes(self, ids: list[int]) -> None:
        """Finds the tokens that start at a position, of those that are the encoding of their own text."""
        whole, token_of = {}, {}
        for i in sorted(ids, key=self.rank.__getitem__):
            whole[i] = self.rank[i] < 0 or (
                whole[self.left[i]] and whole[self.right[i]] and self.compatible(self.left[i], self.right[i], self.rank[i])
            )
            if whole[i] and self.bytes_of[i]:
                token_of[self.bytes_of[i].decode("latin-1")] = i
        #: The longest token that each start of a token begins with, and for each token the next shorter one.
        self.longest: dict[str, int] = {}
        self.shorter = [-1] * len(self.bytes_of)
        trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for text in sorted(token_of, key=len):
            trie.add_word(text)
            self.shorter[token_of[text]] = next((token_of[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in token_of), -1)
        for text in token_of:
            token = -1
            for n in range(1, len(text) + 1):
                self.longest[text[:n]] = token = token_of.get(text[:n], token)
        self.known_start = trie.longest_prefix
        self.longest_token = max(map(len, token_of))

    def compatible(self, a: int, b: int, before: int = 1 << 40) -> bool:
        """Whether no merge of a rank below ``before`` joins text across the border between tokens a and b.

        Undoes the merges on both sides of the border from the latest to the
        earliest. While two tokens face each other, their own merge would have
        come first if its rank is lower than that of the merge undone last.
        """
        while True:
            if self.merge_rank.get((a, b), before) < before:
                return False
            if self.rank[a] > self.rank[b]:
                before, a = self.rank[a], self.right[a]
            elif self.rank[b] >= 0:
                # Of equal merges the left one comes first, so this one can be overtaken by its equals.
                before, b = self.rank[b] + 1, self.left[b]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        text = word.encode().decode("latin-1")
        length, shorter, longest, pairs = self.length, self.shorter, self.longest, self.pairs
        known_start, reach, size = self.known_start, self.longest_token, len(text)
        ids, at, before, dead_ends = [], 0, -1, set()
        token = longest[text[: known_start(text[:reach])]]
        while True:
            while token >= 0:
                end = at + length[token]
                if end not in dead_ends and (before < 0 or pairs[before, token]):
                    break
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                if end == size:
                    return ids
                at, before = end, token
                token = longest[text[at : at + known_start(text[at : at + reach])]]
            else:
                dead_ends.add(at)
                token = ids.pop()
                at -= length[token]
                before = ids[-1] if ids else -1
                token = shorter[token]

    def split(self, text: str) -> list[str]:
        """Words of a text by ``SPLIT_PATTERN``."""
        short = len(text.encode("utf-16-le")) == 2 * len(text)
        return self.split_short(text) if short else self.split_any(text)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers; a special token's own text gives its id."""
        word = self.words.__getitem__
        if self.split_special is None:
            return b"".join(map(word, self.split(text)))
        return b"".join(
            self.special[part] if k % 2 else b"".join(map(word, self.split(part)))
            for k, part in enumerate(self.split_special(text))
        )

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_codecs: dict[int, ByteBpe] = {}


def _codec(definition) -> ByteBpe:
    """This worker's codec for a broadcast definition."""
    if definition.value[0] not in _codecs:
        _codecs.clear()
        _codecs[definition.value[0]] = ByteBpe(definition.value[1])
    return _codecs[definition.value[0]]


def _over_column(df: DataFrame, column: str, out: str, kind: str, tokenizer: str, convert) -> DataFrame:
    with open(tokenizer, encoding="utf-8") as file:  # a vocabulary of a few MB, whatever the corpus
        text = file.read()
    definition = df.sparkSession.sparkContext.broadcast((hash(text), text))
    arrow = pa.string() if kind == "string" else pa.binary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            values = (convert(codec, v.as_py()) for v in batch.column(batch.schema.names.index(column)))
            rest = batch.drop_columns([column])
            for at, part in _portions(values):
                yield pa.RecordBatch.from_arrays(
                    [*rest.slice(at, len(part)).columns, pa.array(part, arrow)], names=[*rest.schema.names, out]
                )

    rest = df.drop(column)
    return df.select(*rest.columns, column).mapInArrow(run, rest.schema.add(out, kind))


def _portions(values: Iterator, max_bytes: int = 8 << 20) -> Iterator[tuple[int, list]]:
    """Lists of consecutive values of about ``max_bytes`` in total, each with the index of its first."""
    at, part, size = 0, [], 0
    for value in values:
        part.append(value)
        size += len(value)
        if size >= max_bytes:
            yield at, part
            at, part, size = at + len(part), [], 0
    if part:
        yield at, part


def encode_column(df: DataFrame, tokenizer: str, text: str = "text", out: str = "ids") -> DataFrame:
    """``df`` with the text column replaced by its token ids (little-endian 32-bit integers); null encodes as empty."""
    return _over_column(df, text, out, "binary", tokenizer, lambda codec, t: codec.encode(t or ""))


def decode_column(df: DataFrame, tokenizer: str, ids: str = "ids", out: str = "text") -> DataFrame:
    """``df`` with the ids column replaced by the text it stands for."""
    return _over_column(df, ids, out, "string", tokenizer, lambda codec, i: codec.decode(i or b""))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again: its token count and digests of the ids and the decoded text."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = encode_column(read(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    ids = ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    decoded = decode_column(ids, tokenizer)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
