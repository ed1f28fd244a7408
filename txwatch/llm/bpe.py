"""Byte-pair encoding and decoding of texts.

The encoder never replays merges.  An Aho-Corasick automaton finds every
vocabulary token inside a word; the encoder walks the word taking the longest
token that is compatible with the one before it, and steps back when none
fits.  Two neighbours are compatible when byte-pair merging would leave the
border between them alone.  A sequence whose neighbours are all compatible is
exactly what merging in rank order gives, so the result equals the merge
definition at a cost linear in the length of the word.

Decoding concatenates the vocabulary once and copies each token's bytes by an
offset table.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.storage import read

#: Contractions, runs of letters, single digits, runs of other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: str.split() takes these control characters for white space; the vocabulary's rules do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Added to a character's code to mark it as the last one of a word.
LAST = 0x1000
WORD_END = "</w>"
NEVER = 1 << 60
NONE = -1
#: Different chunks of text whose ids a Python worker remembers.
REMEMBERED = 800_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary:
    itself where printable, else the next free one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _marked(token: str) -> str:
    """``token`` with its word end, if any, as a mark on the last character."""
    if not token.endswith(WORD_END):
        return token
    body = token[: -len(WORD_END)]
    return body[:-1] + chr(ord(body[-1]) + LAST)


class Remembered(dict):
    """Ids by chunk, packed as 32-bit integers, found by ``encode`` when first
    asked for.  Starts anew when full, and leaves out long chunks, so its
    memory is bounded."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(chunk)
        if len(chunk) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = ids
        return ids


class WordEncoder:
    """Vocabulary, merge tree and automaton of one tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        marked = {_marked(token): i for token, i in vocabulary.items()}
        self.length = [0] * (max(vocabulary.values()) + 1)
        #: Per token the longest shorter one that it starts with, or NONE.
        self.shorter = [NONE] * len(self.length)
        self.automaton = ahocorasick.Automaton()
        for token, i in marked.items():
            self.length[i] = len(token)
            self.shorter[i] = next((marked[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in marked), NONE)
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (vocabulary[left], vocabulary[right])
            self.rank[pair] = rank
            self.parts[vocabulary[left + right]] = (*pair, rank)
        self.bytes_shown = str.maketrans({chr(b): c for b, c in byte_characters().items()})
        self.compatible = lru_cache(maxsize=1 << 18)(self._compatible)
        self.remembered = Remembered(self.chunk)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts of ``token`` that lie at one of its borders (0: start,
        1: end), each with the rank of the merge that absorbs it."""
        found, absorbed = [(token, NEVER)], self.parts.get(token)
        while absorbed:
            found.append((absorbed[side], absorbed[2]))
            absorbed = self.parts.get(absorbed[side])
        return found

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between the two tokens alone.

        Some merge crosses it if two parts that meet there form a pair whose
        rank comes before either is absorbed by its own token; of equal
        ranks the leftmost pair merges first.
        """
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        for end, end_absorbed in ends:
            for start, start_absorbed in starts:
                rank = self.rank.get((end, start), NEVER)
                if rank < end_absorbed and rank <= start_absorbed and rank != NEVER:
                    return False
        return True

    def word(self, piece: str) -> bytes:
        """Packed ids of one word, by longest compatible matches with backtracking."""
        shown = piece.encode().decode("latin-1").translate(self.bytes_shown)
        shown = shown[:-1] + chr(ord(shown[-1]) + LAST)
        size, length, shorter, compatible = len(shown), self.length, self.shorter, self.compatible
        longest = [NONE] * (size + 1)
        for end, token in self.automaton.iter(shown):
            longest[end + 1 - length[token]] = token  # ends ascend, so the longest comes last
        path, dead, at, token = [], set(), 0, longest[0]
        while at < size:
            while token != NONE and (at + length[token] in dead or path and not compatible(path[-1], token)):
                token = shorter[token]
            if token != NONE:
                path.append(token)
                at += length[token]
                token = longest[at]
            else:
                dead.add(at)
                last = path.pop()
                at -= length[last]
                token = shorter[last]
        return array("i", path).tobytes()

    def chunk(self, chunk: str) -> bytes:
        """Packed ids of a stretch of text without white space."""
        lowered = chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        # A word met with a capital or a comma is encoded once; beyond ASCII, lower-casing a word again could change it.
        return b"".join(self.remembered[w] if w != chunk and w.isascii() else self.word(w) for w in PIECES.findall(lowered))

    def _plain(self, text: str) -> Iterator[bytes]:
        chunks = regex.split(r"\s+", text) if SEPARATORS.search(text) else text.split()
        return map(self.remembered.__getitem__, chunks)

    def packed(self, text: str | None) -> bytes:
        """Ids of a text as 32-bit integers."""
        if not text:
            return b""
        if self.special_pattern is None or "<" not in text:
            return b"".join(self._plain(text))
        out: list[bytes] = []
        for i, part in enumerate(self.special_pattern.split(text)):
            out += [np.int32(self.special[part]).tobytes()] if i % 2 else self._plain(part)
        return b"".join(out)

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(self.packed(text), np.int32).tolist()


class TokenTable:
    """All token strings, each followed by a space, in one buffer."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        written = [f"{tokens[i]} ".encode() if i in tokens else b"" for i in range(max(tokens) + 1)]
        self.buffer = np.frombuffer(b"".join(written), np.uint8)
        self.offset = np.concatenate([[0], np.cumsum([len(t) for t in written])])

    def decode(self, ids: np.ndarray) -> str:
        ids = ids[(ids >= 0) & (ids < len(self.offset) - 1)]
        starts = self.offset[ids]
        sizes = self.offset[ids + 1] - starts
        before = np.cumsum(sizes) - sizes
        source = np.repeat(starts - before, sizes) + np.arange(sizes.sum())
        return self.buffer[source].tobytes().decode()[:-1]


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


@lru_cache(maxsize=2)
def token_table(definition: str) -> TokenTable:
    return TokenTable(definition)


def definition_of(tokenizer: str) -> str:
    """The content of a tokenizer file, read once where the job starts and
    shipped with its tasks, so executors need no copy of the file."""
    with open(tokenizer, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the token ids (array of int) of the column ``text``.

    ``tokenizer`` is the path of a JSON tokenizer file with word-end byte-pair
    merges.  Text is normalised (NFC, lower case) and split as that file asks;
    special tokens written out in a text become their ids.  A null, empty or
    blank text gives an empty array.  A column already called ``ids`` is
    replaced; all others, repeated rows included, stay as they are.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition_of(tokenizer))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        tool = encoder(definition.value)
        rows = [tool.packed(t.as_py()) for t in texts]
        offsets = np.cumsum([0, *map(len, rows)]) // np.int32().itemsize
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return docs.withColumn(ids, encoded(F.col(text)))


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the tokens of ``ids`` as the vocabulary writes them
    (word ends marked, special tokens kept), separated by spaces.

    A null or empty array gives an empty text; ids outside the vocabulary are
    skipped.  A column already called ``decoded`` is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition_of(tokenizer))

    @F.arrow_udf("string")
    def written(lists: pa.Array) -> pa.Array:
        table = token_table(definition.value)
        return pa.array([table.decode(np.asarray(x.values)) if x.is_valid else "" for x in lists], pa.string())

    return docs.withColumn(decoded, written(F.col(ids)))


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of
    the text they decode to: a compact record for comparing tokenizations."""
    coded = decode(encode(docs.select("doc_id", "text"), tokenizer), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_tokenizer() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_encodings(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; digests as in :func:`encoding_digests`."""
    return encoding_digests(read(spark, data_dir, "documents"), tokenizer or default_tokenizer())
