"""Byte-level BPE with the exact merges of a rank file, in linear time, and its inverse.

Encoding never replays merges. It takes the longest vocabulary entry at each
position (found for all positions in one pass of an Aho-Corasick automaton) and
steps back to a shorter one where two neighbours could not stand side by side
after merging. Whether two tokens can is decided by undoing their last merges
along the shared border, and remembered.

Bytes are mapped one to one to the characters U+0000 to U+00FF (Latin-1), because
the automaton works on strings.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storepulse.llm.columns import Remembered, joined_bytes, with_array, with_computed

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's white space. Python's own \s also has U+001C to U+001F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Cuts a text only where SPLIT does too, so what stands between can be encoded once and remembered.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Chunks and token pairs that an encoder remembers at most, each, unless it is told another number.
REMEMBERED = 1_000_000
#: Characters of the longest chunk that is remembered.
LONGEST = 63


class ByteBpe:
    """An encoder for one vocabulary. Pickles as its tables; automaton and memory are rebuilt where it is used.

    ``remembered`` trades memory for time: for texts of 800,000 different chunks, 200,000
    take a third of the memory and up to twice as long as a million.
    """

    def __init__(self, ranks: dict[bytes, int], *, remembered: int = REMEMBERED):
        self.remembered = remembered
        self.whole = {t.decode("latin-1"): r for t, r in ranks.items()}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        if len({t for t in ranks if len(t) == 1}) < 256:
            raise ValueError("the vocabulary must hold every single byte")
        #: The two tokens that each token was merged from; a single byte has itself.
        self.parts: dict[int, tuple[int, int]] = {}
        for token, rank in ranks.items():
            merged = _merge(token, ranks, rank)
            if len(merged) <= 2:  # others never arise from merging
                self.parts[rank] = (merged[0], merged[-1])
        self._ready = False

    def __getstate__(self) -> dict:
        return {"whole": self.whole, "tokens": self.tokens, "parts": self.parts, "remembered": self.remembered, "_ready": False}

    def _prepare(self) -> None:
        self._joined = {pair: token for token, pair in self.parts.items() if len(self.tokens[token]) > 1}
        self._lengths = list(map(len, self.tokens))
        self._automaton = ahocorasick.Automaton()
        #: For each token, the longest shorter one that it starts with; -1 for single bytes.
        self._shorter = [-1] * len(self.tokens)
        for token in self.parts:
            text = self.tokens[token].decode("latin-1")
            self._automaton.add_word(text, token)
            if len(text) > 1:
                self._shorter[token] = next(t for n in range(len(text) - 1, 0, -1) if (t := self.whole.get(text[:n])) in self.parts)
        self._automaton.make_automaton()
        self._neighbours = Remembered(lambda pair: self._compatible(*pair), self.remembered)
        self._chunks = Remembered(self._encode_chunk, self.remembered, LONGEST)
        self._split = regex.compile(SPLIT)
        self._ready = True

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart when they stand side by side."""
        ceiling = len(self.tokens)
        while True:
            joined = self._joined.get((left, right))
            if joined is not None and joined < ceiling:
                return False  # this merge across the border comes before those that built the two tokens
            # Undo the later of the two last merges; a merge at the border must have come before it to count.
            single_left, single_right = self._lengths[left] == 1, self._lengths[right] == 1
            if single_left and single_right:
                return True
            if single_right or (not single_left and left > right):
                ceiling, left = left, self.parts[left][1]
            else:
                ceiling, right = right + 1, self.parts[right][0]

    def _encode_piece(self, piece: str) -> list[int]:
        """Tokens of one piece, given as Latin-1 characters."""
        if piece in self.whole:
            return [self.whole[piece]]
        lengths, shorter, neighbours, size = self._lengths, self._shorter, self._neighbours, len(piece)
        # Often the longest entry, then the longest one after it and so on, are compatible as they stand.
        greedy = [token for _, token in self._automaton.iter_long(piece)]
        if all(map(neighbours.__getitem__, zip(greedy, greedy[1:], strict=False))):
            return greedy
        longest = [0] * size
        for end, token in self._automaton.iter(piece):  # by end, so the longest comes last
            longest[end + 1 - lengths[token]] = token
        result: list[int] = []
        dead = set()  # positions from which no valid ending exists
        at, last, token = 0, -1, longest[0]
        while True:
            end = at + lengths[token]
            if end not in dead and (last < 0 or neighbours[last, token]):
                result.append(token)
                if end == size:
                    return result
                at, last, token = end, token, longest[end]
                continue
            token = shorter[token]
            while token < 0:  # nothing fits after the token before: take that one back and try a shorter one there
                dead.add(at)
                token = result.pop()
                at -= lengths[token]
                last = result[-1] if result else -1
                token = shorter[token]

    def _encode_chunk(self, chunk: str) -> bytes:
        word = chunk.isalpha() or (chunk[0] == " " and chunk[1:].isalpha())
        pieces = [chunk] if word else self._split.findall(chunk)
        return array("i", [t for x in pieces for t in self._encode_piece(x.encode().decode("latin-1"))]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, without special tokens."""
        if not self._ready:
            self._prepare()
        return np.frombuffer(b"".join(map(self._chunks.__getitem__, CHUNK.findall(text))), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _merge(token: bytes, ranks: dict[bytes, int], below: int) -> list[int]:
    """Ids left of ``token`` after all merges of a rank under ``below``, lowest rank first."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 1:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
        if rank >= below:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(spark: SparkSession, docs: DataFrame, bpe: ByteBpe, *, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with an array column of token ids for each whole text; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(bpe)  # bounded by the vocabulary

    def ids(texts):
        found = [shared.value.encode(t or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))

    return with_computed(docs, ids_col, T.ArrayType(T.IntegerType()), [text_col], ids)


def decode_ids(spark: SparkSession, encoded: DataFrame, bpe: ByteBpe, *, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with a binary column of the bytes that its ids stand for; null ids give no bytes."""
    tokens = pa.array(bpe.tokens, pa.binary())  # all that workers need of the encoder
    return with_array(encoded, bytes_col, T.BinaryType(), ids_col, lambda ids: joined_bytes(tokens, ids))
