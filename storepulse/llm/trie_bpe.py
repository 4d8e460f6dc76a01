"""Byte-level BPE of a tokenizer file, with the words of many texts encoded along one trie.

For every way a word can begin, only one token can end its encoding. So the
distinct words of a batch are put into a trie, which is walked depth first: each
node gets its last token from the nodes above it, and what words have in common is
encoded once. A word's tokens are then read back from its end, one last token after
the other.

The trie is held as the sorted words with the length that each shares with the one
before: that is the order in which a depth-first walk meets them, and the nodes of
one path are all that must be kept.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from storepulse.llm.columns import joined_bytes, with_array

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: First bytes of characters that are surely no white space. PIECES always splits before a space that one of them follows.
VISIBLE = np.array([b > 0x20 and b != 0x7F and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])
#: Letters, digits and other signs of ASCII; 0 is anything else. PIECES always splits between two of these kinds, but for what follows an apostrophe.
LETTER, DIGIT, SIGN = 1, 2, 3
KINDS = np.array([0 if b <= 0x20 or b >= 0x7F else LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else SIGN for b in range(256)], np.uint8)
#: Words whose tokens an encoder remembers at most, and the longest one in bytes.
REMEMBERED, LONGEST = 300_000, 64
#: Settings of a BPE model that would change its results, with the only values known here.
PLAIN_MODEL = {"dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": None, "byte_fallback": False, "ignore_merges": False}


def byte_characters() -> dict[str, int]:
    """The character by which tokenizer files write each byte: itself where it can be seen, else one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TrieBpe:
    """Encoder and decoder for a vocabulary (token bytes to ids), its merges in order, and tokens added to it.

    An added token is found wherever its text occurs, before anything is split.
    Pickles as its tables; the words it remembers stay behind.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: Iterable[tuple[bytes, bytes]], added: dict[bytes, int] | None = None):
        self.vocabulary, self.added = vocabulary, added or {}
        if any(bytes([b]) not in vocabulary for b in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        self.merges: dict[tuple[int, int], int] = {}
        for place, (left, right) in enumerate(merges):
            self.merges.setdefault((vocabulary[left], vocabulary[right]), place)
        self.bytes = [b""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for token, number in [*vocabulary.items(), *self.added.items()]:
            self.bytes[number] = token
        #: For each token that merging can make: the two it is made of and the place of that merge; none for single bytes.
        self.made_of = {number: last for token, number in vocabulary.items() for last in self._last_merge(token)}
        tokens = [self.bytes[number] for number in self.made_of]
        made = lambda end: tuple(t for i in range(len(end)) if (t := vocabulary.get(end[i:])) in self.made_of)
        #: For each beginning of a token, the tokens that it ends with, longest first.
        self.ends = {start: made(start) for start in {token[:n] for token in tokens for n in range(1, len(token) + 1)}}
        self._ready = False

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("vocabulary", "added", "merges", "bytes", "made_of", "ends")} | {"_ready": False}

    def _last_merge(self, token: bytes) -> list[tuple[int, int, int]]:
        """The last merge that makes all of ``token``, in a list that is empty if merging stops before."""
        parts, last = [self.vocabulary[token[i : i + 1]] for i in range(len(token))], (-1, -1, -1)
        while len(parts) > 1:
            place, i = min((self.merges.get(pair, len(self.merges)), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if place == len(self.merges):
                return []
            last = (parts[i], parts[i + 1], place)
            parts[i : i + 2] = [self.vocabulary[self.bytes[parts[i]] + self.bytes[parts[i + 1]]]]
        return [last]

    def _prepare(self) -> None:
        self._stay_apart = _Computed(lambda pair: self._apart(*pair))
        self._words: dict[bytes, list[int]] = {token: [number] for token, number in self.added.items()}
        self._added_text = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or rb"(?!)")
        self._sizes = [len(b) for b in self.bytes]
        self._ready = True

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens as they are when one follows the other.

        Their merges are undone, latest first. A merge across the border would have
        come before those undone so far if its place is below ``before``; at equal
        places, the one further left comes first.
        """
        before = len(self.merges)
        while True:
            if self.merges.get((left, right), before) < before:
                return False
            (_, left_end, left_place), (right_start, _, right_place) = self.made_of[left], self.made_of[right]
            if left_place == right_place == -1:
                return True
            if left_place > right_place:
                left, before = left_end, left_place
            else:
                right, before = right_start, right_place + 1

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Token ids of each distinct word; no word is split before merging."""
        ends, apart, sizes = self.ends.get, self._stay_apart, self._sizes
        # For each node on the path, from the root: its last token, and from where on its bytes could begin a longer one.
        last, starts = [-1], [0]
        encoded, previous = {}, b""
        for word in sorted(words):
            size, shared = len(word), 0
            for mine, other in zip(word, previous, strict=False):
                if mine != other:
                    break
                shared += 1
            del last[shared + 1 :], starts[shared + 1 :]
            start = starts[-1]
            for end in range(shared + 1, size + 1):
                while (possible := ends(word[start:end])) is None:
                    start += 1
                starts.append(start)
                for token in possible:
                    before = end - sizes[token]
                    if not before or apart[last[before], token]:
                        last.append(token)
                        break
            tokens = []
            while size:
                tokens.append(last[size])
                size -= sizes[last[size]]
            tokens.reverse()
            encoded[word], previous = tokens, word
        return encoded

    def _tokens_of(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of words as they stand between spaces, remembered for later batches."""
        if not self._ready:
            self._prepare()
        known = self._words
        new = [w for w in words if w not in known]
        # Most are plain words, which PIECES would leave whole.
        split = {w: [p.encode() for p in PIECES.findall(w.decode())] for w in new if not w[w[:1] == b" " :].isalpha()}
        fresh = self.encode_words({w for w in new if w not in split}.union(*split.values()))
        fresh |= {word: [t for piece in pieces for t in fresh[piece]] for word, pieces in split.items()}
        found = [known[w] if w in known else fresh[w] for w in words]
        if len(self._words) + len(fresh) > REMEMBERED:
            self._words = {token: [number] for token, number in self.added.items()}
        self._words.update((w, t) for w, t in fresh.items() if len(w) <= LONGEST and len(self._words) < REMEMBERED)
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null text has none."""
        if not self._ready:
            self._prepare()
        texts = pa.concat_arrays([texts.cast(pa.binary()).fill_null(b"")])
        rows = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2] or pa.py_buffer(b"")
        raw = np.frombuffer(data, np.uint8)[: rows[-1]]
        follows = np.append(VISIBLE[raw], False)
        follows[rows] = False
        apart = []  # places of added tokens
        if self.added and self._added_text.search(data):
            for start, text in zip(rows, texts.to_pylist(), strict=False):
                apart += [(start + match.start(), start + match.end()) for match in self._added_text.finditer(text)]
        for start, _ in apart:
            follows[start] = False  # a space before it ends a stretch of text
        kinds = KINDS[raw]
        accented = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7))  # U+00C0 to U+00FF without two signs
        kinds[accented] = kinds[accented + 1] = LETTER
        cut = np.zeros(len(raw) + 1, bool)
        cut[:-1] = (raw == 0x20) & follows[1:]
        cut[1:-1] |= (kinds[:-1] != kinds[1:]) & (kinds[:-1] > 0) & (kinds[1:] > 0) & (raw[:-1] != 0x27)
        for start, end in apart:
            cut[start:end] = False
            cut[[start, end]] = True
        cut[rows] = True
        cuts = np.flatnonzero(cut).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]).dictionary_encode()
        tokens = self._tokens_of(words.dictionary.to_pylist())
        ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
        flat = np.fromiter(chain.from_iterable(tokens), np.int32, ends[-1])
        placed = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)).take(words.indices)
        of_row = placed.offsets.to_numpy()[np.searchsorted(cuts, rows)]
        return pa.ListArray.from_arrays(pa.array(of_row), placed.values)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text that each list of ids stands for."""
        return joined_tokens(pa.array(self.bytes, pa.binary()), ids)


def joined_tokens(tokens: pa.BinaryArray, ids: pa.ListArray) -> pa.StringArray:
    """For each list of ids, the bytes of its tokens as text; what is no UTF-8 becomes U+FFFD, null lists empty texts."""
    joined = joined_bytes(tokens, ids)
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([b.decode(errors="replace") for b in joined.to_pylist()], pa.string())


class _Computed(dict):
    """Answers of a function, each computed when first asked for."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = answer = self._function(key)
        return answer


def read_tokenizer(path: str) -> TrieBpe:
    """The byte-level BPE in a JSON file of the tokenizers library; settings that would need other steps are refused."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, before = content["model"], content["pre_tokenizer"] or {}
    odd = [k for k, plain in PLAIN_MODEL.items() if model.get(k, plain) not in (plain, "" if plain is None else plain)]
    odd += [t["content"] for t in content["added_tokens"] if t["single_word"] or t["lstrip"] or t["rstrip"]]
    if odd or content["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level BPE: {odd or 'its texts are changed or split in another way'}")
    characters = byte_characters()
    as_bytes = lambda text: bytes(map(characters.__getitem__, text))
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return TrieBpe(
        {as_bytes(token): number for token, number in model["vocab"].items() if token not in added},
        [(as_bytes(left), as_bytes(right)) for left, right in pairs],
        {token.encode(): number for token, number in added.items()},
    )


def encode_by_trie(docs: DataFrame, bpe: TrieBpe, *, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with an array column of the token ids of each whole text; null and empty texts have none.

    The encoder is sent to the workers once; its size is that of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    return with_array(docs, ids_col, T.ArrayType(T.IntegerType()), text_col, lambda texts: shared.value.encode(texts))


def decode_to_text(encoded: DataFrame, bpe: TrieBpe, *, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with a column of the text that its ids stand for; null ids give an empty text."""
    tokens = pa.array(bpe.bytes, pa.binary())  # all that workers need of the encoder
    return with_array(encoded, text_col, T.StringType(), ids_col, lambda ids: joined_tokens(tokens, ids))
