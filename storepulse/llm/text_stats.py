"""Statistics of a text's words and lines, for quality rules and classifiers."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from storepulse.llm.columns import with_computed

#: A word ends at ASCII white space only.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SEPARATORS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Texts with fewer windows are first tested for any repeat at all; longer ones would need too much memory for that.
QUICK_WINDOWS = 200_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = (
    "symbols_per_word",  # characters of SYMBOLS
    "capital_share",  # words without a small letter
    "repeat_share",  # words in windows that occur again
    "echo_share",  # words equal to the word before
    "distinct_share",  # different words
    "letter_share",  # words of letters only
    "long_line_share",  # lines of more than three words
    "dup_line_share",  # lines equal to an earlier line
    "word_length",
)
STATS = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField(c, T.DoubleType()) for c in SHARES])


def repeated_window_words(words: list[str], size: int = WINDOW) -> int:
    """Number of words covered by a window of ``size`` words that occurs at least twice in the text."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    if n < QUICK_WINDOWS and len(set(map(hash, zip(*(words[i:] for i in range(size)), strict=False)))) == n:
        return 0
    ids: dict[str, int] = {}
    first = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(ids) == len(words):
        return 0
    # Number the windows of one word, then of two, and so on. A window that is
    # unique at one length is unique at every greater length, so few remain.
    at, group = np.arange(n), first[:n]
    for step in range(size):
        if step:
            group = group * len(ids) + first[at + step]
        _, group, count = np.unique(group, return_inverse=True, return_counts=True)
        again = count[group] > 1
        at, group = at[again], group[again]
        if not len(at):
            return 0
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + size, -1)
    return int(np.count_nonzero(np.cumsum(covered)[:-1]))


def text_stats(text: str | None) -> tuple:
    """The values of ``STATS`` for one text; null and empty texts have zeros throughout."""
    words = WORD.findall(text or "")
    n = len(words)
    if not n:
        return (0,) * len(COUNTS) + (0.0,) * len(SHARES)
    lines = [x for x in text.split("\n") if x and WORD.search(x)]
    dup_lines = len(lines) - len(set(lines))
    symbols = sum(map(text.count, SYMBOLS))
    chars = len(text) - sum(map(text.count, SEPARATORS))
    repeated = repeated_window_words(words)
    return (
        n, chars, symbols, dup_lines, repeated,
        symbols / n,
        sum(map(str.isupper, words)) / n,
        repeated / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        len(set(words)) / n,
        sum(map(str.isalpha, words)) / n,
        sum(x.count(" ") > 2 for x in lines) / len(lines),
        dup_lines / len(lines),
        chars / n,
    )


def with_text_stats(df: DataFrame, name: str, text_col: str = "text") -> DataFrame:
    """``df`` with a struct column ``name`` of ``STATS`` for each whole text."""
    names = STATS.names
    return with_computed(df, name, STATS, [text_col], lambda texts: [dict(zip(names, text_stats(t), strict=True)) for t in texts])
