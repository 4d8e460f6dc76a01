"""Text expressions: phone masking and search tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of seven or more word characters keeps its first three and last four
# characters around exactly four stars. Matching is leftmost and greedy, so a
# match always spans a whole run and shorter runs never match.
PHONE_RUN_PATTERN = r"(\w{3})\w*(\w{4})"
PHONE_MASK = "$1****$2"

# Search tokens: each Han character on its own, otherwise maximal runs of
# Unicode letters and digits. Text is lower-cased first; full-width letters
# stay full-width.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_phone(text: Column | str) -> Column:
    """Mask the middle of every long run of letters, digits or underscores."""
    return F.regexp_replace(_col(text), PHONE_RUN_PATTERN, PHONE_MASK)


def tokens(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Search tokens of a text, in order, with repeats."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)


def keyword_tokens(keyword: str, pattern: str = TOKEN_PATTERN) -> Column:
    """Distinct tokens of a literal keyword; folded to a constant by the optimizer."""
    return F.array_distinct(tokens(F.lit(keyword), pattern))


def trimmed(text: Column | str) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")
