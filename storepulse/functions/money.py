"""Money and percentages.

Amounts arrive as text and are held as ``decimal(18,2)`` so sums are exact and
do not depend on how rows are partitioned. Shares are rounded half-even to two
decimals from the exact fraction, computed in integer basis points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.text import trimmed

# An optional minus, digits, and optionally a point with one or two digits.
# More than 16 digits before the point don't fit the amount type.
PLAIN_AMOUNT_PATTERN = r"^-?0*[0-9]{1,16}(\.[0-9]{1,2})?\z"
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_valid(text: Column | str) -> Column:
    """True for a plain decimal amount with at most two places."""
    return F.coalesce(trimmed(_col(text)).rlike(PLAIN_AMOUNT_PATTERN), F.lit(False))


def to_amount(text: Column | str) -> Column:
    """The amount as ``decimal(18,2)``; null when it is not a plain amount."""
    t = trimmed(_col(text))
    return F.when(amount_valid(text), t.try_cast(AMOUNT_TYPE))


def share(part: Column | str, total: Column | str) -> Column:
    """100 * part / total rounded half-even to two decimals; null when total is 0.

    Integer arithmetic on basis points keeps ties exact: 1 of 32 gives 3.12,
    31 of 32 gives 96.88.
    """
    p = _col(part).cast("long") * F.lit(10_000)
    t = F.nullif(_col(total).cast("long"), F.lit(0))
    r = F.pmod(p, t)
    q = ((p - r) / t).cast("long")
    twice = r * F.lit(2)
    rounded = (F.when(twice > t, q + 1)
               .when(twice < t, q)
               .otherwise(q + F.pmod(q, F.lit(2))))
    return rounded / F.lit(100.0)
