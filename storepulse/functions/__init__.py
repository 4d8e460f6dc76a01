"""Column expressions used inside the table operators."""

from storepulse.functions.clock import (
    age_years,
    local_date,
    local_day_bounds,
    local_hour,
    local_minute_label,
    order_date,
    order_hour,
    order_time_valid,
    strict_date,
)
from storepulse.functions.money import amount_valid, share, to_amount
from storepulse.functions.text import keyword_tokens, mask_phone, tokens, trimmed

__all__ = [
    "age_years", "local_date", "local_day_bounds", "local_hour", "local_minute_label",
    "order_date", "order_hour", "order_time_valid", "strict_date",
    "amount_valid", "share", "to_amount",
    "keyword_tokens", "mask_phone", "tokens", "trimmed",
]
