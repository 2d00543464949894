"""Column-level helpers shared by every layer."""

from reelflow.functions.columns import (
    MISSING_TOKENS,
    clean_list_text,
    concat_key,
    missing_to_null,
    nulls_for_missing,
    round_to_long,
    safe_percent,
    split_pieces,
    upper_trim,
)

__all__ = [
    "MISSING_TOKENS",
    "clean_list_text",
    "concat_key",
    "missing_to_null",
    "nulls_for_missing",
    "round_to_long",
    "safe_percent",
    "split_pieces",
    "upper_trim",
]
