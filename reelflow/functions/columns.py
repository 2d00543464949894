"""Column expressions for cleaning catalogue text.

Every helper returns a `Column` built from `pyspark.sql.functions`, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The strings the CSV loader reads as missing: pandas' default `na_values`
# (the empty string included). A value equal to one of these, exactly and
# case-sensitively, becomes NULL in the raw tables.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters deleted from Python-style list text such as "['drama', 'crime']".
LIST_PUNCTUATION = "[]'\""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the value equals a missing-value token, else the value verbatim."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def nulls_for_missing(
    df: DataFrame, columns: Iterable[str], tokens: Iterable[str] = MISSING_TOKENS
) -> DataFrame:
    """Apply `missing_to_null` to the named columns, keeping column order."""
    wanted = set(columns)
    toks = list(tokens)
    return df.select(
        *[missing_to_null(c, toks).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def upper_trim(c: Column | str) -> Column:
    """Strip spaces at both ends (tabs are kept), then upper-case."""
    return F.upper(F.trim(_col(c)))


def clean_list_text(c: Column | str) -> Column:
    """Turn list text into a plain comma list: "['drama', 'crime']" -> 'DRAMA, CRIME'.

    Brackets and both quote characters are deleted, not parsed, so inner
    apostrophes vanish and inner commas stay; '[]' becomes ''.
    """
    return upper_trim(F.translate(_col(c), LIST_PUNCTUATION, ""))


def round_to_long(c: Column | str) -> Column:
    """Read numeric text as a whole number, rounding halves away from zero.

    '3.0' -> 3, '2.5' -> 3, '-2.5' -> -3. Going through an exact decimal avoids
    both the ANSI failure on '3.0' and the truncation of a double cast; text that
    is not a number still fails the job under ANSI mode.
    """
    return _col(c).cast("decimal(38,0)").cast("long")


def safe_percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded to one decimal, halves away from zero, NULL if whole is 0.

    Computed on exact integers: round(1000 * part / whole) = floor((2000 * part + whole) /
    (2 * whole)) for non-negative counts, so 23 of 80 gives 28.8 and 1 of 16 gives 6.3.
    """
    part = _col(part).cast("decimal(20,0)")
    whole = _col(whole).cast("decimal(20,0)")
    tenths = F.floor((part * 2000 + whole) / (whole * 2)).cast("long")
    return F.when(whole > 0, tenths / F.lit(10.0))


def concat_key(a: Column | str, b: Column | str, sep: str = "|") -> Column:
    """Join two strings with a separator; NULL when either side is NULL."""
    return F.concat(_col(a), F.lit(sep), _col(b))


def split_pieces(c: Column | str, sep: str = ",") -> Column:
    """Array of the separator-delimited pieces of `c` (untrimmed); NULL stays NULL."""
    return F.split(_col(c), sep)
