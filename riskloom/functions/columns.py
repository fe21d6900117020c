"""Column builders used across the package.

They return plain ``Column`` expressions, so they stay inside whole-stage code
generation and are pushed through the optimizer like any built-in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import preset


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int) -> Column:
    """``rint(x * 10^n) / 10^n`` in doubles: ties go to the even neighbour.

    Spark's ``round`` rounds half up on the decimal value and ``bround``
    rounds the decimal value, both of which differ from rounding the binary
    double (62.25 -> 62.2, 62.75 -> 62.8 here).
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


# White-space characters stripped from both ends of a cell: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind, not only blanks."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def is_numeral(text: Column) -> Column:
    """True when ``text`` (already trimmed) is a decimal numeral."""
    return text.rlike(preset.NUMERAL_PATTERN)


def parse_measure(c: str | Column) -> tuple[Column, Column]:
    """Parse one raw survey cell.

    Returns ``(value, is_bad)``: ``value`` is the DOUBLE of a numeral and null
    for a missing token or stray text; ``is_bad`` is true only for stray text.
    """
    text = trim_ws(c)
    missing = _col(c).isNull() | text.isin(*preset.MISSING_TOKENS)
    numeral = is_numeral(text)
    value = F.when(numeral, text.cast("double"))  # no missing token is a numeral
    bad = F.when(missing, F.lit(False)).otherwise(~numeral)
    return value, bad


def right_closed_bin(c: str | Column, bins: Sequence[tuple[float, float, int]]) -> Column:
    """Code of the ``(low, high]`` bin holding the value, null outside all bins."""
    x = _col(c)
    expr = None
    for low, high, code in bins:
        cond = (x > F.lit(float(low))) & (x <= F.lit(float(high)))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def survey_year_from_path(c: str | Column) -> Column:
    """Survey wave from a file name: last ``_`` token of the base name's stem.

    ``landing/2019/HHS_WOMEN_2019.CSV`` gives 2019; a stem whose last token is
    not exactly four digits (``..._rev``) gives null.
    """
    base = F.substring_index(_col(c), "/", -1)
    stem = F.when(F.instr(base, ".") > 0, F.regexp_extract(base, r"^(.*)\.[^.]*$", 1)).otherwise(base)
    token = F.substring_index(stem, "_", -1)
    return F.when(token.rlike("^[0-9]{4}$"), token.cast("int"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` in doubles, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def argmax_class(probabilities: Sequence[Column]) -> Column:
    """Index of the largest probability; the lowest index wins ties."""
    arr = F.array(*probabilities)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")
