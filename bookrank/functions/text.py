"""Text and number cleaning as built-in Spark column expressions.

Everything here stays inside whole-stage code generation: no Python runs per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII controls, NEL, no-break
# space and the Unicode space and line separators.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_OUTER_WS = rf"^{_WS}+|{_WS}+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only spaces, unlike ``trim``)."""
    return F.regexp_replace(col_of(c), _OUTER_WS, "")


def remove_ws(c: Column | str) -> Column:
    """The text without any white space."""
    return F.regexp_replace(col_of(c), _WS, "")


def comparable_text(c: Column | str) -> Column:
    """Lower case without outer white space, each inner run of white space as one space."""
    return F.lower(F.regexp_replace(strip_ws(c), f"{_WS}+", " "))


def normalize_text(c: Column | str) -> Column:
    """Spaces to ``_``, then outer white space removed, then lower case.

    Spaces become underscores first, so spaces at the ends survive as ``_``.
    Idempotent; nulls stay null.
    """
    return F.lower(strip_ws(F.replace(col_of(c), F.lit(" "), F.lit("_"))))


def country_script(location: Column | str) -> Column:
    """Last comma field, stripped; ``other`` for null, empty or containing ``n/a``."""
    loc = col_of(location)
    last = strip_ws(F.substring_index(loc, ",", -1))
    return (F.when(loc.isNull() | (last == "") | last.contains("n/a"), F.lit("other"))
            .otherwise(last))


def country_app(location: Column | str) -> Column:
    """Text after the last ``', '``; exactly ``''`` or ``'n/a'`` becomes ``other``."""
    loc = col_of(location)
    last = F.substring_index(loc, ", ", -1)
    return F.when(last.isin("", "n/a"), F.lit("other")).otherwise(last)


def is_all_digits(c: Column | str) -> Column:
    return col_of(c).rlike(r"^[0-9]+\z")


def parse_int_text(c: Column | str) -> Column:
    """The integer an all-digit text denotes after stripping; otherwise null."""
    text = strip_ws(c)
    return F.when(is_all_digits(text), text.try_cast("int"))


def year_in_range(year: Column, lo: int = 1000, hi: int = 2025) -> Column:
    return F.when(year.between(lo, hi), year)


def script_year(c: Column | str, current_year: int = 2025) -> Column:
    """Publication year by the batch rules: an integer in ``[1000, current_year]``."""
    return year_in_range(parse_int_text(c), 1000, current_year)


def year_problem(c: Column | str, current_year: int = 2025) -> Column:
    """Why a year text is unusable: ``not_a_number``, ``too_old``, ``in_future`` or null."""
    text = strip_ws(c)
    # Any number of digits: a year too long for an integer lies in the future, unless its digits are leading zeros.
    digits = F.when(is_all_digits(text), F.regexp_replace(text, "^0+(?=[0-9])", ""))
    year = F.when(F.length(digits) > 9, F.lit(999_999_999)).otherwise(digits.try_cast("int"))
    return (F.when(year.isNull(), F.lit("not_a_number"))
            .when(year < 1000, F.lit("too_old"))
            .when(year > current_year, F.lit("in_future")))


def limit_range(c: Column | str, lo: float = 10, hi: float = 90) -> Column:
    """Keep values in ``[lo, hi]`` (both included), null the rest."""
    value = col_of(c)
    return F.when(value.between(lo, hi), value)


def text_before_last(c: Column | str, sep: str) -> Column:
    """Text before the last ``sep``; the whole text when ``sep`` is absent."""
    value = col_of(c)
    pos = F.length(value) - F.locate(sep[::-1], F.reverse(value)) - F.lit(len(sep)) + 1
    return F.when(value.contains(sep), F.substring(value, F.lit(1), pos)).otherwise(value)


def text_after_last(c: Column | str, sep: str) -> Column:
    """Text after the last ``sep``; null when ``sep`` is absent."""
    value = col_of(c)
    return F.when(value.contains(sep), F.substring_index(value, sep, -1))
