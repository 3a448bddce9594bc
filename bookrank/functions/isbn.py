"""Comparing ISBNs that are written differently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookrank.functions.text import remove_ws


def _weighted_sum(code: Column, weights: list[int]) -> Column:
    digits = [F.substring(code, i, 1).try_cast("int") for i in range(1, len(weights) + 1)]
    return sum((w * d for w, d in zip(weights[1:], digits[1:])), weights[0] * digits[0])


def compact_isbn(isbn: Column | str) -> Column:
    """The ISBN without white space and hyphens, its check letter in upper case."""
    return F.translate(remove_ws(isbn), "x-", "X")


def is_isbn10(code: Column) -> Column:
    """Nine digits and the right check character; expects a compact ISBN."""
    check = F.when(F.substring(code, 10, 1) == "X", F.lit(10)).otherwise(F.substring(code, 10, 1).try_cast("int"))
    return code.rlike(r"^[0-9]{9}[0-9X]\z") & ((_weighted_sum(code, list(range(10, 1, -1))) + check) % 11 == 0)


def is_isbn13(code: Column) -> Column:
    """Thirteen digits from 978 or 979 with the right check digit; expects a compact ISBN."""
    return code.rlike(r"^97[89][0-9]{10}\z") & (_weighted_sum(code, [1, 3] * 6 + [1]) % 10 == 0)


def same_book_key(code: Column) -> Column:
    """Equal for compact ISBNs that name the same book; null for an empty one.

    An ISBN-10 and the ISBN-13 from 978 with the same nine digits name one book.
    """
    return (F.when(is_isbn10(code), F.concat(F.lit("book "), F.substring(code, 1, 9)))
            .when(is_isbn13(code) & code.startswith("978"), F.concat(F.lit("book "), F.substring(code, 4, 9)))
            .when(code != "", F.concat(F.lit("text "), code)))
