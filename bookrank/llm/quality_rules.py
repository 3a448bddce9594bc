"""Quality rules for texts: a threshold table compiled into one projection.

All figures come from built-in column expressions on the document's own row,
without a shuffle or user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookrank.llm.text import SPACE, any_of, once, whole_text, words

SYMBOLS = "#*$%&|<>"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "by", "this", "be",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "im", "dem", "nicht", "auf",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "du", "que", "qui", "dans", "est", "pour", "par",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "su", "para", "al", "lo", "como", "es",
)


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= ratio <= high``; a ratio without a value passes."""

    ratio: str
    low: float
    high: float


RULES = (
    Rule("mean_word_length", 2.0, 14.0),
    Rule("symbols_per_word", 0.0, 0.1),
    Rule("marks_per_word", 0.0, 0.5),
    Rule("stop_word_share", 0.03, 0.9),
    Rule("repeated_line_share", 0.0, 0.3),
)
# Texts below MIN_WORDS words, or with more than this share of repeated words, always fail.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


def _repeated_windows(w: Column, size: int = 3) -> Column:
    """(hash, place) of every window of ``size`` words, sorted so that equal windows stand together."""
    def windows(w: Column) -> Column:
        window = F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.struct(
            F.xxhash64(*[F.get(w, i + k) for k in range(size)]).alias("hash"), i.alias("place")))
        return F.when(F.size(w) >= size, window).otherwise(F.array().cast("array<struct<hash:bigint,place:int>>"))

    return F.sort_array(once(w, windows))


def _covered_words(windows: Column, size: int = 3) -> Column:
    """Number of words in windows that occur at least twice."""
    def repeated(windows: Column) -> Column:
        def beside_equal(e: Column, i: Column) -> Column:
            same = [F.coalesce(F.get(windows, j)["hash"] == e["hash"], F.lit(False)) for j in (i - 1, i + 1)]
            return same[0] | same[1]

        return F.filter(windows, beside_equal)

    places = F.transform(once(windows, repeated), lambda e: F.sequence(e["place"], e["place"] + size - 1))
    return F.size(F.array_distinct(F.flatten(places)))


def quality_figures(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Counts that the rules use, one row per input row.

    A null text counts as empty: all counts are 0. Repeated rows give repeated
    results; other columns are not read.
    """
    body = docs.select(F.col(id_column), whole_text(text).alias("body"))
    cut = body.select("*", words(F.col("body")).alias("w"),
                      F.filter(F.split("body", "\n"), lambda x: x.rlike(f"[^{SPACE}]")).alias("lines"))
    cut = cut.select("*", _repeated_windows(F.col("w")).alias("windows"))
    long = "bigint"
    return cut.select(
        id_column,
        F.size("w").cast(long).alias("n_words"),
        F.length(F.array_join("w", "")).cast(long).alias("word_chars"),
        (F.length("body") - F.length(F.regexp_replace("body", f"[{SYMBOLS}]+", ""))).cast(long).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast(long).alias("n_dup_lines"),
        _covered_words(F.col("windows")).cast(long).alias("n_repeat_words"),
        F.size("lines").cast(long).alias("n_lines"),
        (F.length("body") - F.length(F.regexp_replace("body", r"[!?=_~^{}\[\]\\/+@#*$%&|<>]+", ""))).cast(long).alias("n_marks"),
        F.size(F.filter("w", lambda x: F.lower(x).isin(*STOP_WORDS))).cast(long).alias("n_stop_words"),
    )


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                        id_column: str = "doc_id") -> DataFrame:
    """Figures, ratios and verdict of every text.

    ``base_failed``: too few words or too many repeated ones. ``failed_rules``:
    names of the ratios outside their limits. ``kept``: neither applies. An
    empty table gives an empty result.
    """
    figures = quality_figures(docs, text, id_column)
    per_word = lambda c: F.try_divide(F.col(c), F.col("n_words"))
    ratios = {
        "mean_word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "marks_per_word": per_word("n_marks"),
        "stop_word_share": per_word("n_stop_words"),
        "repeated_line_share": F.try_divide(F.col("n_dup_lines"), F.col("n_lines")),
    }
    fails = {r.ratio: F.coalesce(~ratios[r.ratio].between(r.low, r.high), F.lit(False)) for r in rules}
    base_failed = any_of([F.col("n_words") < MIN_WORDS,
                          100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")])
    return figures.select(
        "*", *[ratios[r.ratio].alias(r.ratio) for r in rules], base_failed.alias("base_failed"),
        F.array_compact(F.array(*[F.when(f, F.lit(name)) for name, f in fails.items()])).alias("failed_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
