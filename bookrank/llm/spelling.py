"""Groups of spelling variants: words one edit apart, each led to its most frequent neighbour.

Neighbours are found with an index of grams of variable length. At every place
of a word stands one gram: it starts with two characters and grows while a
dictionary calls it frequent, so lists of words that share a gram stay short. One
edit changes only the grams that cover its place. The most grams that any single
place of a word has, its bound, therefore limits what a neighbour can differ in:
of the ``bound + 1`` rarest grams of both words, at least one is the same, at
most one place apart. Only such pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookrank.llm.text import Scratch, whole_text

LETTERS = r"A-Za-zÀ-ÿ"
START, END = "^", "$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class GramDictionary:
    """Frequent grams with their counts; ``longest`` is the greatest length of a gram."""

    counts: dict[str, int]
    longest: int

    def decompose(self, word: str, room: int) -> list[tuple[str, int]]:
        """The gram at every place of a word between its end marks, none longer than ``room``.

        A gram depends on its own characters only, so it is the same in every word that has them.
        """
        marked = START + word + END
        room = min(room, self.longest)
        grams = []
        for i in range(len(word) + 1):
            last = min(i + room, len(marked))
            j = i + 2
            while j < last and marked[i:j] in self.counts:
                j += 1
            grams.append((marked[i:j], i))
        return grams

    def rarest(self, word: str, room: int) -> list[tuple[str, int]]:
        """Grams of which a neighbour shares at least one, if ``room`` is at most its length and the word's."""
        grams = self.decompose(word, room)
        covering = [0] * (len(word) + 3)
        for gram, i in grams:
            covering[i] += 1
            covering[i + len(gram)] -= 1
        bound = most = 0
        for change in covering:
            bound += change
            most = max(most, bound)
        ranked = sorted((self.counts.get(gram, 0), gram, i) for gram, i in grams)
        last = ranked[min(most, len(ranked) - 1)][:2]
        return [(gram, i) for count, gram, i in ranked if (count, gram) <= last]


def word_counts(docs: DataFrame, min_letters: int = 5, min_count: int = 3, text: str = "text") -> DataFrame:
    """``(word, n)``: runs of Latin letters of all texts, A-Z in lower case, long and frequent enough."""
    found = (docs.select(F.explode(F.split(whole_text(text), f"[^{LETTERS}]+")).alias("word"))
             .where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")))
    return (found.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def gram_dictionary(words: DataFrame, longest: int = 8, list_length: int = 40, sample_words: int = 100_000) -> GramDictionary:
    """Grams that more than about ``list_length`` words hold.

    Counted on at most about ``sample_words`` words, chosen by a hash. The sample
    bounds the dictionary; it changes only how long lists get, not which pairs are found.
    """
    share = min(1.0, sample_words / max(words.count(), 1))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000))
    marked = sample.select(F.concat(F.lit(START), "word", F.lit(END)).alias("w"))
    places = marked.select("w", F.explode(F.sequence(F.lit(1), F.length("w") - 1)).alias("i"))
    room = F.least(F.lit(longest - 1), F.length("w") - F.col("i") + 1)
    grams = places.select(F.explode(F.transform(F.sequence(F.lit(2), room), lambda q: F.substring("w", F.col("i"), q))).alias("gram"))
    frequent = grams.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > max(5, list_length * share))
    return GramDictionary(dict(map(tuple, frequent.collect())), longest)


def near_words(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """``(a, a_n, b, b_n)``: all pairs of words, each once, that differ by one inserted, deleted or replaced character."""
    shared = words.sparkSession.sparkContext.broadcast(dictionary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = shared.value
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
                # Once among words of its own length, once as the longer word of a pair.
                for size in (len(word), len(word) - 1):
                    rows += [(size, gram, i, size < len(word), word, n) for gram, i in grams.rarest(word, size)]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.int32(), pa.bool_(), pa.string(), pa.int64()),
                                                strict=True)], ["size", "gram", "place", "longer", "word", "n"])

    entries = Scratch(words.sparkSession, "spelling-grams").save(words.mapInArrow(
        index, "size int, gram string, place int, longer boolean, word string, n bigint"))
    a = entries.where("NOT longer").select("size", "gram", F.col("place").alias("a_place"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = entries.select("size", "gram", "place", "longer", F.col("word").alias("b"), F.col("n").alias("b_n"))
    return (a.join(b, ["size", "gram"])
            .where((F.col("longer") | (F.col("a") < F.col("b"))) & (F.abs(F.col("place") - F.col("a_place")) <= 1)
                   & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "a_n", "b", "b_n").distinct())


def follow(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(word, root)``: where the links ``(word, form)`` lead in the end; every round doubles the distance."""
    roots = scratch.save(links.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = scratch.save(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                        F.col("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, min_ratio: int = 2,
                      text: str = "text") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word that is long and frequent enough.

    ``form``: the most frequent neighbour (ties: smallest in code-point order), if it
    occurs at least ``min_ratio`` (2 or more) times as often; else null. ``root``: the end of
    the chain of forms, the word itself if it has none. Null and empty texts hold no words;
    repeated rows count again; other columns are not read. No words give an empty result.
    """
    if min_letters < 2 or min_ratio < 2:
        raise ValueError("words need two letters, forms twice the count of their variants")
    scratch = Scratch(docs.sparkSession, "spelling")
    words = scratch.save(word_counts(docs, min_letters, min_count, text))
    pairs = scratch.save(near_words(words, gram_dictionary(words)))
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(
        pairs.select("b", "a", "a_n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    formed = -F.col("best.minus_n") >= min_ratio * F.col("n")
    forms = scratch.save(words.join(best, "word", "left").select(
        "word", F.when(formed, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(formed, -F.col("best.minus_n")).alias("form_n")))
    roots = follow(forms.where("form IS NOT NULL"), scratch)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
