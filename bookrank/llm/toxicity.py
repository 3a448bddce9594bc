"""Toxicity of texts from a learned lexicon that also catches misspelled terms.

Terms are whole words, or stems that many words start with, which stand in toxic
texts far more often than chance allows. They form a trie. An automaton that
accepts everything within one edit of a term is intersected with it, and the
result made deterministic as texts are read: a word costs one look-up per letter
until no term is left in reach.

Each kind of match (term, exact or misspelled) weighs more the more often labelled
texts with it are toxic. A match counts less where the words around it
quote or report it. A text's score is the chance that at least one match is meant.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookrank.llm.hashing import frees_memory
from bookrank.llm.text import Scratch, whole_text

WORD = re.compile(r"[^\W\d_]+")
END = "$"
SHORTEST, LONGEST_STEM = 4, 7
# Stems and words below this length must be matched exactly: too many other words are one edit away.
MIN_FUZZY = 5
QUOTE_MARKS = "\"'“”„«»‘’"
# Words that announce what somebody else said, in English, German, French and Spanish.
REPORTING = frozenset("""said says saying called calls quoted quote wrote reported term word sagte nannte schrieb
zitat wort dit appelle cite citation mot dijo llama cita palabra""".split())
CONTEXT_WORDS = 4
MIN_SHARE = 0.9
# How far a misspelled term is trusted, compared with the right spelling, before labelled texts tell more.
MISSPELLED_TRUST, TRUST_COUNT = 0.6, 2
QUOTED_WEIGHT = 0.3


def may_be_misspelled(term: str) -> bool:
    return term.endswith(END) and len(term) > MIN_FUZZY


class TermAutomaton:
    """Finds the term, if any, that a word is or starts with, allowing one edit.

    A state is a set of (trie node, edits, whether a letter was just left out);
    states are numbered when first reached.
    """

    def __init__(self, terms: list[str]):
        self.next: list[dict[str, int]] = [{}]  # the trie
        self.term: list[str | None] = [None]
        self.fuzzy = [False]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.term.append(None)
                    self.fuzzy.append(False)
                node = self.next[node][letter]
                self.fuzzy[node] = self.fuzzy[node] or may_be_misspelled(term)
            self.term[node] = term
        self.ids: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.found: list[tuple[int, str] | None] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._number(self._skip({(0, 0)}))

    def _skip(self, state: set[tuple[int, int]]) -> frozenset:
        """Adds the nodes reached by leaving out one letter of a term."""
        more = {(child, 1) for node, edits in state if not edits
                for letter, child in self.next[node].items() if letter != END and self.fuzzy[child]}
        return frozenset(state | more)

    def _number(self, state: frozenset) -> int:
        if state not in self.ids:
            self.ids[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            ends = [(edits, self.term[node]) for node, edits in state
                    if self.term[node] and (not edits or may_be_misspelled(self.term[node]))]
            self.found.append(min(ends) if ends else None)
        return self.ids[state]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            if letter in self.next[node]:
                reached.add((self.next[node][letter], edits))
            if not edits and letter != END:
                if self.fuzzy[node] or not node:
                    reached.add((node, 1))  # an extra letter
                reached |= {(child, 1) for other, child in self.next[node].items()
                            if other not in (letter, END) and self.fuzzy[child]}
        return self._number(self._skip(reached))

    def match(self, word: str) -> tuple[int, str] | None:
        """``(edits, term)`` with the fewest edits, or None."""
        state, best = self.start, None
        for letter in (*word, END):
            following = self.moves[state].get(letter)
            if following is None:
                following = self.moves[state][letter] = self._move(state, letter)
            state = following
            if not self.states[state]:
                break
            found = self.found[state]
            if found and (best is None or found < best):
                best = found
        return best


@dataclass
class ToxicityModel:
    """Terms with a weight for each kind of match (term, edits); ``base``: share of toxic texts among all labelled."""

    base: float
    terms: list[str]
    weights: dict[tuple[str, int], float] = field(default_factory=dict)

    def scanner(self) -> Scanner:
        return Scanner(self)


class Scanner:
    """Matches texts against a model; remembers words that it has seen."""

    REMEMBERED = 500_000

    def __init__(self, model: ToxicityModel):
        self.model, self.automaton = model, TermAutomaton(model.terms)
        self.known: dict[str, tuple[int, str] | None] = {}

    def matches(self, text: str) -> Iterator[tuple[str, int, bool]]:
        """``(term, edits, quoted)`` for every matching word of the text."""
        lower = text.lower()
        known = self.known
        if len(known) > self.REMEMBERED:
            known.clear()
        hits = set()
        for word in set(WORD.findall(lower)):
            if word not in known:
                known[word] = self.automaton.match(word)
            if known[word]:
                hits.add(word)
        if hits:
            for place in WORD.finditer(lower):
                if place.group() in hits:
                    edits, term = known[place.group()]
                    yield term, edits, is_quoted(lower, place.start(), place.end())

    def score(self, text: str) -> float:
        clean = 1 - self.model.base / 10
        strongest: dict[tuple[str, int], float] = {}
        for term, edits, quoted in self.matches(text):
            weight = self.model.weights.get((term, edits), 0.0) * (QUOTED_WEIGHT if quoted else 1)
            strongest[term, edits] = max(weight, strongest.get((term, edits), 0.0))
        return 1 - clean * math.prod(1 - w for w in strongest.values())


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the nearest words put the match between quotation marks or report it."""
    before, after = text[max(0, start - 60):start], text[end:end + 60]
    before_words, after_words = before.split()[-CONTEXT_WORDS:], after.split()[:CONTEXT_WORDS]
    opened = any(w[0] in QUOTE_MARKS for w in before_words) or before[-1:] in tuple(QUOTE_MARKS)
    closed = any(w.rstrip(".,;:!?")[-1:] in tuple(QUOTE_MARKS) for w in after_words) or after[:1] in tuple(QUOTE_MARKS)
    return (opened and closed) or any(w.strip(QUOTE_MARKS + ".,;:!?") in REPORTING for w in before_words)


def _stem_counts(texts: DataFrame) -> DataFrame:
    """``(stem, toxic, n, contexts)``: texts with a word or its beginning; a bit for each group of words that follow it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for body, toxic in zip(batch.column("body").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = WORD.findall(body.lower())
                stems = {}
                for word, following in zip(words, [*words[1:], ""], strict=True):
                    if len(word) >= SHORTEST and word + END not in stems:
                        context = 1 << zlib.crc32(following.encode()) % 63
                        stems[word + END] = context
                        for k in range(SHORTEST, min(len(word), LONGEST_STEM) + 1):
                            stems[word[:k]] = context
                for stem, context in stems.items():
                    counts = seen.setdefault(stem, [0, 0, 0])
                    counts[0] += toxic
                    counts[1] += 1
                    counts[2] |= context
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen, pa.string()), *(pa.array([c[k] for c in seen.values()], pa.int64()) for k in range(3))],
                ["stem", "toxic", "n", "contexts"])

    counted = texts.mapInArrow(frees_memory(run), "stem string, toxic bigint, n bigint, contexts bigint")
    return counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"), F.bit_or("contexts").alias("contexts"))


def _evidence(toxic: Column, n: Column, base: float) -> Column:
    """Log-likelihood ratio of a share of toxic texts above ``base``."""
    share = toxic / n
    clean = n - toxic
    return toxic * F.log(share / base) + F.when(clean > 0, clean * F.log((1 - share) / (1 - base))).otherwise(0)


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", max_terms: int = 2000) -> ToxicityModel:
    """Learns terms and their weights from texts labelled 1 (toxic) or 0.

    Nearly all texts with a term must be toxic, with more evidence than the most
    extreme of all candidates would show by chance. The ``max_terms`` terms with
    the most evidence are used. Without texts of both labels there are no terms.
    """
    scratch = Scratch(labelled.sparkSession, "toxicity")
    texts = scratch.save(labelled.select(whole_text(text).alias("body"), F.col(label).cast("int").alias("toxic"))
                         .where("toxic IN (0, 1)"))
    n, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base = (toxic + 1) / (n + 10)
    if not 0 < toxic < n:
        return ToxicityModel(base, [])
    counts = _stem_counts(texts).where("toxic > 2")
    # Copies of one text are one piece of evidence: the word after the term is the same in all of them.
    free = 1 - F.bit_count("contexts") / 63
    different = F.when(free > 0, F.least(F.lit(1.0), -63 * F.log(free) / F.col("n"))).otherwise(1.0)
    counts = scratch.save(counts.withColumn("evidence", different * _evidence(F.col("toxic"), F.col("n"), toxic / n)))
    needed = math.log(max(counts.count(), 1)) + 2
    strong = (counts.where((F.col("toxic") >= MIN_SHARE * F.col("n")) & (F.col("evidence") > needed))
              .orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").limit(10 * max_terms))
    terms, within = [], set()
    for (stem,) in strong.select("stem").collect():
        starts = {stem[:k] for k in range(SHORTEST, len(stem) + 1)}
        # Neither a longer form of a term nor a beginning of one adds anything.
        if stem not in within and starts.isdisjoint(terms):
            terms.append(stem)
            within |= starts
    model = ToxicityModel(base, terms[:max_terms])
    return ToxicityModel(base, model.terms, _weights(texts, model))


def _weights(texts: DataFrame, model: ToxicityModel) -> dict[tuple[str, int], float]:
    """How much more often than others texts with a match are toxic, for every kind of match; 0 if not more often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = model.scanner()
        for batch in batches:
            seen = Counter()
            for body, toxic in zip(batch.column("body").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                seen.update((term, edits, toxic) for term, edits in {m[:2] for m in scanner.matches(body)})
            yield pa.RecordBatch.from_pylist([{"term": t, "edits": e, "toxic": x, "n": n} for (t, e, x), n in seen.items()],
                                             pa.schema([("term", pa.string()), ("edits", pa.int32()), ("toxic", pa.int32()), ("n", pa.int64())]))

    rows = (texts.mapInArrow(frees_memory(run), "term string, edits int, toxic int, n bigint")
            .groupBy("term", "edits", "toxic").agg(F.sum("n")).collect())
    seen = defaultdict(lambda: [0, 0])
    for term, edits, toxic, n in rows:
        seen[term, edits][toxic] += n

    def lift(kind: tuple[str, int], trust: float) -> float:
        clean, toxic = seen[kind]
        share = (toxic + TRUST_COUNT * trust) / (clean + toxic + TRUST_COUNT)
        return max(0.0, (share - model.base) / (1 - model.base))

    weights = {(term, 0): lift((term, 0), MIN_SHARE) for term in model.terms}
    return weights | {(term, 1): lift((term, 1), MISSPELLED_TRUST * weights[term, 0]) for term in model.terms}


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``(id, score)``, one row per input row; scores lie between 0 and 1, 0.5 or more meaning toxic.

    Null and empty texts get the lowest score. Repeated rows and null ids give rows
    of their own; other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = model.scanner()
        for batch in batches:
            scores = [scanner.score(body.as_py()) for body in batch.column("body")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    body = docs.select(F.col(id_column).alias("id"), whole_text(text).alias("body"))
    return body.mapInArrow(frees_memory(run), f"id {kind}, score double").withColumnRenamed("id", id_column)


def toxicity_report(docs: DataFrame, labels: DataFrame, folds: int = 5, max_labelled: int = 20_000) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of a model that never sees the labels of the first fold.

    The fold is a checksum of the id. The model learns from at most about
    ``max_labelled`` of the other labelled texts, chosen by a hash of their id.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    usable = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, max_labelled / max(usable.count(), 1))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    model = fit(docs.select("doc_id", "text").join(sample, "doc_id"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
