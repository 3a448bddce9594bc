"""Personal data and credentials in texts, with their places.

Regular expressions propose spans, validators (Luhn checksum, mod-97, number
ranges, digit counts) confirm them, and words near a span adjust its score.
The whole operator is built-in column expressions in one projection without a
shuffle. Every pattern is written so that a failed attempt costs time in
proportion to the text it has read, also in very long unbroken runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookrank.llm.text import split_at_matches, starts, whole_text

# Characters on either side of a span that are searched for context words.
CONTEXT = 48


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ip(match: Column) -> Column:
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return match.rlike(rf"^{byte}(?:\.{byte}){{3}}$")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    """Country and check digits move to the end, letters count 10 to 35: the number is 1 modulo 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise(
        F.when(c >= "A", acc * 100 + F.ascii(c) - 55).otherwise(acc * 10 + F.ascii(c) - 48) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


# Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """IBANs in one piece or in groups of four, as long as their country has them: a word that follows is not part of them."""
    def shape(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        return rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"

    shapes = "|".join(shape(*item) for item in IBAN_COUNTRIES.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{shapes})(?![A-Za-z0-9])"


def _any(match: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs``: characters without which no match is possible. ``score``: of a
    confirmed span; a word of ``context`` nearby adds 0.3.
    """

    name: str
    pattern: str
    needs: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


# Reported whenever confirmed, whatever their score.
BASE = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", _any, 0.7, "mail|contact|write|reach"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_ip, 0.5, "ip|host|server|address|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card, 0.6, "card|visa|master|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone, 0.6, "phone|call|tel|mobile|fax"),
)
# Reported from a score of 0.5.
MORE = (
    Kind("iban", _iban_pattern(), "", _is_iban, 0.6, "iban|account|bank|transfer"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", _any, 0.3, "ssn|social security|tax id"),
    Kind("access_key", r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])", "AKIA", _any, 0.9, "key|secret|aws"),
    Kind("credential", r"(?i)(?<![a-z0-9])(?:password|passwd|token|api[_-]?key|secret)\x20?[=:]\x20?\x22?"
         r"(?=[a-z_-]{0,64}[0-9])[a-z0-9_-]{8,}+\x22?", "", _any, 0.8, "login|user|auth"),
)
THRESHOLD = 0.5
SPAN = "array<struct<kind:string,start:bigint,end:bigint,text:string,score:double>>"


def _spans(kind: Kind, parts: Column, at: Column, threshold: float) -> Column:
    """Confirmed spans of one kind from the text cut at its matches."""
    def span(i: Column) -> Column:
        match = F.get(parts, i)
        near = F.concat(F.substring(F.get(parts, i - 1), -CONTEXT, CONTEXT), F.lit(" "),
                        F.substring(F.get(parts, i + 1), 1, CONTEXT))
        score = F.lit(kind.score) + F.when(near.rlike(rf"(?i)\b(?:{kind.context})"), 0.3).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), F.get(at, i).alias("start"),
                        (F.get(at, i) + F.length(match)).alias("end"), match.alias("text"),
                        F.least(score, F.lit(1.0)).alias("score"))

    confirmed = F.filter(F.sequence(F.lit(1), F.size(parts) - 1, F.lit(2)), lambda i: kind.confirm(F.get(parts, i)))
    found = F.filter(F.transform(confirmed, span), lambda s: s["score"] >= threshold)
    return F.when(F.size(parts) > 1, found).otherwise(F.array()).cast(SPAN)


def find_personal_data(docs: DataFrame, text: str = "text", id_column: str = "doc_id",
                       threshold: float = THRESHOLD) -> DataFrame:
    """Spans of personal data in every text: ``(id, spans)``, one row per input row.

    ``spans`` is an array of (kind, start, end, text, score) in code points, end
    exclusive, ordered by kind as listed in ``BASE + MORE``, then by start.
    Null or empty texts and texts without personal data give an empty array;
    repeated rows give repeated results; other columns are not read. Kinds are
    searched independently, so spans of different kinds may overlap.
    """
    kinds = BASE + MORE
    body = docs.select(F.col(id_column), whole_text(text).alias("body"))
    cut = body.select(id_column, *[
        F.when(F.col("body").contains(k.needs), split_at_matches(F.col("body"), k.pattern))
        .otherwise(F.array(F.lit(""))).alias(k.name) for k in kinds])
    placed = cut.select("*", *[
        F.when(F.size(k.name) > 1, starts(F.col(k.name))).alias(f"{k.name}_at") for k in kinds])
    found = [_spans(k, F.col(k.name), F.col(f"{k.name}_at"), 0.0 if k in BASE else threshold) for k in kinds]
    return placed.select(id_column, F.concat(*found).alias("spans"))


def span_digest(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data for each document."""
    found = find_personal_data(docs)
    names = [k.name for k in BASE]
    of_kinds = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(kinds))
    counts = [F.size(of_kinds([n])).cast("bigint").alias(f"n_{n}") for n in names]
    base = of_kinds(names)
    return found.select("doc_id", *counts, F.sha2(span_digest(base), 256).alias("base_sha256"),
                        span_digest(F.col("spans")).alias("spans"))
