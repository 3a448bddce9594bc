"""License notices in texts by ordered signature rules.

Signatures are grouped by a keyword; a group is tried only on texts that hold
its keyword. Within a group the first matching rule names the license, so
specific rules stand before general ones. A detection inside a longer one is
suppressed, and of two detections of the same place the better-scored stays.
Everything is built-in column expressions in one projection without a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookrank.llm.text import any_of, split_at_matches, starts, whole_text

# Words are runs of ASCII letters, digits and non-ASCII characters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Phrases whose words must stand one after the other, whatever separates them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASE_SCORE = 0.5
# Keywords with this ending count only in texts that speak of a license, a notice or an agreement.
NAME_GATE = " ..."
S = r"[\s,-]++"


@dataclass(frozen=True)
class Signature:
    """A license and the wording that names it; a space in ``wording`` stands for any run of white space.

    Without a label, the license is what follows the colon in the text.
    """

    label: str
    wording: str
    score: float

    @property
    def pattern(self) -> str:
        return self.wording.replace(" ", r"\s++")


def _versions(name: str, label: str, versions: tuple[str, ...], score: float = 0.95) -> list[Signature]:
    """A rule for each version of a license, then one for its bare name."""
    number = lambda v: v.removesuffix(".0").replace(".", r"\.") + (r"(?:\.0)?" if v.endswith(".0") else "")
    rules = [Signature(f"{label}-{v}", rf"{name}(?:{S}|(?=v\.?[0-9]))(?:\(?(?:version|ver\.?|v\.?)\s*+)?{number(v)}(?![.]?[0-9])", score)
             for v in sorted(versions, reverse=True)]
    return [*rules, Signature(label, name, score - 0.2)]


def _creative_commons() -> list[Signature]:
    """The six Creative Commons licenses, by short and long name, in every version."""
    parts = {"by": "attribution", "nc": "non-?commercial", "nd": "no-?deriv(?:ative)?s?(?: works)?", "sa": "share-?alike"}
    rules = []
    for kind in ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by"):
        long = r"[\s-]++".join(parts[p] for p in kind.split("-"))
        short = r"[\s-]++".join(kind.split("-"))
        rules += _versions(rf"(?:cc[\s-]++{short}|creative commons{S}{long})(?: international| unported| license)?",
                           f"cc-{kind}", ("1.0", "2.0", "2.5", "3.0", "4.0"))
    return [Signature("cc0-1.0", r"cc0(?:[\s-]++1\.0)?|creative commons zero", 0.95), *rules]


def _first_words(names: dict[str, str]) -> str:
    return "|".join(sorted({re.match("[a-z0-9]+", wording).group() + NAME_GATE for wording in names.values()}))


def _named(names: dict[str, str], score: float = 0.9) -> list[Signature]:
    return [Signature(label, wording, score) for label, wording in names.items()]


# Less common licenses, each by the name that its text or notice gives. Their first words serve as keywords.
PUBLIC_LICENSES = {
    "apl-1.0": r"adaptive public licen[sc]e", "apsl": r"apple public source licen[sc]e", "bitstream": r"bitstream vera licen[sc]e",
    "cal-1.0": r"cryptographic autonomy licen[sc]e", "catosl-1.1": r"computer associates trusted open source licen[sc]e",
    "cpal-1.0": r"common public attribution licen[sc]e", "cpl-1.0": r"common public licen[sc]e", "cua-opl-1.0": r"cua office public licen[sc]e",
    "erlpl-1.1": r"erlang public licen[sc]e", "gsoap": r"gsoap public licen[sc]e", "ijg": r"independent jpeg group licen[sc]e",
    "interbase-1.0": r"interbase public licen[sc]e", "ipl-1.0": r"ibm public licen[sc]e", "lppl": r"latex project public licen[sc]e",
    "lpl": r"lucent public licen[sc]e", "mulanpsl": r"mulan permissive software licen[sc]e", "mulanpubl": r"mulan public licen[sc]e",
    "npl": r"netscape public licen[sc]e", "nokia": r"nokia open source licen[sc]e", "nosl": r"netizen open source licen[sc]e",
    "oclc-2.0": r"oclc research public licen[sc]e", "oldap": r"openldap public licen[sc]e", "phorum": r"phorum licen[sc]e",
    "qpl-1.0": r"q public licen[sc]e", "rpl": r"reciprocal public licen[sc]e", "rpsl-1.0": r"realnetworks public source licen[sc]e",
    "rscpl": r"ricoh source code public licen[sc]e", "simpl-2.0": r"simple public licen[sc]e", "spl-1.0": r"sun public licen[sc]e",
    "sspl-1.0": r"server side public licen[sc]e", "sugarcrm-1.1": r"sugarcrm public licen[sc]e", "vsl-1.0": r"vovida software licen[sc]e",
    "yahoo-1.1": r"yahoo! public licen[sc]e", "zpl": r"zope public licen[sc]e", "ypl": r"yahoo public licen[sc]e",
    "ms-pl": r"microsoft public licen[sc]e", "ms-rl": r"microsoft reciprocal licen[sc]e", "nasa-1.3": r"nasa open source agreement",
    "ngpl": r"nethack general public licen[sc]e", "osl-user": r"open public licen[sc]e", "opl-1.0": r"open content licen[sc]e",
}
OTHER_LICENSES = {
    "aal": r"attribution assurance licen[sc]e", "afmparse": r"afmparse licen[sc]e", "aladdin": r"aladdin free public licen[sc]e",
    "blueoak-1.0": r"blue oak model licen[sc]e", "borceux": r"borceux licen[sc]e", "busl-1.1": r"business source licen[sc]e",
    "cecill": r"cecill(?:-[abc])?(?: free software)? licen[sc]e", "cern-ohl": r"cern open hardware licen[sc]e",
    "clartistic": r"clarified artistic licen[sc]e", "cnri": r"cnri(?: open source| python)? licen[sc]e", "condor": r"condor public licen[sc]e",
    "copyleft-next": r"copyleft-next", "crossword": r"crossword licen[sc]e", "curl": r"curl licen[sc]e", "d-fsl-1.0": r"deutsche freie software lizenz",
    "ecl": r"educational community licen[sc]e", "efl": r"eiffel forum licen[sc]e", "elastic-2.0": r"elastic licen[sc]e",
    "entessa": r"entessa public licen[sc]e", "etalab-2.0": r"licence ouverte", "fair": r"fair licen[sc]e",
    "frameworx-1.0": r"frameworx open licen[sc]e", "freeimage": r"freeimage public licen[sc]e", "freetype": r"freetype (?:project )?licen[sc]e",
    "gust-font": r"gust font licen[sc]e", "hpnd": r"historical permission notice and disclaimer", "icu": r"icu licen[sc]e",
    "imagemagick": r"imagemagick licen[sc]e", "info-zip": r"info-zip licen[sc]e", "intel": r"intel open source licen[sc]e",
    "ipa": r"ipa font licen[sc]e", "jasper-2.0": r"jasper licen[sc]e", "json": r"json licen[sc]e",
    "libpng": r"libpng licen[sc]e", "libtiff": r"libtiff licen[sc]e", "liliq": r"licence libre du qu[ée]bec", "miros": r"miros licen[sc]e",
    "motosoto": r"motosoto open source licen[sc]e", "multics": r"multics licen[sc]e", "naumen": r"naumen public licen[sc]e",
    "ncsa": r"university of illinois(?:/ncsa)? open source licen[sc]e", "nlod": r"norwegian licen[sc]e for open government data",
    "ntp": r"ntp licen[sc]e", "ogl-uk": r"open government licen[sc]e", "ogtsl": r"open group test suite licen[sc]e", "openssl": r"openssl licen[sc]e",
    "oset-pl": r"oset foundation public licen[sc]e", "parity": r"parity public licen[sc]e", "polyform": r"polyform [a-z]+ licen[sc]e",
    "ruby": r"ruby licen[sc]e", "sgi-b": r"sgi free software licen[sc]e", "sissl": r"sun industry standards source licen[sc]e",
    "sleepycat": r"sleepycat licen[sc]e", "tcl": r"tcl/tk licen[sc]e", "unicode": r"unicode(?:,? inc\.)? licen[sc]e", "upl-1.0": r"universal permissive licen[sc]e",
    "vim": r"vim licen[sc]e", "w3c": r"w3c(?: software)?(?: notice and)? licen[sc]e", "watcom-1.0": r"sybase open watcom public licen[sc]e",
    "x11": r"x11 licen[sc]e", "xfree86": r"xfree86 licen[sc]e", "beerware": r"beer-?ware licen[sc]e",
    "openrail": r"openrail(?:-[ms])? licen[sc]e", "cdla": r"community data licen[sc]e agreement",
}
# Short names in package metadata, such as "License: MIT".
METADATA = r"licen[sc]e(?:\(s\))?[\x27\x22]?\s*+[:=]\s*+[\x27\x22]?"

# Keywords (in lower case, any of them) -> rules in order of priority.
SIGNATURES: dict[str, list[Signature]] = {
    "general public": [
        *_versions(r"(?:gnu )?affero general public licen[sc]e", "agpl", ("1.0", "3.0")),
        *_versions(r"(?:gnu )?(?:lesser|library) general public licen[sc]e", "lgpl", ("2.0", "2.1", "3.0")),
        *_versions(r"(?:gnu )?general public licen[sc]e", "gpl", ("1.0", "2.0", "3.0")),
    ],
    "gpl v|gpl-|gplv|gnu gpl|gpl 2|gpl 3|the gpl|lgpl|agpl": [*_versions("agpl", "agpl", ("1.0", "3.0")), *_versions("lgpl", "lgpl", ("2.0", "2.1", "3.0")),
            *_versions("gpl", "gpl", ("1.0", "2.0", "3.0"))],
    "free documentation": _versions(r"(?:gnu )?free documentation licen[sc]e", "gfdl", ("1.1", "1.2", "1.3")),
    "apache": [*_versions("apache", "apache", ("1.0", "1.1", "2.0"))[:-1],
               *_versions(r"apache(?: software)? licen[sc]e", "apache", ("1.0", "1.1", "2.0"))],
    "mpl": _versions("mpl", "mpl", ("1.0", "1.1", "2.0"))[:-1],
    "eupl": _versions("eupl", "eupl", ("1.0", "1.1", "1.2"))[:-1],
    "license: |license=|license = |license\": |licence: ": [
        Signature(label, METADATA + name, 0.9) for label, name in (
            ("mit", "mit"), ("isc", "isc"), ("bsd-2-clause", "bsd-2-clause"), ("bsd-3-clause", "bsd-3-clause"), ("bsd", "bsd"),
            ("zlib", "zlib"), ("unlicense", "unlicense"), ("proprietary", "proprietary"), ("public-domain", "public domain"))],
    _first_words(PUBLIC_LICENSES): _named(PUBLIC_LICENSES),
    _first_words(OTHER_LICENSES): _named(OTHER_LICENSES),
    "mit licen|mit/x11|under mit|under the mit": [Signature("mit", r"mit(?:/x11)? licen[sc]e|licen[sc]ed under (?:the )?mit", 0.95)],
    "permission is hereby granted": [
        Signature("mit", r"permission is hereby granted, free of charge, to any person obtaining a copy", 1.0)],
    "permission to use, copy": [
        Signature("isc", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose", 1.0)],
    "bsd": [Signature("0bsd", r"0bsd|zero-clause bsd", 0.95),
            Signature("bsd-4-clause", r"(?:4|four)-clause bsd|bsd[\s-]++4-clause|original bsd licen[sc]e", 0.95),
            Signature("bsd-3-clause", r"(?:3|three)-clause bsd|bsd[\s-]++3-clause|(?:new|revised|modified) bsd licen[sc]e", 0.95),
            Signature("bsd-2-clause", r"(?:2|two)-clause bsd|bsd[\s-]++2-clause|simplified bsd licen[sc]e", 0.95),
            Signature("bsd", r"bsd(?:-style)? licen[sc]e", 0.75)],
    "redistribution and use": [
        Signature("bsd", r"redistribution and use in source and binary forms, with or without modification", 1.0)],
    "creative commons": _creative_commons(),
    "cc by|cc-by|cc0": _creative_commons(),
    "mozilla": _versions(r"mozilla public licen[sc]e", "mpl", ("1.0", "1.1", "2.0")),
    "eclipse": [*_versions(r"eclipse public licen[sc]e", "epl", ("1.0", "2.0")),
                *_versions(r"eclipse distribution licen[sc]e", "edl", ("1.0",))],
    "european union": _versions(r"european union public licen[sc]e", "eupl", ("1.0", "1.1", "1.2")),
    "common development": _versions(r"common development and distribution licen[sc]e", "cddl", ("1.0", "1.1")),
    "boost": _versions(r"boost software licen[sc]e", "bsl", ("1.0",)),
    "artistic": _versions(r"artistic licen[sc]e", "artistic", ("1.0", "2.0")),
    "academic free": _versions(r"academic free licen[sc]e", "afl", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    "open software": _versions(r"open software licen[sc]e", "osl", ("1.0", "2.0", "2.1", "3.0")),
    "open font": _versions(r"(?:sil )?open font licen[sc]e", "ofl", ("1.0", "1.1")),
    "open data": [Signature("odbl-1.0", r"open data(?:base| commons open database) licen[sc]e|odbl", 0.95),
                  Signature("odc-by-1.0", r"open data commons attribution licen[sc]e", 0.95)],
    "zlib": [Signature("zlib", r"zlib(?:/libpng)? licen[sc]e", 0.95)],
    "isc licen": [Signature("isc", r"isc licen[sc]e", 0.95)],
    "python": _versions(r"python software foundation licen[sc]e", "psf", ("2.0",)),
    "php licen": _versions(r"php licen[sc]e", "php", ("3.0", "3.01")),
    "postgresql": [Signature("postgresql", r"postgresql licen[sc]e", 0.95)],
    "unlicense": [Signature("unlicense", r"the unlicen[sc]e|released under (?:the )?unlicen[sc]e", 0.95)],
    "wtfpl": [Signature("wtfpl", r"wtfpl", 0.95)],
    "public domain": [Signature("public-domain", r"(?:in|into|to|under) the public domain", 0.7)],
    "spdx": [Signature("", r"spdx-license-identifier:\s*+[a-z0-9.+-]{2,64}", 1.0)],
    "reserved": [Signature("reserved", r"all rights reserved", 0.6)],
    "copyright": [Signature("copyright", r"copyright (?:\(c\)|©)?\s*+[12][0-9]{3}", 0.5)],
    "proprietary": [Signature("proprietary", r"proprietary and confidential|confidential and proprietary", 0.8)],
}
RUN = "struct<end:bigint,found:array<struct<label:string,score:double,start:bigint,end:bigint>>>"


def _word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, f"{GAP}+"), "")).cast("bigint")


def _detections(rules: list[Signature], column: str) -> Column:
    """Matches of one group, each named by the first rule that fits all of it."""
    # As one SQL expression: hundreds of rules built call by call take seconds to plan.
    named = " ".join(
        f"WHEN m RLIKE r'(?i)^(?:{r.pattern})$' THEN named_struct('label', "
        + (f"'{r.label}'" if r.label else r"lower(regexp_extract(m, r':\s*(.*)', 1))") + f", 'score', {r.score}D)" for r in rules)
    names = F.expr(f"transform({column}, (m, i) -> CASE WHEN i % 2 = 0 THEN NULL {named} END)")

    def span(name: Column, start: Column, length: Column) -> Column:
        return F.struct(start.alias("start"), (-start - length).alias("before_end"), (-name["score"]).alias("rank"),
                        name["label"].alias("label"))

    parts = F.arrays_zip(names.alias("name"), starts(F.col(column)).alias("start"),
                         F.transform(column, F.length).alias("length"))
    return F.transform(F.filter(parts, lambda _, i: i % 2 == 1), lambda p: span(p["name"], p["start"], p["length"]))


def _without_contained(spans: Column) -> Column:
    """Spans that no earlier or better span covers; ``spans`` are sorted by start, longest and best first."""
    def step(acc: Column, s: Column) -> Column:
        end = -s["before_end"]
        one = F.struct(s["label"].alias("label"), (-s["rank"]).alias("score"), s["start"].alias("start"), end.alias("end"))
        return F.when(end <= acc["end"], acc).otherwise(
            F.struct(end.alias("end"), F.concat(acc["found"], F.array(one)).alias("found")).cast(RUN))

    zero = F.struct(F.lit(-1).alias("end"), F.array().alias("found")).cast(RUN)
    return F.aggregate(F.sort_array(spans), zero, step)["found"]


def scan_licenses(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """License phrases and detections of every text, one row per input row.

    Returns ``(id, n_words, phrases, detections)``. ``phrases``: for each phrase
    of ``PHRASES`` that occurs (label, places, first, last), places counted in
    words from 0. ``detections``: (label, score, start, end) in code points, by
    start. Null or empty texts have no words and empty arrays; repeated rows give
    repeated results; other columns are not read.
    """
    body = docs.select(F.col(id_column), whole_text(text).alias("body"))
    # Keywords hold single spaces, so other runs of white space become one.
    low = F.regexp_replace(F.lower("body"), r"[\t\n\x0B\f\r]\s*+|\x20\s++", " ")
    body = body.select("*", low.alias("low"), _word_count(F.col("body")).alias("n_words"))
    columns = {}
    for n, phrase in enumerate(PHRASES):
        parts = phrase.split(" ")
        pattern = f"(?<!{LETTER})" + f"{GAP}++".join(f"(?i:{p})" for p in parts) + f"(?!{LETTER})"
        present = F.col("low").rlike(f"{parts[0]}{GAP}+{parts[1]}")
        columns[f"p{n}"] = F.when(present, split_at_matches(F.col("body"), pattern)).otherwise(F.array(F.lit("")))
    for n, (keywords, rules) in enumerate(SIGNATURES.items()):
        held = any_of([F.col("low").contains(k.removesuffix(NAME_GATE)) for k in keywords.split("|")])
        if keywords.endswith(NAME_GATE):
            held = any_of([F.col("low").contains(k) for k in ("licen", "lizenz", "notice", "agreement", "copyleft")]) & held
        pattern = f"(?i)(?<![a-z0-9])(?:{'|'.join(f'(?:{r.pattern})' for r in rules)})(?![a-z0-9])"
        columns[f"s{n}"] = F.when(held, split_at_matches(F.col("body"), pattern)).otherwise(
            F.array(F.lit("")))
    cut = body.select(id_column, "n_words", *[c.alias(name) for name, c in columns.items()])

    phrases = [F.when(F.size(f"p{n}") > 1, F.struct(
        F.lit(label).alias("label"), F.floor(F.size(f"p{n}") / 2).alias("places"),
        _word_count(F.get(f"p{n}", F.lit(0))).alias("first"),
        (F.col("n_words") - _word_count(F.element_at(f"p{n}", -1)) - len(phrase.split(" "))).alias("last")))
        for n, (phrase, label) in enumerate(PHRASES.items())]
    span = "array<struct<start:bigint,before_end:bigint,rank:double,label:string>>"
    found = [F.when(F.size(f"s{n}") > 1, _detections(rules, f"s{n}"))
             .otherwise(F.array()).cast(span) for n, rules in enumerate(SIGNATURES.values())]
    spans = cut.select(id_column, "n_words", F.array_compact(F.array(*phrases)).alias("phrases"),
                       F.concat(*found).alias("spans"))
    return spans.select(id_column, "n_words", "phrases", _without_contained(F.col("spans")).alias("detections"))


def license_report(docs: DataFrame) -> DataFrame:
    """Word counts, phrase places, labels and best score of each document."""
    found = scan_licenses(docs)
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    base = F.col("phrases")["label"]
    scores = F.concat(F.col("detections")["score"], F.transform(base, lambda _: F.lit(PHRASE_SCORE)))
    return found.select(
        "doc_id", "n_words",
        F.aggregate("phrases", F.lit(0).cast("bigint"), lambda n, p: n + p["places"]).alias("n_base"),
        F.array_min(F.col("phrases")["first"]).alias("first_word"),
        F.array_max(F.col("phrases")["last"]).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.col("detections")["label"])).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"))
