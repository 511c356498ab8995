"""Licence scans with ordered signature rules.

Each licence family has a name pattern and a few web addresses. The rules are
those patterns set into the phrasings in which licences are declared: machine
tags, links, grants ("licensed under ...") and bare names. A keyword that every
match holds gates each family. One linear search for all keywords picks the few
texts that rules can match; the others meet no rule at all.
Where detections overlap, one inside a detection of higher or equal rank is
dropped: "apache license, version 2.0" inside a grant counts once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlefunds.llm.texts import ALPHANUMERIC, block_by_block, find_words, lists, read_table, text_bytes


class Family(NamedTuple):
    label: str
    keyword: str  # stands in every match of the name, and seldom elsewhere
    name: str
    tag: str  # machine-readable identifier
    link: str = ""
    bare_name: str = ""  # of a version: the name without it


def _versions(label: str, keyword: str, name: str, tag: str, link: str, versions: tuple[str, ...]) -> list[Family]:
    """One family per version, then one for the name without a version."""
    escaped = [(v, v.removesuffix(".0") if v.endswith(".0") else v) for v in versions]
    numbered = [
        Family(
            f"{label}-{v}",
            keyword,
            rf"{name},?(?: |-)?(?:version |v\.? ?)?{re.escape(short)}(?:\.0)?(?![.\d]*\d)",
            rf"{tag}-{re.escape(v)}",
            link and rf"{link}{re.escape(v)}",
            name,
        )
        for v, short in escaped
    ]
    return [*numbered, Family(label, keyword, name, tag, link)]


#: Terms of Creative Commons licences, short and written out.
CC_TERMS = {"by": "by|attribution", "nc": "nc|non[ -]?commercial", "nd": "nd|no[ -]?deriv(?:ative)?s?(?: works)?", "sa": "sa|share[ -]?alike"}


def _creative_commons(part: str) -> str:
    """Name pattern of the licence with exactly the terms of ``part``."""
    between = "(?: - |[ \u2013-])"
    terms = between.join(f"(?:{CC_TERMS[term]})" for term in part.split("-"))
    further = "|".join(CC_TERMS[term] for term in ("nc", "nd", "sa"))
    return rf"(?:cc|creative commons)[ -]{terms}(?!{between}(?:{further})\b)(?: licen[sc]e)?"


#: Licence families, most specific first.
FAMILIES = [
    *_versions("apache", "apache", r"apache(?: software)?(?: licen[sc]e)?", "apache", r"apache\.org/licenses/license-", ("2.0", "1.1", "1.0")),
    *_versions("agpl", "affero general public", r"(?:gnu )?affero general public licen[sc]e", "agpl", r"gnu\.org/licenses/agpl-", ("3.0", "1.0")),
    *_versions("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[sc]e", "lgpl", r"gnu\.org/licenses/lgpl-", ("3.0", "2.1", "2.0")),
    *_versions("gpl", "general public", r"(?:gnu )?general public licen[sc]e", "gpl", r"gnu\.org/licenses/gpl-", ("3.0", "2.0", "1.0")),
    *_versions("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e", "gfdl", r"gnu\.org/licenses/fdl-", ("1.3", "1.2", "1.1")),
    *(
        family
        for part in ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")
        for family in _versions(
            f"cc-{part}",
            "cc by",
            _creative_commons(part),
            f"cc-{part}",
            rf"creativecommons\.org/licenses/{part}/",
            ("4.0", "3.0", "2.5", "2.0", "1.0"),
        )
    ),
    *_versions("mpl", "mozilla public", r"mozilla public licen[sc]e", "mpl", r"mozilla\.org/(?:en-us/)?mpl/", ("2.0", "1.1")),
    *_versions("epl", "eclipse public", r"eclipse public licen[sc]e", "epl", r"eclipse\.org/legal/epl-v?", ("2.0", "1.0")),
    *_versions("eupl", "european union public", r"european union public licen[sc]e", "eupl", "", ("1.2", "1.1")),
    *_versions("cddl", "common development", r"common development and distribution licen[sc]e", "cddl", "", ("1.1", "1.0")),
    *_versions("artistic", "artistic licen", r"artistic licen[sc]e", "artistic", r"opensource\.org/licenses/artistic-", ("2.0", "1.0")),
    *_versions("ofl", "open font", r"(?:sil )?open font licen[sc]e", "ofl", r"scripts\.sil\.org/ofl", ("1.1", "1.0")),
    Family("cc0-1.0", "cc0", r"(?:cc0|creative commons zero)(?:[ -]v?1\.0)?", r"cc0-1\.0", r"creativecommons\.org/publicdomain/zero/"),
    Family("mit", "mit licen", r"mit licen[sc]e", "mit", r"opensource\.org/licenses?/mit"),
    Family("bsd-3-clause", "bsd", r"(?:new |modified |3[ -]clause |three[ -]clause )bsd(?: licen[sc]e)?|bsd[ -]3[ -]clause", r"bsd-3-clause"),
    Family("bsd-2-clause", "bsd", r"(?:simplified |2[ -]clause |two[ -]clause )bsd(?: licen[sc]e)?|bsd[ -]2[ -]clause", r"bsd-2-clause"),
    Family("bsd", "bsd", r"bsd(?:-style)? licen[sc]e", r"bsd"),
    Family("isc", "isc licen", r"isc licen[sc]e", "isc", r"opensource\.org/licenses?/isc"),
    Family("boost-1.0", "boost software", r"boost software licen[sc]e", r"bsl-1\.0", r"boost\.org/license_1_0"),
    Family("zlib", "zlib", r"zlib(?:/libpng)? licen[sc]e", "zlib"),
    Family("unlicense", "unlicense", r"the unlicense", "unlicense", r"unlicense\.org"),
    Family("wtfpl", "wtfpl", r"wtfpl", "wtfpl", r"wtfpl\.net"),
    Family("public-domain", "public domain", r"(?:dedicated to|released into|placed in|in) the public domain", "public-domain"),
]

#: Phrasings by rank: what stands around a family's name, and how sure a detection is.
PHRASINGS = (
    ("tag", r"spdx-license-identifier:\s*{tag}(?:-only|-or-later)?(?![\w.-])", 1.0),
    ("link", r"(?:https?://)?(?:www\.)?{link}", 0.95),
    ("grant", r"(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?(?:{name})", 0.9),
    ("name", r"(?<!\w)(?:{name})(?!\w)", 0.6),
)
#: How sure a text is licensed in which only one of the plain phrases stands.
PHRASE_SCORE = 0.5

#: Whatever separates words: ASCII but for digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
#: Plain phrases: words that stand one after another.
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


class Rule(NamedTuple):
    label: str
    rank: int
    score: float
    pattern: re.Pattern
    core: re.Pattern  # matches wherever the pattern does; the same for all versions of a name


@lru_cache(maxsize=1)
def signature_rules() -> dict[str, list[Rule]]:
    """All rules by keyword: every family in every phrasing that it has, most specific first."""
    rules: dict[str, list[Rule]] = {}
    for rank, (kind, phrasing, score) in enumerate(PHRASINGS):
        for family in FAMILIES:
            if getattr(family, kind, family.name):
                host = family.link.split("/")[0].replace("\\", "")
                keyword = {"tag": "spdx-license-identifier", "link": host}.get(kind, family.keyword)
                pattern = phrasing.format(name=family.name, tag=family.tag, link=family.link)
                core = re.escape(keyword) if kind in ("tag", "link") else family.bare_name or family.name
                rules.setdefault(keyword, []).append(Rule(family.label, rank, score, re.compile(pattern), re.compile(core)))
    # Creative Commons names are also hyphenated and written out.
    rules |= dict.fromkeys(("cc-by", "cc attribution", "cc-attribution"), rules["cc by"])
    rules["creative commons"] = rules["cc by"] + rules["cc0"]
    return rules


@lru_cache(maxsize=1)
def phrase_patterns() -> list[tuple[str, bytes, re.Pattern]]:
    outside = rb"[0-9a-z\x80-\xff]"
    return [
        (label, words[-1].encode(), re.compile(rb"(?<!" + outside + rb")" + BETWEEN_WORDS.join(words).encode() + rb"(?!" + outside + rb")"))
        for words, label in PHRASES.items()
    ]


def rows_with(texts: pa.Array, patterns: Iterable[str]) -> np.ndarray:
    """Numbers of the texts in which any of ``patterns`` (without lookarounds) matches, found in one pass in linear time."""
    found = pc.match_substring_regex(texts, "|".join(patterns))
    return np.flatnonzero(pc.fill_null(found, False).to_numpy(zero_copy_only=False))


def detect(text: str) -> list[tuple[int, int, Rule]]:
    """Licence declarations (start, end, rule) in a lower-case text, without those that another one holds."""
    rules = {rule for keyword, gated in signature_rules().items() if keyword in text for rule in gated}
    cores = {core for core in {rule.core for rule in rules} if core.search(text)}
    found = [(m.start(), m.end(), rule) for rule in rules if rule.core in cores for m in rule.pattern.finditer(text)]
    kept: list[tuple[int, int, Rule]] = []
    # Best rank first, then the longest; of equal ones the more specific label.
    for start, end, rule in sorted(found, key=lambda x: (x[2].rank, x[0] - x[1], -len(x[2].label), x[0], x[2].label)):
        if not any(s <= start and end <= e for s, e, _ in kept):
            kept.append((start, end, rule))
    return sorted(kept, key=lambda x: x[:2])


SCAN = "struct<n_words:bigint,phrases:array<struct<label:string,word:bigint>>,labels:array<string>,score:double>"


def scan(texts: pa.Array) -> pa.Array:
    """For each text its words, the places of plain phrases, the labels of declared licences and a score."""
    texts = pc.ascii_lower(texts)
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, ALPHANUMERIC)
    phrases, owners, labels, label_owners, scores = [], [], [], [], np.zeros(len(texts))
    for i in rows_with(texts, map(BETWEEN_WORDS.join, PHRASES)):
        text = data[offsets[i] : offsets[i + 1]].tobytes()
        for label, gate, pattern in phrase_patterns():
            if gate in text:
                for match in pattern.finditer(text):
                    word = np.searchsorted(words.start, offsets[i] + match.start()) - words.first[i]
                    phrases.append({"label": label, "word": int(word)})
                    owners.append(i)
                    scores[i] = PHRASE_SCORE
    for i in rows_with(texts, map(re.escape, signature_rules())):
        text = data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")
        for _, _, rule in detect(text):
            labels.append(rule.label)
            label_owners.append(i)
            scores[i] = max(scores[i], rule.score)
    places = pa.array(phrases, pa.struct([("label", pa.string()), ("word", pa.int64())]))
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(words.first)),
            lists(places, np.array(owners, np.int64), len(texts)),
            lists(pa.array(labels, pa.string()), np.array(label_owners, np.int64), len(texts)),
            pa.array(scores),
        ],
        ["n_words", "phrases", "labels", "score"],
    )


def scan_licences(docs: DataFrame, text_column: str = "text", into: str = "licence") -> DataFrame:
    """``docs`` with a struct column ``into`` (replacing one of that name) about the licences each text declares.

    It holds ``n_words``, ``phrases`` (places of the plain phrases of
    :data:`PHRASES`: label and number of the first word), ``labels`` (licences
    found by the signature rules) and ``score``, from 0 (none) to 1 (a machine
    tag). Rows stay one to one; a NULL or empty text has no words and score 0.
    """
    return docs.withColumn(into, F.arrow_udf(lambda texts: block_by_block(scan)(texts), SCAN)(F.col(text_column)))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: places of licence phrases, the licences that they and the signature rules name, and a score."""
    docs = scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
    phrases = F.col("licence.phrases")
    base = F.array_distinct(phrases["label"])
    return docs.select(
        "doc_id",
        "licence.n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["word"]).alias("first_word"),
        F.array_max(phrases["word"]).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("licence.labels"))), ",").alias("labels"),
        "licence.score",
    )
