import random
import re
from re import _parser

import pyarrow as pa
import pytest

from idlefunds.llm.licences import PHRASES, detect, licence_labels, scan, scan_licences, signature_rules

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def phrase_places(text):
    found = words(text)
    return sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(found)) if tuple(found[i : i + len(phrase)]) == phrase)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("SPDX-License-Identifier: Apache-2.0", ["apache-2.0"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("under the GNU Lesser General Public License 2.1", ["lgpl-2.1"]),
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        ("Creative Commons BY-SA", ["cc-by-sa"]),
        ("see https://creativecommons.org/licenses/by/4.0/", ["cc-by-4.0"]),
        ("MIT License or the Mozilla Public License 2.0", ["mit", "mpl-2.0"]),
        ("a permit licence for summits", []),
        ("GNU Library General Public License, version 2", ["lgpl-2.0"]),
        ("For more, see unlicense.org", ["unlicense"]),
        ("Creative Commons Attribution 4.0 International License", ["cc-by-4.0"]),
        ("under a Creative Commons Attribution-ShareAlike 4.0 licence", ["cc-by-sa-4.0"]),
        ("Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported", ["cc-by-nc-nd-3.0"]),
        ("Creative Commons Attribution - Non-Commercial - Share Alike", ["cc-by-nc-sa"]),
        ("Creative Commons Attribution License", ["cc-by"]),
        ("Creative Commons Zero", ["cc0-1.0"]),
    ],
)
def test_declared_licences(text, labels):
    assert sorted({rule.label for _, _, rule in detect(text.lower())}) == labels


def sample(parsed, chance):
    """A text that a parsed pattern matches, apart from what it demands of the surroundings."""
    out = ""
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            out += chr(value)
        elif kind == "IN":
            out += chr(value[0][1]) if str(value[0][0]) == "LITERAL" else " "
        elif kind == "BRANCH":
            out += sample(chance.choice(value[1]), chance)
        elif kind == "SUBPATTERN":
            out += sample(value[3], chance)
        elif kind == "MAX_REPEAT":
            out += sample(value[2], chance) * chance.randint(value[0], min(value[1], value[0] + 1))
    return out


def test_every_match_of_a_rule_passes_a_gate_of_it():
    chance, gates = random.Random(1), {}
    for gate, rules in signature_rules().items():
        for rule in rules:
            gates.setdefault(rule, []).append(gate)
    for rule, its_gates in gates.items():
        texts = [sample(_parser.parse(rule.pattern.pattern), chance) for _ in range(30)]
        texts = [text for text in texts if rule.pattern.search(text)]
        assert texts, rule
        assert all(any(gate in text for gate in its_gates) for text in texts), rule


def test_everyday_words_pass_no_gate():
    text = "the committee will discuss each account, permit and accident, admit success and boost artistic work in the european union before the eclipse"
    assert not [gate for gate in signature_rules() if gate in text]


def test_a_core_matches_wherever_its_rule_does():
    chance = random.Random(2)
    for rule in {rule for rules in signature_rules().values() for rule in rules}:
        texts = [sample(_parser.parse(rule.pattern.pattern), chance) for _ in range(30)]
        assert all(rule.core.search(text) for text in texts if rule.pattern.search(text)), rule


def test_a_scan_finds_what_stands_in_each_text():
    texts = ["Licensed under CC BY 4.0", None, "", "no terms", "THE MIT LICENSE, THE MIT LICENSE", "Licensed under CC BY 4.0", "all rights reserved", "\u00e9cc by, creative commons by-sa"]
    found = scan(pa.array(texts)).to_pylist()
    assert [row["labels"] for row in found] == [[rule.label for _, _, rule in detect((text or "").lower())] for text in texts]
    assert [[(p["word"], p["label"]) for p in row["phrases"]] for row in found] == [phrase_places(text) for text in texts]
    assert [row["score"] for row in found] == [0.9, 0, 0, 0, 0.6, 0.9, 0.5, 0.6]


def test_there_are_hundreds_of_rules():
    assert sum(map(len, signature_rules().values())) > 200


TEXTS = [None, "", "CC-BY", "cc by cc by", "accc by", "the GENERAL, public  license general public licenses", "All rights\nreserved", "all rights " * 5000 + "reserved"]


def test_phrase_places_agree_with_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, licence int")
    rows = scan_licences(docs).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.licence.n_words == len(words(TEXTS[row.doc_id]))
        assert sorted((p.word, p.label) for p in row.licence.phrases) == phrase_places(TEXTS[row.doc_id])
        assert 0 <= row.licence.score <= 1


def test_query_on_the_small_tables(spark, data_root):
    folder = str(data_root / "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = licence_labels(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        places = phrase_places(texts[row.doc_id])
        first_last = (places[0][0], places[-1][0]) if places else (None, None)
        assert (row.n_base, row.first_word, row.last_word) == (len(places), *first_last)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(","))
