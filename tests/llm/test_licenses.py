"""Licence rules on sentences, and plain phrases against a scan word by word."""

import random
import re

from salesmart.llm.licenses import PHRASES, SPDX_IDS, detect, normalized, outermost, phrase_places, scan_licenses, Detection
from tests.llm.conftest import documents


def _labels(text):
    return {d.label for d in detect(normalized(text.encode())[0])}


def test_rules_name_the_license():
    assert _labels("Licensed under the Apache License, Version 2.0 (the License)") == {"apache-2.0"}
    assert _labels("SPDX-License-Identifier: MIT") == {"mit"}
    assert _labels("Released under the terms of the GNU General Public License version 3") == {"gpl-3.0"}
    assert _labels("Permission is hereby granted, free of charge, to any person obtaining a copy of it") == {"mit"}
    assert _labels("She studied at MIT and holds a public office") == set()


def test_every_identifier_names_its_license():
    for name in SPDX_IDS:
        for written in (name, f"{name}-or-later"):
            assert name.lower() in _labels(f"// SPDX-License-Identifier: {written}\n")


# Sentences made up after the usual notices.
NOTICES = {
    "The MIT License": "mit",
    "License: ISC": "isc",
    "a BSD-licensed tool": "bsd",
    "3-clause BSD license": "bsd-3-clause",
    "GPL version 3": "gpl-3.0",
    "GPLv2 or later": "gpl-2.0",
    "released under the GPL": "gpl",
    "LGPL v2.1": "lgpl-2.1",
    "It is under the AGPLv3.": "agpl-3.0",
    "distributed under the terms of the MPL": "mpl-2.0",
    "Eclipse Public License - v 1.0": "epl-1.0",
    "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
    "Neither the name of the author nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
    "Altered source versions must be plainly marked as such": "zlib",
    "Tous droits réservés": "reserved",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License": "gpl-3.0",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation; either version 2.1": "lgpl-2.1",
}


def test_notices_give_one_license_each():
    for sentence, label in NOTICES.items():
        assert _labels(sentence) == {label}, sentence
    assert _labels("The ISC met, zlib was slow, and a general spoke in public on common development") == set()


def test_inner_detections_of_no_higher_priority_go():
    wide, inner, strong = Detection("a", 0, 9, 2, 0.9), Detection("b", 3, 5, 1, 0.6), Detection("c", 4, 6, 3, 1.0)
    assert outermost([inner, strong, wide]) == [wide, strong]
    assert outermost([wide, wide]) == [wide]


def test_phrases_against_a_plain_scan():
    rng = random.Random(1)
    pieces = ["cc", "by", "CC-BY", "general", "public", "license", "General Public License", "all rights reserved", "é", "x", "_", ". "]
    for _ in range(300):
        text = rng.choice([" ", "-", "\n"]).join(rng.choices(pieces, k=rng.randrange(30)))
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        wanted = [(i, label) for phrase, label in PHRASES.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        words, n = normalized(text.encode())
        assert n == len(found)
        assert sorted(phrase_places(words)) == sorted(wanted)


def test_rows(spark, odd_documents):
    docs = documents(spark, ["all rights reserved. cc-by", None, ""])
    rows = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert [(p["word"], p["label"]) for p in rows[0]["phrases"]] == [(3, "cc-by"), (0, "reserved")]
    assert all(rows[i]["n_words"] == 0 and not rows[i]["phrases"] and not rows[i]["licenses"] for i in (1, 2))
    assert scan_licenses(odd_documents).count() == 11
    assert scan_licenses(odd_documents.limit(0)).count() == 0
