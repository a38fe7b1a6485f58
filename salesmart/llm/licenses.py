"""Licence notices in texts, found by ordered signature rules.

Rules are patterns over a text's lower-cased words, one space between them. Each has a
keyword, and is tried only on texts that hold it. A detection that lies within another of
the same or a higher priority is dropped, so `licensed under the apache license version 2 0`
does not also count as a bare licence name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rows import in_slices, texts_of

# What may stand between a licence's name and its version.
_V = r"(?: ?version| ?v)? ?"

# Label, keyword, and the names under which a licence is cited.
NAMES = (
    ("apache-2.0", "apache", rf"apache (?:software )?licen[sc]e{_V}2(?: 0)?|apache{_V}2(?: 0)?|asl{_V}2 0"),
    ("apache-1.1", "apache", rf"apache (?:software )?licen[sc]e{_V}1 1"),
    ("mit", "mit", r"mit(?: x11| expat)? licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|freebsd|(?:bsd )?2 clause(?: bsd)?)(?: licen[sc]e)"),
    ("bsd-3-clause", "bsd", r"(?:(?:new|modified|revised) bsd|(?:bsd )?3 clause(?: bsd)?)(?: licen[sc]e)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|(?:bsd )?4 clause(?: bsd)?)(?: licen[sc]e)"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause|2 clause bsd"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause|3 clause bsd"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("gpl-2.0", "general", rf"(?:gnu )?general public licen[sc]e{_V}2(?: 0)?"),
    ("gpl-3.0", "general", rf"(?:gnu )?general public licen[sc]e{_V}3(?: 0)?"),
    ("gpl", "general", r"(?:gnu )?general public licen[sc]e"),
    ("gpl-2.0", "gpl", rf"(?:gnu )?gpl{_V}2(?: 0)?"),
    ("gpl-3.0", "gpl", rf"(?:gnu )?gpl{_V}3(?: 0)?"),
    ("gpl", "gpl", r"gnu gpl|gpl licen[sc]e"),
    ("lgpl-2.1", "general", rf"(?:gnu )?lesser general public licen[sc]e{_V}2 1"),
    ("lgpl-3.0", "general", rf"(?:gnu )?lesser general public licen[sc]e{_V}3(?: 0)?"),
    ("lgpl-2.0", "general", rf"(?:gnu )?library general public licen[sc]e(?:{_V}2(?: 0)?)?"),
    ("lgpl", "general", r"(?:gnu )?lesser general public licen[sc]e"),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl{_V}2 1"),
    ("lgpl-3.0", "lgpl", rf"(?:gnu )?lgpl{_V}3(?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public licen[sc]e(?:{_V}3(?: 0)?)?"),
    ("agpl-3.0", "agpl", rf"(?:gnu )?agpl(?:{_V}3(?: 0)?)?"),
    ("gfdl", "documentation", rf"(?:gnu )?free documentation licen[sc]e(?:{_V}1 [123])?"),
    ("mpl-1.1", "mozilla", rf"mozilla public licen[sc]e{_V}1 1"),
    ("mpl-2.0", "mozilla", rf"mozilla public licen[sc]e(?:{_V}2(?: 0)?)?"),
    ("mpl-1.1", "mpl", rf"mpl{_V}1 1"),
    ("mpl-2.0", "mpl", rf"mpl{_V}2(?: 0)?"),
    ("epl-1.0", "eclipse", rf"eclipse public licen[sc]e{_V}1(?: 0)?"),
    ("epl-2.0", "eclipse", rf"eclipse public licen[sc]e(?:{_V}2(?: 0)?)?"),
    ("epl-1.0", "epl", rf"epl{_V}1 0"),
    ("epl-2.0", "epl", rf"epl{_V}2(?: 0)?"),
    ("cddl-1.0", "distribution", rf"common development and distribution licen[sc]e(?:{_V}1 [01])?"),
    ("cddl-1.0", "cddl", rf"cddl(?:{_V}1 [01])?"),
    ("cpl-1.0", "common", rf"common public licen[sc]e(?:{_V}1 0)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-4.0", "cc", r"cc by 4 0"),
    ("cc-by-3.0", "cc", r"cc by 3 0"),
    ("cc-by-sa", "cc", r"cc by sa(?: [234] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [234] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [234] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [234] [05])?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [234] [05])?"),
    ("cc-by", "commons", r"creative commons attribution(?: [234] [05])?(?: international| unported)?(?: licen[sc]e)?"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike(?: [234] [05])?(?: international| unported)?(?: licen[sc]e)?"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial(?: [234] [05])?(?: international| unported)?(?: licen[sc]e)?"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s(?: [234] [05])?(?: international| unported)?(?: licen[sc]e)?"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike(?: [234] [05])?(?: international| unported)?(?: licen[sc]e)?"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [234] [05])?(?: international| unported)?(?: licen[sc]e)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("artistic-1.0", "artistic", rf"artistic licen[sc]e{_V}1(?: 0)?"),
    ("artistic-2.0", "artistic", rf"artistic licen[sc]e(?:{_V}2(?: 0)?)?"),
    ("bsl-1.0", "boost", rf"boost software licen[sc]e(?:{_V}1 0)?"),
    ("ofl-1.1", "font", rf"(?:sil )?open font licen[sc]e(?:{_V}1 1)?"),
    ("psf-2.0", "python", r"python software foundation licen[sc]e|python licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("php-3.01", "php", rf"php licen[sc]e(?:{_V}3 01)?"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("eupl-1.2", "union", rf"european union public licen[sc]e(?:{_V}1 2)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "reciprocal", r"microsoft reciprocal licen[sc]e"),
    ("ncsa", "illinois", r"university of illinois (?:ncsa )?open source licen[sc]e"),
    ("afl-3.0", "academic", rf"academic free licen[sc]e(?:{_V}3 0)?"),
    ("osl-3.0", "open", rf"open software licen[sc]e(?:{_V}3 0)?"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database licen[sc]e"),
    ("sspl-1.0", "server", r"server side public licen[sc]e"),
    ("busl-1.1", "business", rf"business source licen[sc]e(?:{_V}1 1)?"),
    ("elastic-2.0", "elastic", rf"elastic licen[sc]e(?:{_V}2(?: 0)?)?"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("beerware", "beer", r"beer ?ware licen[sc]e"),
    ("public-domain", "public", r"public domain"),
)

# Names that are common words or mean other things too, so they count only with what is said around them.
SHORT_NAMES = (
    ("mit", "mit", r"mit(?: x11| expat)?"),
    ("bsd", "bsd", r"bsd"),
    ("isc", "isc", r"isc"),
    ("gpl", "gpl", r"gpl"),
    ("mpl-2.0", "mpl", r"mpl"),
    ("epl-2.0", "epl", r"epl"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("odbl-1.0", "odbl", r"odbl"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl(?: 1 1)?"),
)

# What is said around a name, its priority and how sure it makes a detection; {} is the name.
FORMS = (
    (r"(?:licen[sc]ed|released|distributed|published|available|provided|shared|made available) under (?:the |an? )?(?:terms of )?(?:the |an? )?(?:{})", 2, 0.95),
    (r"(?:subject to|governed by|covered by|in accordance with|terms of|dedicated to|placed in) (?:the )?(?:{})", 2, 0.9),
    (r"licen[sc]e (?:{})|(?:{}) licen[sc]ed", 2, 0.9),
)
# The priority and score of a name with nothing around it.
ALONE = (1, 0.6)

# Identifiers of the SPDX licence list, as they stand after `SPDX-License-Identifier:`.
SPDX_IDS = """
    0BSD AAL AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0
    Beerware BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1
    bzip2-1.0.6 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0
    CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CDLA-Permissive-2.0 CECILL-2.1 CECILL-B CECILL-C CPL-1.0 curl ECL-2.0 EFL-2.0
    Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 FTL GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND ICU IJG Intel IPL-1.0
    ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 Libpng libtiff LPL-1.02 LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL
    MulanPSL-2.0 NCSA NPL-1.1 ODbL-1.0 OFL-1.1 OLDAP-2.8 OpenSSL OSL-3.0 PDDL-1.0 PHP-3.01 PostgreSQL PSF-2.0
    Python-2.0 QPL-1.0 Ruby SGI-B-2.0 Sleepycat SSPL-1.0 TCL Unicode-DFS-2016 Unlicense UPL-1.0 Vim W3C WTFPL X11 Xnet
    Zend-2.0 Zlib ZPL-2.1
""".split()

_FREE = r"(?:this|the) (?:program|library|software|file|package) is free software you can redistribute it and or modify it"
_FSF = r"as published by the free software foundation (?:either )?version"

# Sentences of the licences themselves and of their usual notices: label, keyword, pattern.
CLAUSES = (
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "substantial", r"(?:this|the above) (?:copyright|permission) notice (?:and this permission notice )?shall be included in all copies or substantial portions"),
    ("bsl-1.0", "hereby", r"permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions", r"redistributions (?:of source code must retain|in binary form must reproduce) the above copyright notice"),
    ("bsd-3-clause", "endorse", r"neither the names? of [^ ]+(?: [^ ]+){0,12} may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("isc", "permission", r"permission to use copy modify and(?: or)? distribute this software for any purpose"),
    ("hpnd", "permission", r"permission to use copy modify and distribute this software and its documentation for any purpose and without fee"),
    ("postgresql", "permission", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("gpl-2.0", "foundation", rf"(?:{_FREE} under the terms of the )?gnu general public licen[sc]e {_FSF} 2"),
    ("gpl-3.0", "foundation", rf"(?:{_FREE} under the terms of the )?gnu general public licen[sc]e {_FSF} 3"),
    ("lgpl-2.1", "foundation", rf"(?:{_FREE} under the terms of the )?gnu lesser general public licen[sc]e {_FSF} 2 1"),
    ("lgpl-3.0", "foundation", rf"(?:{_FREE} under the terms of the )?gnu lesser general public licen[sc]e {_FSF} 3"),
    ("agpl-3.0", "foundation", rf"(?:{_FREE} under the terms of the )?gnu affero general public licen[sc]e {_FSF} 3"),
    ("gpl", "redistribute", rf"{_FREE}|it is free software you can redistribute it and or modify it"),
    ("gfdl", "documentation", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[sc]e"),
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the licen[sc]e"),
    ("apache-2.0", "contributor", r"licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("apache-2.0", "apache", r"apache org licenses license 2 0"),
    ("mpl-2.0", "source", r"this source code form is subject to the terms of the mozilla public licen[sc]e(?: v 2 0)?"),
    ("mpl-2.0", "mpl", r"if a copy of the mpl was not distributed with this file"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public licen[sc]e version 1 1"),
    ("cddl-1.0", "development", r"the contents of this file are subject to the terms of the common development and distribution licen[sc]e"),
    ("epl-1.0", "eclipse", r"the accompanying materials are made available under the terms of the eclipse public licen[sc]e v(?:ersion)? ?1 0"),
    ("epl-2.0", "eclipse", r"the accompanying materials are made available under the terms of the eclipse public licen[sc]e(?: v(?:ersion)?)? ?2 0"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "fuck", r"do what the fuck you want to(?: public license)?"),
    ("beerware", "beer", r"if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("ofl-1.1", "font", r"this font software is licensed under the sil open font licen[sc]e version 1 1"),
    ("artistic-1.0", "package", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("cc0-1.0", "waived", r"has waived all copyright and related or neighbou?ring rights"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("cc-by-3.0", "creativecommons", r"creativecommons org licenses by 3 0"),
    ("cc-by-4.0", "creativecommons", r"creativecommons org licenses by 4 0"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa [234] [05]"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc [234] [05]"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd [234] [05]"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa [234] [05]"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd [234] [05]"),
    ("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "unauthorized", r"unauthorized (?:copying|reproduction|use|distribution)[a-z ]{0,80} is (?:strictly )?prohibited"),
    ("reserved", "reserved", r"all rights(?: are)? reserved"),
    ("reserved", "reservados", r"todos los derechos reservados"),
    ("reserved", "vorbehalten", r"alle rechte vorbehalten"),
    ("reserved", "droits", r"tous droits réservés"),
    ("reserved", "reproduced", r"no part of this (?:publication|book|work|document) may be reproduced"),
)

# Plain phrases that are counted wherever they stand, whatever rules find around them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_WORDS = bytes(32 if b in _SEPARATORS else ord(chr(b).lower()) if b < 128 else b for b in range(256))


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    score: float


def _rules() -> list[Rule]:
    def rule(label: str, keyword: str, pattern: str, priority: int, score: float) -> Rule:
        return Rule(label, keyword.encode(), re.compile(rf"(?<= )(?:{pattern})(?= )".encode()), priority, score)

    spdx = [
        rule(name.lower(), "spdx", f"spdx license identifier {re.sub('[-.]', ' ', name.lower())}(?: only| or later)?", 3, 1.0)
        for name in SPDX_IDS
    ]
    clauses = [rule(*clause, 3, 1.0) for clause in CLAUSES]
    said = [rule(label, keyword, form.replace("{}", name), *rest) for form, *rest in FORMS for label, keyword, name in NAMES + SHORT_NAMES]
    alone = [rule(label, keyword, name, *ALONE) for label, keyword, name in NAMES]
    return [*spdx, *clauses, *said, *alone]


RULES = _rules()
KEYWORDS = frozenset(rule.keyword for rule in RULES)


class Detection(NamedTuple):
    label: str
    first_word: int
    end_word: int
    priority: int
    score: float


def normalized(text: bytes) -> tuple[bytes, int]:
    """The words of a UTF-8 text with a space around each, A-Z lower-cased, and their number."""
    words = text.translate(_TO_WORDS).split(b" ")
    words = [w for w in words if w]
    return b" " + b" ".join(words) + b" ", len(words)


def outermost(found: Sequence[Detection]) -> list[Detection]:
    """The detections that lie in no other of the same or a higher priority; of equal ones, the first."""
    reach: dict[int, int] = {}
    kept = []
    for d in sorted(found, key=lambda d: (d.first_word, -d.end_word, -d.priority)):
        if all(end < d.end_word for priority, end in reach.items() if priority >= d.priority):
            kept.append(d)
        reach[d.priority] = max(reach.get(d.priority, 0), d.end_word)
    return kept


def detect(words: bytes) -> list[Detection]:
    """The licences found in normalized words."""
    held = {keyword for keyword in KEYWORDS if keyword in words}
    found = []
    for rule in RULES if held else ():
        if rule.keyword in held:
            at = n = 0
            for m in rule.pattern.finditer(words):
                n, at = n + words.count(b" ", at, m.start()), m.start()
                found.append(Detection(rule.label, n - 1, n + m[0].count(b" "), rule.priority, rule.score))
    return outermost(found)


def phrase_places(words: bytes) -> Iterator[tuple[int, str]]:
    """The first word's number and the label of every place where a phrase stands."""
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        n, last, at = 0, 0, words.find(wanted)
        while at >= 0:
            n, last = n + words.count(b" ", last, at), at
            yield n, label
            at = words.find(wanted, at + 1)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """For each row of `docs`: its id, n_words, phrases, licenses.

    Words are runs of digits, letters and characters beyond ASCII. `phrases` has the place and
    label of each plain phrase, `licenses` what the rules find; both count words from 0. A
    null text is empty and has neither.
    """
    texts = docs.select(F.col(f"`{id_column}`"), F.col(f"`{column}`").cast("binary").alias("__text"))
    place = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    license = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("priority", pa.int32()), ("score", pa.float64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            n_words, phrases, found = [], [], []
            for words, n in map(normalized, texts_of(batch, "__text")):
                n_words.append(n)
                phrases.append([{"word": word, "label": label} for word, label in phrase_places(words)])
                found.append([d._asdict() for d in detect(words)])
            columns = [batch.column(0), pa.array(n_words, type=pa.int64()), pa.array(phrases, type=place), pa.array(found, type=license)]
            yield pa.RecordBatch.from_arrays(columns, names=[id_column, "n_words", "phrases", "licenses"])

    return texts.mapInArrow(
        rows,
        f"`{id_column}` {texts.schema.fields[0].dataType.simpleString()}, n_words long, phrases array<struct<word:long,label:string>>, "
        "licenses array<struct<label:string,first_word:long,end_word:long,priority:int,score:double>>",
    )
