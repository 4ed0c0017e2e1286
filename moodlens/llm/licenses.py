"""Recognising licences by their sentences.

Texts are cut into sentences, whose words are looked up among known licence
sentences.  The sequence of known sentences is then matched against an ordered
list of rules, each naming a licence by the sentences it is made of; a rule takes
the sentences it matches, so that a full licence is not also reported as the
shorter ones it contains.

Covered are the texts of MIT, ISC and BSD (2 and 3 clauses, whoever they name), the full
texts of Apache 2.0, GPL, LGPL, AGPL and MPL by their titles, the notices of Apache 2.0,
MPL 1.1 and 2.0, the Unlicense and of GPL, LGPL and AGPL in their versions, one-line notices
that name one of these or a Creative Commons licence (1.0 to 4.0, CC0), and any licence
in an ``SPDX-License-Identifier`` line.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known licence sentences.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software",
    "mit-warranty": "The software is provided \"as is\", without warranty of any kind, express or implied, including but "
    "not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement",
    "mit-name": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    "apache-name": "Licensed under the Apache License, Version 2.0",
    "apache-the": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "You may not use this file except in compliance with the License",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
    "any later version",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
    "option) any later version",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3",
    "mpl1-terms": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "reserved": "All rights reserved",
}

#: Licences (SPDX names) by the sentences that make them, in the order in which they are tried.
RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-the", "apache-comply")),
    ("Apache-2.0", ("apache-the",)),
    ("Apache-2.0", ("apache-name",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl2-free",)),
    ("GPL-3.0-only", ("gpl3-name",)),
    ("MPL-1.1", ("mpl1-terms",)),
    ("MPL-2.0", ("mpl-terms",)),
    ("Unlicense", ("unlicense",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-4.0", ("cc-by-work",)),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-licensed",)),
    ("all-rights-reserved", ("reserved",)),
]

#: Full licence texts by their title and the line below it.
TITLES = [
    ("Apache-2.0", "Apache License", "Version 2.0, January 2004"),
    ("GPL-2.0-only", "GNU General Public License", "Version 2, June 1991"),
    ("GPL-3.0-only", "GNU General Public License", "Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU Lesser General Public License", "Version 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU Lesser General Public License", "Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "GNU Affero General Public License", "Version 3, 19 November 2007"),
    ("MPL-1.1", "Mozilla Public License", "Version 1.1"),
    ("MPL-2.0", "Mozilla Public License", "Version 2.0"),
]

#: GNU licences by their names in notices, with their versions.
GNU = {
    "GPL": ("GNU General Public License", ("1", "2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
OPENINGS = ("Licensed under", "Released under", "Distributed under", *(f"This {x} is licensed under" for x in ("work", "project", "software", "program")))
CREATIVE = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivs",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivs",
}


def _names() -> dict[str, list[str]]:
    """Licences by what one-line notices call them."""
    names = {
        "MIT": ["the MIT License", "MIT License", "MIT"], "ISC": ["the ISC License"],
        "Apache-2.0": ["the Apache License 2.0", "the Apache License, Version 2.0", "Apache 2.0"],
        **{f"MPL-{v}": [f"the Mozilla Public License{x} {v}" for x in ("", ", v.", " Version", ", version")] + [f"MPL {v}"] for v in ("1.1", "2.0")},
        "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    }
    for n in "23":
        names[f"BSD-{n}-Clause"] = [f"the BSD {n}-Clause License", f"the {n}-Clause BSD License", f"BSD {n}-Clause"]
    for short, (full, versions) in GNU.items():
        for v in versions:
            forms = {v, v if "." in v else f"{v}.0"}
            names[f"{short}-{v if '.' in v else v + '.0'}-only"] = sorted(
                name for x in forms for name in (f"the {full}, version {x}", f"the {full} v{x}", f"the {full} {x}", f"{short} {x}", f"{short}v{x}", f"the {short}v{x}")
            )
    for short, full in CREATIVE.items():
        for v, area in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            work = full.replace("NoDerivs", "NoDerivatives") if v == "4.0" else full
            names[f"CC-{short}-{v}"] = [f"CC {short} {v}", f"a Creative Commons {work} {v} {area} License", f"the Creative Commons {work} {v} {area} License"]
    return names


WORD = re.compile("[a-z0-9]+")
#: A sentence ends at ``.``, ``:``, ``;``, ``!`` or ``?`` before a blank, but not after the ``v`` of a version, and at an empty line.
ENDS = re.compile(r"(?<!\bv)[.:;!?]+(?=\s|$)|\n\s*\n")
#: Whoever a BSD licence names stands for any holder.
HOLDER = re.compile(r"^((?:\d )?neither the name of) .+ (nor the names of) (?:its|their|the)? ?(contributors)")
#: Every known sentence has one of these in it, so texts without them need no sentence cut.
HINTS = ("licen", "permi", "redistribut", "warrant", "free software", "unencumbered", "rights reserved", "neither the name",
         "released under", "distributed under")


def normal(sentence: str) -> str:
    """A sentence as its lower-case words and numbers."""
    return HOLDER.sub(r"neither the name of the copyright holder \2 its \3", " ".join(WORD.findall(sentence.lower())))


#: Known sentences by their normal form; one with an inner sentence end is known by its longest part.
KNOWN = {normal(max(ENDS.split(text), key=len)): name for name, text in SENTENCES.items()}


def _extend() -> None:
    """Add one-line notices, and GNU notices in one sentence or with their version in a second one."""
    def add(license_name: str | None, name: str, text: str) -> str:
        known = KNOWN.setdefault(normal(text), name)
        if known == name:
            SENTENCES[name] = text
            if license_name:
                RULES.append((license_name, (name,)))
        return known

    for license_name, names in _names().items():
        for k, text in enumerate(f"{opening} {name}" for opening in OPENINGS for name in names):
            add(license_name, f"{license_name.lower()}-name-{k}", text)
    for license_name, title, version in TITLES:
        add(license_name, f"{license_name.lower()}-title", f"{title} {version}")
    add("MPL-1.1", "mpl-1.1-terms", SENTENCES["mpl-terms"].replace("2.0", "1.1"))
    add("BSD-3-Clause", "bsd-style", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file")
    for short, (full, versions) in GNU.items():
        terms = f"you can redistribute it and/or modify it under the terms of the {full} as published by the Free Software Foundation"
        grant = add(None, f"{short.lower()}-terms", terms)
        for v in versions:
            spdx = f"{short}-{v if '.' in v else v + '.0'}"
            for kind, text in (("or-later", f"either version {v} of the License, or (at your option) any later version"), ("only", f"version {v} of the License")):
                add(f"{spdx}-{kind}", f"{spdx.lower()}-{kind}", f"{terms}, {text}")
                RULES.insert(0, (f"{spdx}-{kind}", (grant, add(None, f"version-{v}-{kind}", text))))


_extend()

SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+[\w.+-]+)*)")


def identifiers_of(text: str) -> list[dict]:
    """Licences in SPDX lines; what follows WITH is an exception and no licence."""
    return [
        {"license": name.group(), "sentences": ["spdx"], "start": line.start(), "end": line.end()}
        for line in SPDX.finditer(text)
        for name in re.finditer(r"(?<![\w.+-])(?!(?:AND|OR|WITH)\b)(?<!WITH )[\w.+-]+", line.group(1))
    ]


def sentences_of(text: str) -> list[tuple[str, int, int]]:
    """Known sentences of a text in order: name, start and end position.

    A sentence may run over several lines, or be one line or two of a longer one.
    """
    found = []
    start = 0
    for end, after in [*((m.start(), m.end()) for m in ENDS.finditer(text)), (len(text), len(text))]:
        sentence = text[start:end]
        lower = sentence.lower()
        name = KNOWN.get(normal(sentence)) if any(h in lower for h in HINTS) else None
        if name:
            found.append((name, start + len(sentence) - len(sentence.lstrip()), end))
        elif "\n" in sentence and any(h in lower for h in HINTS):
            at, lines = start, sentence.split("\n")
            for line, below in zip(lines, [*lines[1:], ""]):
                for part in (line, f"{line}\n{below}"):
                    if name := KNOWN.get(normal(part)):
                        found.append((name, at + len(line) - len(line.lstrip()), at + len(part)))
                        break
                at += len(line) + 1
        start = after
    return found


def licenses_of(text: str | None) -> list[dict]:
    """Licences of a text: name, sentences it was known by, start and end position, in text order."""
    if not text or not any(h in text.lower() for h in HINTS):
        return []
    left, found = sentences_of(text), identifiers_of(text)
    for license_name, rule in RULES if left else ():
        k = 0
        while k + len(rule) <= len(left):
            part = left[k : k + len(rule)]
            if tuple(name for name, _, _ in part) == rule:
                found.append({"license": license_name, "sentences": list(rule), "start": part[0][1], "end": part[-1][2]})
                del left[k : k + len(rule)]
            else:
                k += 1
    return sorted(found, key=lambda x: x["start"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``licenses`` of every document, an array of ``license, sentences, start, end``.

    Positions count characters, ``end`` excluded.  Other sentences may stand
    between those of a licence.  NULL, empty and unlicensed texts have an empty
    array; repeated rows are scanned alike; an empty table gives no rows.
    """

    @F.pandas_udf("array<struct<license: string, sentences: array<string>, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(licenses_of, na_action=None)

    return docs.select("doc_id", scan("text").alias("licenses"))
