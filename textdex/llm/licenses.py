"""Recognizing licences by their sentences.

Every sentence of a text is normalised and looked up among the known sentences
of licences and notices. What is left of a text is a short sequence of
sentence identifiers. A rule holds if its identifiers all occur, in the rule's
order. A text has every licence whose rule holds.

Short notices come in too many wordings for that. What follows "licensed under"
and the like, inside any sentence, is therefore read as a list of licence names,
and an SPDX line names its licences itself.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textdex.llm.tables import read_table


def _named(spdx: str, *names: str) -> list[str]:
    """Sentences that put a work under a licence by its identifier or name."""
    openings = ("Licensed under", "Released under", "Distributed under", "This work is licensed under", "This project is licensed under",
                "This software is licensed under")
    return [f"{o} {n}" for o in openings for n in (spdx, *names)]


def _gnu_terms(license: str, version: str = "") -> str:
    return (
        f"you can redistribute it and/or modify it under the terms of the GNU {license}{version} as published by the"
        " Free Software Foundation"
    )


_LATER = "either version {} of the License, or (at your option) any later version"

#: Known sentences by identifier.
SENTENCES = {
    "apache-2": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\")",
        "Released under the Apache License, Version 2.0",
        *_named("Apache-2.0", "the Apache License 2.0", "the Apache 2.0 License"),
    ],
    "apache-2-text": ["Apache License Version 2.0, January 2004", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "agpl-3": _named("AGPL-3.0-only", "the GNU Affero General Public License, version 3"),
    "agpl-3-later": [f"{_gnu_terms('Affero General Public License')}, {_LATER.format(3)}"],
    "agpl-3-or-later": _named("AGPL-3.0-or-later"),
    "agpl-3-text": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "agpl-terms": [_gnu_terms("Affero General Public License")],
    "bsd-use": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
        " following disclaimer in the documentation and/or other materials provided with the distribution",
    ],
    "bsd-names": [
        f"Neither the name of the {owner} nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission"
        for owner in ("copyright holder", "copyright holders", "University", "author", "project")
    ],
    "cc-by-4": [
        *_named("CC-BY-4.0"),
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc-4": [
        *_named("CC-BY-NC-4.0"),
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-sa-4": [
        *_named("CC-BY-SA-4.0"),
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc-nd-4": [
        *_named("CC-BY-NC-ND-4.0"),
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "cc-by-nc-sa-4": [
        *_named("CC-BY-NC-SA-4.0"),
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "cc-by-nd-4": [
        *_named("CC-BY-ND-4.0"),
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "cc0": [*_named("CC0-1.0", "CC0"), "CC0 1.0 Universal", "Creative Commons Legal Code CC0 1.0 Universal"],
    "gpl-2": [*_named("GPL-2.0-only", "the GNU General Public License, version 2"), _gnu_terms("General Public License", " version 2")],
    "gpl-2-or-later": _named("GPL-2.0-or-later"),
    "gpl-2-text": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "gpl-3": _named("GPL-3.0-only", "the GNU General Public License, version 3"),
    "gpl-3-or-later": _named("GPL-3.0-or-later"),
    "gpl-3-text": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "gpl-terms": [_gnu_terms("General Public License")],
    "gpl-free": ["This program is free software"],
    "gpl-3-later": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the"
        " Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "isc": _named("ISC", "the ISC License"),
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "later-2": [_LATER.format(2)],
    "later-2.1": [_LATER.format(2.1)],
    "later-3": [_LATER.format(3)],
    "lgpl-2.1": _named("LGPL-2.1-only", "the GNU Lesser General Public License, version 2.1"),
    "lgpl-2.1-or-later": _named("LGPL-2.1-or-later"),
    "lgpl-2.1-text": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "lgpl-3": _named("LGPL-3.0-only", "the GNU Lesser General Public License, version 3"),
    "lgpl-3-later": [f"{_gnu_terms('Lesser General Public License')}, {_LATER.format(3)}"],
    "lgpl-3-or-later": _named("LGPL-3.0-or-later"),
    "lgpl-3-text": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "lgpl-terms": [_gnu_terms("Lesser General Public License")],
    "mit": _named("MIT", "the MIT License"),
    "mpl-2": [
        *_named("MPL-2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "mpl-2-text": ["Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
    "unlicense": [*_named("Unlicense", "the Unlicense"), "This is free and unencumbered software released into the public domain"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ],
    "mit-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
}

#: Licence and the identifiers it needs; those joined by a comma follow each other directly. The full
#: texts of the GNU licences end with a model notice, which is no notice of its own.
RULES = (
    ("BSD-3-Clause", ("bsd-use", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-use", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc",)),
    ("Apache-2.0", ("apache-2",)),
    ("Apache-2.0", ("apache-2-text",)),
    ("MPL-2.0", ("mpl-2",)),
    ("MPL-2.0", ("mpl-2-text",)),
    ("GPL-2.0", ("gpl-2-text", "gpl-terms,later-2")),
    ("GPL-2.0", ("gpl-2-text",)),
    ("GPL-2.0-or-later", ("gpl-terms,later-2",)),
    ("GPL-2.0-or-later", ("gpl-2-or-later",)),
    ("GPL-2.0-only", ("gpl-2",)),
    ("GPL-3.0", ("gpl-3-text", "gpl-free", "gpl-3-later")),
    ("GPL-3.0", ("gpl-3-text",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-3-later")),
    ("GPL-3.0-or-later", ("gpl-terms,later-3",)),
    ("GPL-3.0-or-later", ("gpl-3-or-later",)),
    ("GPL-3.0-only", ("gpl-3",)),
    ("LGPL-2.1", ("lgpl-2.1-text", "lgpl-terms,later-2.1")),
    ("LGPL-2.1", ("lgpl-2.1-text",)),
    ("LGPL-2.1-or-later", ("lgpl-terms,later-2.1",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-or-later",)),
    ("LGPL-2.1-only", ("lgpl-2.1",)),
    ("LGPL-3.0", ("lgpl-3-text",)),
    ("LGPL-3.0-or-later", ("lgpl-3-later",)),
    ("LGPL-3.0-or-later", ("lgpl-terms,later-3",)),
    ("LGPL-3.0-or-later", ("lgpl-3-or-later",)),
    ("LGPL-3.0-only", ("lgpl-3",)),
    ("AGPL-3.0", ("agpl-3-text", "agpl-3-later")),
    ("AGPL-3.0", ("agpl-3-text",)),
    ("AGPL-3.0-or-later", ("agpl-3-later",)),
    ("AGPL-3.0-or-later", ("agpl-terms,later-3",)),
    ("AGPL-3.0-or-later", ("agpl-3-or-later",)),
    ("AGPL-3.0-only", ("agpl-3",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0",)),
    ("CC-BY-NC-ND-4.0", ("cc-by-nc-nd-4",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa-4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-ND-4.0", ("cc-by-nd-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
)

#: A text without any of these words holds none of the sentences.
MARKERS = ("licen", "permission", "redistribut", "copyright", "free software", "cc0", "unencumbered", "released under", "distributed under", "available under", "published under", "cc by", "cc-by", "creative commons")

#: Sentences end at these characters, if white space follows.
SENTENCE_END = r"[.!?:;]+(?=\s|$)"
#: The expression of an SPDX line, and the licences that it joins.
SPDX_LINE = r"(?i)SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]+)"
SPDX_JOINT = r"(?i)\s+(?:OR|AND)\s+|[()]"
#: What comes before the names of licences: in a normalised text, and as a line of its own in the text itself.
NOTICE = (
    r"(?<!\bnot )(?<!\bnever )\b(?:licen[cs]ed|released|distributed|available|published) under"
    r"(?: the terms of)?(?: either)?(?: of)?(?: the| an?)? ((?:[a-z0-9]+ ?){1,16})"
)
CC_LINE = r"(?:^|\x01) ?((?:cc|creative commons) (?:by|attribution)\b[^\x01]{0,60}? \d \d(?: unported| international)?(?: licen[cs]e)?) ?(?=\x01|$)"
LICENSE_LINE = r"(?im)^\W{0,9}licen[cs]e:[ \t]*([^\r\n]{2,80})$"
#: Long names and their usual short forms, in normalised texts.
SHORT_NAMES = (
    (r"licence", "license"),
    (r"\bgnu ", ""),
    (r"\blesser general public license\b", "lgpl"),
    (r"\baffero general public license\b", "agpl"),
    (r"\bgeneral public license\b", "gpl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\bcreative commons\b", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r" or (?=(?:at your option |\(?any )*later)", " "),
)
_VERSION = r" ?(?:version |v ?)?"
_NEWER = r"(?: at your option)?(?: any)? later"
#: Short names as they begin and the licences they stand for; $1 is the version.
NAMES = (
    (r"(?:mit|expat)(?: x11)?(?: style)?(?: license.*)?$", "MIT"),
    (r"isc(?: license.*)?$", "ISC"),
    (r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)\b", "BSD-3-Clause"),
    (r"(?:bsd 2 clause|2 clause bsd|simplified bsd)\b", "BSD-2-Clause"),
    (rf"apache(?: software)?(?: license)?{_VERSION}2\b", "Apache-2.0"),
    (rf"mpl{_VERSION}2\b", "MPL-2.0"),
    (r"unlicense\b", "Unlicense"),
    (r"zlib license\b", "Zlib"),
    (rf"boost software license{_VERSION}1\b", "BSL-1.0"),
    (r"cc ?0\b", "CC0-1.0"),
    *(
        (rf"{family.lower()}{_VERSION}{digits}{newer}", f"{family}-{version}-{kind}")
        for newer, kind in ((_NEWER, "or-later"), (r"\b", "only"))
        for family, digits, version in (
            ("LGPL", "2 1", "2.1"),
            ("LGPL", "([23])(?: 0)?", "$1.0"),
            ("AGPL", "([3])(?: 0)?", "$1.0"),
            ("GPL", "([123])(?: 0)?", "$1.0"),
        )
    ),
)
CC_NAME = r"^cc by( nc)?( sa| nd)? (\d) (\d)\b.*$"


def named_licenses(text: Column, plain: Column) -> Column:
    """Licences that a text names itself: in SPDX lines, in lines that begin
    with "License:" and after words like "licensed under". ``plain`` is the
    normalised text, its sentences parted by \\x01."""
    spdx = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX_LINE), 1), lambda e: F.split(e, SPDX_JOINT)))
    spdx = F.transform(spdx, lambda e: F.regexp_extract(e, r"^\s*([A-Za-z0-9][A-Za-z0-9.+-]*)", 1))
    spdx = F.transform(F.filter(spdx, lambda e: (e != "") & ~F.upper(e).isin("NONE", "NOASSERTION")), _current_identifier)

    lines = F.transform(F.regexp_extract_all(text, F.lit(LICENSE_LINE), 1), lambda e: F.regexp_replace(F.lower(e), r"[^a-z0-9]+", " "))
    told = F.concat(lines, F.regexp_extract_all(plain, F.lit(NOTICE), 1), F.regexp_extract_all(plain, F.lit(CC_LINE), 1))

    def short(name: Column) -> Column:
        for long, brief in SHORT_NAMES:
            name = F.regexp_replace(name, long, brief)
        return F.split(name, r" (?:or|and)(?: the)? ")

    def identifier(name: Column) -> Column:
        cc = F.when(name.rlike(CC_NAME), F.replace(F.upper(F.regexp_replace(name, CC_NAME, "cc by$1$2 $3.$4")), F.lit(" "), F.lit("-")))
        return F.coalesce(cc, *[F.when(name.rlike(f"^{n}"), F.regexp_replace(name, f"^{n}.*$", to)) for n, to in NAMES])

    names = F.transform(F.flatten(F.transform(told, short)), lambda n: identifier(F.trim(n)))
    return F.concat(spdx, F.array_compact(names))


def _current_identifier(name: Column) -> Column:
    """An SPDX identifier in its usual letters; the GNU licences' old forms say whether later versions count."""
    usual = {license.lower(): license for license in [*(n for n, _ in RULES), *(n for _, n in NAMES if "$" not in n)]}
    old = r"(?i)^([AL]?GPL-\d\.\d)"
    new = F.when(name.rlike(old + r"\+$"), F.concat(F.upper(F.regexp_extract(name, old, 1)), F.lit("-or-later")))
    new = new.when(name.rlike(old + "$"), F.concat(F.upper(name), F.lit("-only")))
    table = F.create_map(*[F.lit(x) for pair in usual.items() for x in pair])
    return F.coalesce(new, F.try_element_at(table, F.lower(name)), name)


def normal(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def plain_text(text: str | Column, ends: str) -> Column:
    """A text in lower case, only letters, digits and single spaces, with \\x01 where sentences end."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), ends, "\u0001"), r"[^a-z0-9\x01]+", " ")


def sentence_ids(plain: str | Column, known: Mapping[str, str]) -> Column:
    """Identifiers of the known sentences in a normalised text, in their order."""
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    found = F.transform(F.split(plain, "\u0001"), lambda s: F.try_element_at(table, F.trim(s)))
    return F.filter(found, lambda i: i.isNotNull())


def find_licenses(
    docs: DataFrame, sentences: Mapping[str, Sequence[str]] = SENTENCES, rules: Sequence[tuple[str, Sequence[str]]] = RULES
) -> DataFrame:
    """Add ``license`` and ``license_sentences`` to ``docs``, whose other
    columns pass through.

    Sentences count whether they are wrapped over lines or stand on a line
    without a full stop: the text is cut once at sentence ends and blank lines,
    and once at line ends too. ``license`` lists the licences of all rules that
    hold and those that the text names, in the order of the rules, then those
    without a rule; it is null if there are none. Sentences that make up
    one licence do not also count for another that needs only some of them.
    Null and empty texts have no sentences.
    """
    known = {normal(_inner_ends(s)): name for name, group in sentences.items() for s in group}
    unmarked = [s for group in sentences.values() for s in group if not any(m in s.lower() for m in MARKERS)]
    if unmarked:
        raise ValueError(f"these sentences have none of the words that texts are searched for: {unmarked}")
    marked = F.lower("text").rlike("|".join(MARKERS))
    none = F.array().cast("array<string>")
    cuts = {"_whole": rf"{SENTENCE_END}|\n\s*\n", "_lines": rf"{SENTENCE_END}|[\r\n]+"}
    told = F.array(*[F.when(marked, plain_text("text", ends)) for ends in cuts.values()])
    # A lambda variable holds each normalised text, so that it is made once.
    read = F.transform(told, lambda p: F.struct(sentence_ids(p, known).alias("ids"), named_licenses(F.col("text"), p).alias("names")))
    docs = docs.withColumn("_read", read)
    for i, column in enumerate(cuts):
        docs = docs.withColumn(column, F.coalesce(F.col("_read")[i]["ids"], none))
    docs = docs.withColumn("_named", F.coalesce(F.concat(F.col("_read")[0]["names"], F.col("_read")[1]["names"]), none)).drop("_read")
    names = []
    for license, ids in rules:
        larger = [other for _, other in rules if set(ids) < set(other)]
        holds, covered = F.lit(False), F.lit(False)
        for column in ("_whole", "_lines"):
            found = F.concat(F.lit(","), F.array_join(column, ","), F.lit(","))
            rest = found
            for other in larger:
                rest = F.regexp_replace(rest, _pattern(other), "," + "".join(f"${i}" for i in range(1, len(other))))
            here = rest.rlike(_pattern(ids))
            holds = holds | here
            for other in larger:  # wrapped lines can hide a part of the larger licence from one of the cuts
                covered = covered | (found.rlike(_pattern(other)) & ~here)
        names.append(F.when(holds & ~covered, F.lit(license)))
    some = (F.size("_whole") > 0) | (F.size("_lines") > 0)  # few texts need the rules at all
    ruled = F.when(some, F.array_compact(F.array(*names))).otherwise(none)
    held = F.concat(ruled, "_named")
    order = F.array(*[F.lit(name) for name in dict.fromkeys(name for name, _ in rules)])
    named = F.nullif(F.concat(F.array_intersect(order, held), F.array_except(held, order)), none)
    most = F.when(F.size("_whole") > F.size("_lines"), F.col("_whole")).otherwise(F.col("_lines"))
    return docs.withColumn("license", named).withColumn("license_sentences", most).drop("_whole", "_lines", "_named")


def _pattern(ids: Sequence[str]) -> str:
    """Matches a rule's identifiers in a text's; the groups are what lies between them."""
    return "(?s)," + "((?:.*?,)??)".join(f"{re.escape(i)}," for i in ids)


def _inner_ends(sentence: str) -> str:
    """A known sentence may hold a colon, as identifiers do; its last part stands for it."""
    parts = [p for p in re.split(SENTENCE_END, sentence) if p.strip()]
    return parts[-1]


def scan_documents(spark, tables_dir: str) -> DataFrame:
    """Licences that the ``documents`` name."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_licenses(docs).select("doc_id", "license", "license_sentences")
