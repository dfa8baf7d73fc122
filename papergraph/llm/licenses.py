"""Licence recognition: known sentences get identifiers, and ordered rules match their sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.llm.expressions import let, read_table

#: Names and versions of the GNU licences, with the words that only their full text has.
_APPLIES = "This License Agreement applies to any software library or other program which contains a notice placed by the copyright holder or other authorized party saying it may be distributed under the terms of this"
GNU = {
    "GPL-2.0": ("General", "2", "This License applies to any program or other work which contains a notice placed by the copyright holder saying it may be distributed under the terms of this General Public License."),
    "GPL-3.0": ("General", "3", '"This License" refers to version 3 of the GNU General Public License.'),
    "LGPL-2.0": ("Library General", "2", f'{_APPLIES.replace("software library or other program", "software library")} Library General Public License (also called "this License").'),
    "LGPL-2.1": ("Lesser General", "2.1", f'{_APPLIES} Lesser General Public License (also called "this License").'),
    "LGPL-3.0": ("Lesser General", "3", 'As used herein, "this License" refers to version 3 of the GNU Lesser General Public License, and the "GNU GPL" refers to version 3 of the GNU General Public License.'),
    "AGPL-3.0": ("Affero General", "3", '"This License" refers to version 3 of the GNU Affero General Public License.'),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: What the name of a Creative Commons licence ends in, by version.
CC_EDITIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

#: Sentences of licence texts and notices by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "json-good": "The Software shall be used for Good, not Evil.",
    "isc-notice": "Licensed under the ISC License.",
    "bsd2-notice": "Licensed under the BSD 2-Clause License.",
    "bsd3-notice": "Licensed under the BSD 3-Clause License.",
    "apache-notice-2": "Licensed under the Apache License 2.0.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl-free": "This program is free software:",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-domain": "This is free and unencumbered software released into the public domain.",
    "apache-text": '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.',
    "mpl2-text": '"Covered Software" means Source Code Form to which the initial Contributor has attached the notice in Exhibit A, the Executable Form of such Source Code Form, and Modifications of such Source Code Form, in each case including portions thereof.',
    "cc0-text": 'A Work made available under CC0 may be protected by copyright and related or neighboring rights ("Copyright and Related Rights").',
    "cc0-notice": "Licensed under CC0 1.0.",
    "cc0-notice-2": "This work is licensed under CC0 1.0 Universal.",
}
for _id, (_name, _version, _text) in GNU.items():
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    SENTENCES |= {
        f"{_id}-text": _text,
        f"{_id}-notice": f"This work is licensed under the GNU {_name} Public License, version {_version}.",
        f"{_id}-later": f"{_terms} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.",
        f"{_id}-only": f"{_terms} as published by the Free Software Foundation, version {_version} of the License.",
        f"{_id}-only-2": f"{_terms} version {_version} as published by the Free Software Foundation.",
    }
for _id, _name in CREATIVE_COMMONS.items():
    for _version, _edition in CC_EDITIONS.items():
        SENTENCES |= {
            f"{_id}-{_version}-notice": f"Licensed under CC {_id} {_version}.",
            f"{_id}-{_version}-notice-2": f"This work is licensed under CC {_id} {_version}.",
            f"{_id}-{_version}-notice-3": f"This work is licensed under a Creative Commons {_name} {_version} {_edition} License.",
            f"{_id}-{_version}-notice-4": f"This work is licensed under the Creative Commons {_name} {_version} {_edition} License.",
        }
    SENTENCES[f"{_id}-4.0-text"] = f'By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons {_name} 4.0 International Public License ("Public License").'

#: Wordings that differ by holder, program or edition, and the one that the sentences have.
WORDINGS = (
    (r"(?i)\bneither the names? of [^\r\n]+? nor the names of (?:(?:its|their|any|other) )?contributors may", "Neither the name of the copyright holder nor the names of its contributors may"),
    (r"(?i)\bis free software[;:,](?= you can redistribute)", ". This program is free software:"),
    (r"(?i)\bfree software foundation;", "Free Software Foundation,"),
    (r"(?i)\b(?:is|are) (?:licensed|released|distributed|available) under (?:the terms of )?(?:the )?((?:MIT|ISC|BSD [23]-Clause|Apache) License(?:,? (?:Version )?2\.0)?)", ". Licensed under the $1. "),
    (r"(?i)\bhas waived all copyright and related or neighbou?ring rights to\b", ". Licensed under CC0 1.0. "),
)

#: Licences and the identifiers that must follow each other; the identifier left out tells BSD apart.
RULES = (
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("JSON", ("mit-grant", "mit-condition", "json-good")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-notice",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd3-notice",)),
    ("BSD-2-Clause", ("bsd2-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-notice-2",)),
    ("Apache-2.0", ("apache-header", "apache-comply")),
    ("MPL-2.0", ("mpl2-notice",)),
    ("Unlicense", ("unlicense-domain",)),
    ("Apache-2.0", ("apache-text",)),
    ("MPL-2.0", ("mpl2-text",)),
    *[("CC0-1.0", (i,)) for i in ("cc0-text", "cc0-notice", "cc0-notice-2")],
    *[(i, (f"{i}-{part}",)) for i in GNU for part in ("text", "notice")],
    *[(i, ("gpl-free", f"{i}-{part}")) for i in GNU for part in ("only", "only-2")],
    *[(f"{i}-or-later", ("gpl-free", f"{i}-later")) for i in GNU],
    # Full texts end in a sample of the notice, which grants nothing.
    *[(i, (f"{i}-text", "gpl-free", f"{i}-later")) for i in GNU],
    *[(f"CC-{i}-{v}", (f"{i}-{v}-{part}",)) for i in CREATIVE_COMMONS for v in CC_EDITIONS for part in ("notice", "notice-2", "notice-3", "notice-4")],
    *[(f"CC-{i}-4.0", (f"{i}-4.0-text",)) for i in CREATIVE_COMMONS],
)

#: A tag that names licences in an expression, such as "MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)".
TAG = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() -]*[A-Za-z0-9.+)])"

#: The full stop of "v. 2.0" ends no sentence.
SENTENCE_END = r"(?<=[.;:!?])(?<!\bv\.)\s+"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits, everything else one space; list marks in front are dropped."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.regexp_replace(plain, "^(?:[0-9]|[a-c]) ", "")


def sentence_ids(text: Column, known: dict[str, str]) -> Column:
    """Identifiers of the known sentences of a text, in order. ``known`` maps normalised sentences."""
    return _lookup(known, F.transform(F.split(text, SENTENCE_END), normalised))


def _lookup(table: dict[str, str], keys: Column) -> Column:
    """What the table has for those of the keys that it knows."""
    values = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])
    return F.transform(F.filter(keys, lambda k: k.isin(*table)), lambda k: F.element_at(values, k))


def matched(ids: Column) -> Column:
    """Licences whose rule matches; a longer rule hides the shorter ones that it contains."""
    line = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    in_long = {i for _, rule in RULES if len(rule) > 1 for i in rule}
    alone = {rule[0]: name for name, rule in RULES if len(rule) == 1 and rule[0] not in in_long}
    found = []
    for name, rule in RULES:
        if rule[0] in alone:
            continue
        text = " " + " ".join(rule) + " "
        longer = [" " + " ".join(r) + " " for _, r in RULES if len(r) > len(rule) and text in " " + " ".join(r) + " "]
        rest = line
        for other in longer:
            rest = F.replace(rest, F.lit(other), F.lit(" "))
        found.append(F.when(F.contains(rest, F.lit(text)), F.lit(name)))
    return F.concat(F.array_compact(F.array(*found)), _lookup(alone, ids))


def tagged(text: Column) -> Column:
    """Licences that tags name, under the same names as the others; exceptions after WITH are left out."""
    def names(expression: Column) -> Column:
        plain = F.regexp_replace(F.regexp_replace(expression, r"\bWITH +[A-Za-z0-9.-]+|[()]", " "), r"-only\b", "")
        return F.filter(F.split(F.regexp_replace(plain, r"\+", "-or-later"), r" +(?:(?:OR|AND) +)?"), lambda n: n != "")

    found = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TAG), 1), names))
    return F.when(F.contains(text, F.lit("SPDX-License-Identifier:")), found).otherwise(F.array().cast("array<string>"))


def licenses(spark: SparkSession, text: Column) -> Column:
    """The licences a text names or contains, each once, sorted; none for null or empty texts.

    Sentences are looked for line by line, for notices after lines without a full stop, and across
    line breaks, for wrapped licence texts. Tags name licences by themselves. Case, punctuation and spacing don't matter.
    """
    names = list(SENTENCES)
    row = spark.range(1).select(*[normalised(F.lit(SENTENCES[n])) for n in names]).first()
    known = dict(zip(row, names, strict=True))
    text = F.coalesce(text, F.lit(""))

    def of(source: Column) -> Column:
        for pattern, wording in WORDINGS:
            source = F.regexp_replace(source, pattern, wording)
        return let(sentence_ids(source, known), lambda ids: F.when(F.size(ids) > 0, matched(ids)).otherwise(F.array().cast("array<string>")))

    by_line = F.regexp_replace(text, r"[^\S\n]*\n\s*", ".\n")
    paragraphs = F.regexp_replace(text, r"\n[^\S\n]*\n\s*", ".\r")
    wrapped = F.regexp_replace(paragraphs, r"[^\S\n]*\n\s*(?:[*#/]+\s+)?", " ")
    return F.array_sort(F.array_distinct(F.concat(of(by_line), of(wrapped), tagged(text))))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences found in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", licenses(spark, docs["text"]).alias("licenses"))
