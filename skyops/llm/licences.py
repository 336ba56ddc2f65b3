"""Licences recognised from their sentences and the order these stand in.

A text is cut into sentences, each is normalised and looked up among known
licence sentences, and the sequence of identifiers found is matched against
rules. Everything is a Spark expression on the row itself.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier -> the wordings that count as that sentence, each without a sentence end inside.
SENTENCES: dict[str, tuple[str, ...]] = {
    "mit-short": ("Released under the MIT License", "Licensed under the MIT License", "MIT License",
                  "This project is licensed under the MIT License"),
    "mit-grant": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions",),
    "mit-notice": ("The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software",),
    "apache-short": ("Licensed under the Apache License, Version 2.0",
                     "Licensed under the Apache License, Version 2.0 (the \"License\")"),
    "apache-refusal": ("you may not use this file except in compliance with the License",),
    "bsd-grant": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met",),
    "bsd-source": ("Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer",),
    "bsd-binary": ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution",),
    "bsd-names": ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                  "or promote products derived from this software without specific prior written permission",),
    "gpl3-short": ("This work is licensed under the GNU General Public License, version 3",),
    "gpl-free": ("This program is free software",),
    "lgpl-free": ("This library is free software",),
    "gpl3-version": ("either version 3 of the License, or (at your option) any later version",),
    "gpl2-version": ("either version 2 of the License, or (at your option) any later version",),
    "gpl-terms": ("you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation",),
    "lgpl21-version": ("either version 2.1 of the License, or (at your option) any later version",),
    "lgpl-terms": ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                   "published by the Free Software Foundation",),
    "agpl-terms": ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                   "published by the Free Software Foundation",),
    "epl2": ("This program and the accompanying materials are made available under the terms of the Eclipse Public "
             "License 2.0", "This program and the accompanying materials are made available under the terms of the "
             "Eclipse Public License v. 2.0"),
    "epl1": ("This program and the accompanying materials are made available under the terms of the Eclipse Public "
             "License v1.0",),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "isc-grant": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                  "in all copies",),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
    "cc-by": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 "
              "International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike "
                 "4.0 International License"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License"),
}

#: Sentences in order -> licence; of rules that fit at one place, the earlier one counts.
RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mit-short", "mit-grant", "mit-notice"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("mit-short",), "MIT"),
    (("apache-short", "apache-refusal"), "Apache-2.0"),
    (("apache-refusal",), "Apache-2.0"),
    (("apache-short",), "Apache-2.0"),
    (("lgpl-terms", "lgpl21-version"), "LGPL-2.1-or-later"),
    (("lgpl-terms", "gpl3-version"), "LGPL-3.0-or-later"),
    (("lgpl-terms", "gpl2-version"), "LGPL-2.0-or-later"),
    (("lgpl-terms",), "LGPL"),
    (("agpl-terms", "gpl3-version"), "AGPL-3.0-or-later"),
    (("agpl-terms",), "AGPL"),
    (("epl2",), "EPL-2.0"),
    (("epl1",), "EPL-1.0"),
    (("gpl-free", "gpl-terms", "gpl3-version"), "GPL-3.0-or-later"),
    (("gpl-free", "gpl-terms", "gpl2-version"), "GPL-2.0-or-later"),
    (("gpl-free", "gpl-terms"), "GPL"),
    (("gpl3-short",), "GPL-3.0-only"),
    (("mpl",), "MPL-2.0"),
    (("isc-grant",), "ISC"),
    (("unlicense",), "Unlicense"),
    (("cc-by-nc",), "CC-BY-NC-4.0"),
    (("cc-by-sa",), "CC-BY-SA-4.0"),
    (("cc-by",), "CC-BY-4.0"),
)

#: Comment marks, list bullets and numbers that open a line; version numbers stay.
_LINE_START = (r"(?m)^[ \t]*(?:(?://+|/\*+|\*+/?|#+|;+|--+|"
               r"(?!v\.\s*[0-9])\(?[0-9a-z][.)](?![0-9])(?<!(?i:version)[\s/*#;-]{1,12}[0-9]\.))[ \t]*)+")
#: The end of a sentence or of a paragraph, or a clause that licences break at.
_SENTENCE_END = (r"(?!(?<=-Identifier):|(?<=\b[vV])\.\s+[0-9]|"
                 r"(?<=\b(?:Inc|Ltd|Corp|Co))\.\s+nor\b)[.!?;:]+(?=\s|$)|,(?=\s+either version)|"
                 r"(?=\swhich (?:is available|accompanies))|\n\s*\n")
#: An SPDX line up to the end of its licence expression, and what in the expression names no licence.
_SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
_SPDX_OTHER = r"\bWITH\s+[\w.+-]+|\b(?:AND|OR)\b|[()]"
#: Words without which a text holds no known sentence.
_TELLING = "licen[sc]e|permi|redistribut|copyright|free software|public domain|version [23]"
#: The holder that a BSD text names.
_HOLDER = r"^neither the names? of .+? nor the names? of (?:its|the|their) contributors"


def normalised(sentence: Column) -> Column:
    """Lower-case letters, digits and points inside numbers, parted by single spaces."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^a-z0-9.]+|\.(?![0-9])|(?<![0-9])\.", " "))


def _plain(sentence: str) -> str:
    marks = re.sub(r"[^a-z0-9.]+|\.(?![0-9])|(?<![0-9])\.", " ", sentence.lower())
    return " ".join(marks.split())


def _line_end() -> str:
    """A line break before anything but a small letter, unless a known sentence goes on there."""
    inside = set()
    for wording in (w for wordings in SENTENCES.values() for w in wordings):
        words = wording.split()
        for i in (i for i in range(1, len(words)) if not words[i][0].islower()):
            before, after = (_plain(" ".join(part)).split() for part in (words[max(i - 2, 0):i], words[i:]))
            inside.add(rf"(?<=\b{r'\W{1,9}'.join(map(re.escape, before))}\W{{1,9}})\W*{re.escape(after[0])}\b")
    return rf"\n(?=\s*[^a-z\s])(?!(?i:{'|'.join(sorted(inside))}))"


def licence_sentences(text: Column) -> Column:
    """Identifiers of the known licence sentences of ``text``, in order; ``spdx:`` and its name for a licence that an SPDX line states."""
    known = F.create_map(*(F.lit(v) for name, wordings in SENTENCES.items() for w in wordings for v in (_plain(w), name)))
    telling = lambda s: F.lower(s).rlike(_TELLING)
    # An SPDX line is a paragraph of its own.
    marked = F.regexp_replace(F.regexp_replace(text, _SPDX, "\n\n$0\n\n"), _LINE_START, "")
    parts = F.filter(F.split(marked, _SENTENCE_END), telling)
    sentences = F.filter(F.flatten(F.transform(parts, lambda part: F.split(part, _line_end()))), telling)

    def names(sentence: Column) -> Column:
        expression = F.regexp_extract(sentence, _SPDX, 1)
        plain = F.regexp_replace(F.regexp_replace(normalised(sentence), " +", " "), _HOLDER,
                                 "neither the name of the copyright holder nor the names of its contributors")
        stated = F.filter(F.split(F.regexp_replace(expression, _SPDX_OTHER, " "), r"\s+"), lambda name: name != "")
        return F.when(expression != "", F.transform(stated, lambda name: F.concat(F.lit("spdx:"), name))).otherwise(
            F.array_compact(F.array(F.element_at(known, plain))))

    return F.when(telling(text), F.flatten(F.transform(sentences, names))).otherwise(F.array().cast("array<string>"))


def licences(sentences: Column) -> Column:
    """Licences, sorted and each once, whose rules the sentence identifiers fulfil."""
    rules = F.array(*(F.struct(F.lit("".join(f",{s}," for s in names)).alias("names"), F.lit(licence).alias("licence"))
                      for names, licence in RULES))
    start = F.struct(F.array_join(F.transform(sentences, lambda s: F.concat(F.lit(","), s, F.lit(","))), "").alias("left"),
                     F.array().cast("array<string>").alias("found"))
    matched = F.aggregate(rules, start, lambda state, rule: F.when(
        F.contains(state["left"], rule["names"]),
        F.struct(F.replace(state["left"], rule["names"], F.lit("|")).alias("left"),
                 F.array_append(state["found"], rule["licence"]).alias("found"))).otherwise(state))
    stated = F.transform(F.filter(sentences, lambda s: s.startswith("spdx:")), lambda s: F.substring_index(s, ":", -1))
    return F.array_sort(F.array_distinct(F.concat(matched["found"], stated)))


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences that each whole text states.

    Columns: ``doc_id``, ``sentences`` (identifiers in order) and ``licences``
    (SPDX names, sorted; ``GPL``, ``LGPL`` or ``AGPL`` if no version is stated). A null or empty text states none; repeated rows all
    stay; other columns are left out.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), licence_sentences(F.coalesce(text, F.lit(""))).alias("sentences"))
    return found.select("doc_id", "sentences", licences(F.col("sentences")).alias("licences"))
