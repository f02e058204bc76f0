"""Recognising licences by their sentences.

A licence notice is an ordered sequence of known sentences. A document is normalised and searched
for a small table of known sentences, which gives their identifiers; the identifiers, in the order
they occur, are then matched against rules. A rule names a licence and the identifiers it needs in
that order, other known sentences allowed between them. White space, line breaks, comment marks,
case and punctuation do not matter; a licence merely mentioned in prose is no match, as a known
sentence has to begin and end where a line or sentence does.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import documents, unused_name

MIT_GRANT = ("permission is hereby granted free of charge to any person obtaining a copy of this software and"
             " associated documentation files the software to deal in the software without restriction")
MIT_CONDITIONS = (" including without limitation the rights to use copy modify merge publish distribute sublicense and or sell"
                  " copies of the software and to permit persons to whom the software is furnished to do so subject to the"
                  " following conditions")
MIT_NOTICE = ("the above copyright notice and this permission notice shall be included in all copies or"
              " substantial portions of the software")
BSD_USE = ("redistribution and use in source and binary forms with or without modification are permitted provided"
           " that the following conditions are met")
BSD_SOURCE = ("redistributions of source code must retain the above copyright notice this list of conditions and"
              " the following disclaimer")

def free_software(what: str, name: str, version: str) -> str:
    return (f"this {what} is free software you can redistribute it and or modify it under the terms of the gnu {name} as published"
            f" by the free software foundation either version {version} of the license or at your option any later version")


#: Identifier -> normalised sentence. Those that a colon joins are also known as one.
SENTENCES = {
    "all-rights": "all rights reserved",
    "apache-grant": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license you may not use this file except in"
                     " compliance with the license",
    "apache-asf": "the asf licenses this file to you under the apache license version 2 0 the license you may not use this"
                  " file except in compliance with the license",
    "apache-title": "apache license version 2 0 january 2004",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is"
                    " distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-release": "released under the mit license",
    "mit-grant": MIT_GRANT,
    "mit-full-grant": MIT_GRANT + MIT_CONDITIONS,
    "mit-notice": MIT_NOTICE,
    "mit-grant-and-notice": f"{MIT_GRANT}{MIT_CONDITIONS} {MIT_NOTICE}",
    "as-is": "the software is provided as is without warranty of any kind",
    "gpl3-grant": "this work is licensed under the gnu general public license version 3",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "gpl-redistribute": "this program is free software you can redistribute it and or modify it under the terms of the"
                        " gnu general public license as published by the free software foundation either version 3 of"
                        " the license or at your option any later version",
    "gpl2-redistribute": free_software("program", "general public license", "2"),
    "gpl2-title": "gnu general public license version 2 june 1991",
    "lgpl21-redistribute": free_software("library", "lesser general public license", "2 1"),
    "lgpl21-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-redistribute": free_software("program", "lesser general public license", "3"),
    "lgpl3-library": free_software("library", "lesser general public license", "3"),
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-redistribute": free_software("program", "affero general public license", "3"),
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "mpl-form": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-title": "mozilla public license version 2 0",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
                 " granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-use": BSD_USE,
    "bsd-source": BSD_SOURCE,
    "bsd-use-and-source": f"{BSD_USE} 1 {BSD_SOURCE}",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-work": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa-work": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc-by-nc-work": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc0": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
}

#: (licence, class, sentence identifiers in order).
RULES = [
    ("Apache-2.0", "permissive", ("apache-grant",)),
    ("Apache-2.0", "permissive", ("apache-header",)),
    ("Apache-2.0", "permissive", ("apache-asf",)),
    ("Apache-2.0", "permissive", ("apache-title",)),
    ("Apache-2.0", "permissive", ("apache-use", "apache-as-is")),
    ("MIT", "permissive", ("mit-release",)),
    ("MIT", "permissive", ("mit-grant", "mit-notice")),
    ("MIT", "permissive", ("mit-full-grant", "mit-notice")),
    ("MIT", "permissive", ("mit-grant-and-notice",)),
    ("BSD", "permissive", ("bsd-use-and-source",)),
    ("BSD", "permissive", ("bsd-use", "bsd-source")),
    ("GPL-3.0", "copyleft", ("gpl3-grant",)),
    ("GPL-3.0", "copyleft", ("gpl3-title",)),
    ("GPL-3.0-or-later", "copyleft", ("gpl-redistribute",)),
    ("CC-BY-4.0", "permissive", ("cc-by",)),
    ("CC-BY-4.0", "permissive", ("cc-by-work",)),
    ("CC-BY-SA-4.0", "copyleft", ("cc-by-sa",)),
    ("CC-BY-SA-4.0", "copyleft", ("cc-by-sa-work",)),
    ("CC-BY-NC-4.0", "restricted", ("cc-by-nc",)),
    ("CC-BY-NC-4.0", "restricted", ("cc-by-nc-work",)),
    ("CC0-1.0", "permissive", ("cc0",)),
    ("GPL-2.0-or-later", "copyleft", ("gpl2-redistribute",)),
    ("GPL-2.0", "copyleft", ("gpl2-title",)),
    ("LGPL-2.1-or-later", "copyleft", ("lgpl21-redistribute",)),
    ("LGPL-2.1", "copyleft", ("lgpl21-title",)),
    ("LGPL-3.0-or-later", "copyleft", ("lgpl3-redistribute",)),
    ("LGPL-3.0-or-later", "copyleft", ("lgpl3-library",)),
    ("LGPL-3.0", "copyleft", ("lgpl3-title",)),
    ("AGPL-3.0-or-later", "copyleft", ("agpl3-redistribute",)),
    ("AGPL-3.0", "copyleft", ("agpl3-title",)),
    ("MPL-2.0", "copyleft", ("mpl-form",)),
    ("MPL-2.0", "copyleft", ("mpl-title",)),
    ("ISC", "permissive", ("isc-grant",)),
    ("Proprietary", "restricted", ("all-rights",)),
]

#: Creative Commons terms: their short name, class and words in a notice.
CC_TERMS = [
    ("BY", "permissive", "attribution"),
    ("BY-SA", "copyleft", "attribution sharealike"),
    ("BY-NC", "restricted", "attribution noncommercial"),
    ("BY-ND", "restricted", "attribution noderivatives"),
    ("BY-NC-SA", "restricted", "attribution noncommercial sharealike"),
    ("BY-NC-ND", "restricted", "attribution noncommercial noderivatives"),
]
#: Their versions, and what a notice calls each.
CC_VERSIONS = {"2.0": "generic", "2.5": "generic", "3.0": "unported", "4.0": "international"}
for _version, _called in CC_VERSIONS.items():
    for _short, _class, _words in CC_TERMS:
        _id, _number = f"cc-{_short}-{_version}".lower().replace(".", ""), _version.replace(".", " ")
        for _form, _sentence in (("short", f"licensed under cc {_short.lower().replace('-', ' ')} {_number}"),
                                 ("work", f"this work is licensed under a creative commons {_words} {_number} {_called} license")):
            if _sentence not in SENTENCES.values():
                SENTENCES[f"{_id}-{_form}"] = _sentence
                RULES.insert(-1, (f"CC-{_short}-{_version}", _class, (f"{_id}-{_form}",)))
# A licence may also be named by its identifier alone, in a line of its own.
for _name, _class in dict.fromkeys((name, kind) for name, kind, _ in RULES[:-1] if name != "BSD") | {("BSD-2-Clause", "permissive"): None, ("BSD-3-Clause", "permissive"): None}:
    _id = f"spdx-{_name}".lower().replace(".", "")
    SENTENCES[_id] = "spdx license identifier " + re.sub("[^a-z0-9]+", " ", _name.lower())
    RULES.insert(-1, (_name, _class, (_id,)))
#: What says nothing where a licence grants open use: the usual BSD header has "All rights reserved", too.
UNLESS_OPEN = "Proprietary"


def normalised(text: Column) -> Column:
    """Lower-case letters and digits, everything else one space, with a line feed between spaces where a line or sentence ends."""
    ended = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"(?<=[.!?])\s+", "\n")
    words = F.regexp_replace(ended, r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(F.concat(F.lit("\n"), words, F.lit("\n")), r"(?: ?\n)+ ?", " \n ")


def known_in(text: Column, known: dict[str, str]) -> Column:
    """The identifiers of the known sentences in a text, in order. Where several begin, the longest counts."""
    by_text = F.create_map(*[F.lit(x) for k, v in known.items() for x in (v, k)])
    wrapped = [r"(?: \n)? ".join(map(re.escape, v.split())) for v in sorted(known.values(), key=len, reverse=True)]
    found = F.regexp_extract_all(normalised(text), F.lit(rf"\n (?:{'|'.join(wrapped)})(?= \n)"), F.lit(0))
    return F.transform(found, lambda s: F.try_element_at(by_text, F.btrim(F.regexp_replace(s, r"\s+", " "))))


def scan(docs: DataFrame, text: str = "text", into: str = "licenses",
         sentences: dict[str, str] | None = None, rules: list | None = None) -> DataFrame:
    """``docs`` with the array column ``into``: struct(license, class) of every rule that matches, each licence once.

    The rule book is written by hand and part of the plan, so nothing is shuffled or broadcast and a
    document's rows, ties and repeats never meet. "All rights reserved" counts only where no permissive or
    copyleft licence is stated. A null or empty text, or one without a known
    sentence, has an empty array. Other columns pass through; ``into`` must not be one of them.
    """
    known = SENTENCES if sentences is None else sentences
    rules = RULES if rules is None else rules
    ids = unused_name(docs, f"{into}_ids")
    in_order = lambda need: F.col(ids).rlike("".join(f" {x} .*" if i == 0 else f"(?<= ){x} .*" for i, x in enumerate(need)))
    matches = F.array(*[F.when(in_order(need), F.struct(F.lit(name).alias("license"), F.lit(kind).alias("class")))
                        for name, kind, need in rules])
    stated = F.array_distinct(F.array_compact(matches))
    open_ = lambda found: F.exists(found, lambda x: x["class"].isin("permissive", "copyleft"))
    return (docs.withColumn(ids, F.concat(F.lit(" "), F.array_join(known_in(F.col(f"`{text}`"), known), " "), F.lit(" ")))
            .withColumn(into, stated).drop(ids)
            .withColumn(into, F.when(open_(into), F.filter(into, lambda x: x["license"] != UNLESS_OPEN)).otherwise(F.col(into))))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the licences its notices state, and the strictest class among them (null without a notice)."""
    found = scan(documents(spark, data_dir).select("doc_id", "text")).drop("text")
    has = lambda kind: F.exists("licenses", lambda x: x["class"] == kind)
    strictest = F.when(has("restricted"), "restricted").when(has("copyleft"), "copyleft").when(has("permissive"), "permissive")
    return found.select("doc_id", F.transform("licenses", lambda x: x["license"]).alias("licenses"), strictest.alias("strictest"))
