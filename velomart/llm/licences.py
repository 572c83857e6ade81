"""Licences recognised by their sentences.

A text is cut into sentences, and each is normalised and looked up among known
licence sentences.  What is left of a document is a short sequence of sentence
identifiers.  A licence applies if the sequence holds the identifiers of one of
its rules in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.common import documents

#: Sentences of licences and licence notices, normalised, by identifier.
SENTENCES = {
    "apache-2-notice": "licensed under the apache license version 2.0",
    "apache-2-notice-the-license": "licensed under the apache license version 2.0 the license",
    "apache-2-compliance": "you may not use this file except in compliance with the license",
    "apache-2-as-is": (
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"
        " without warranties or conditions of any kind either express or implied"
    ),
    "mit-notice": "released under the mit license",
    "mit-notice-licensed": "licensed under the mit license",
    "mit-notice-project": "this project is licensed under the mit license",
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the"
        " software to deal in the software without restriction including without limitation the rights to use copy modify merge publish"
        " distribute sublicense and/or sell copies of the software and to permit persons to whom the software is furnished to do so subject"
        " to the following conditions"
    ),
    "mit-keep-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": (
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of"
        " merchantability fitness for a particular purpose and noninfringement"
    ),
    "isc-grant": (
        "permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby granted provided that"
        " the above copyright notice and this permission notice appear in all copies"
    ),
    "isc-grant-and": (
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that"
        " the above copyright notice and this permission notice appear in all copies"
    ),
    "bsd-grant": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions"
        " are met"
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in"
        " the documentation and/or other materials provided with the distribution"
    ),
    "bsd-no-endorsement": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission"
    ),
    "gpl-3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-3-notice-licensed": "licensed under the gnu general public license version 3",
    "gpl-2-notice-licensed": "licensed under the gnu general public license version 2",
    "gpl-free": "this program is free software",
    "gpl-2-terms": (
        "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the free software"
        " foundation either version 2 of the license or at your option any later version"
    ),
    "gpl-3-terms": (
        "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the free software"
        " foundation either version 3 of the license or at your option any later version"
    ),
    "gpl-terms": (
        "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the free software"
        " foundation"
    ),
    "gpl-2-or-later": "either version 2 of the license or at your option any later version",
    "gpl-3-or-later": "either version 3 of the license or at your option any later version",
    "lgpl-terms": (
        "you can redistribute it and/or modify it under the terms of the gnu lesser general public license as published by the free"
        " software foundation"
    ),
    "lgpl-2.1-terms": (
        "you can redistribute it and/or modify it under the terms of the gnu lesser general public license as published by the free"
        " software foundation either version 2.1 of the license or at your option any later version"
    ),
    "lgpl-3-terms": (
        "you can redistribute it and/or modify it under the terms of the gnu lesser general public license as published by the free"
        " software foundation either version 3 of the license or at your option any later version"
    ),
    "agpl-3-terms": (
        "you can redistribute it and/or modify it under the terms of the gnu affero general public license as published by the free"
        " software foundation either version 3 of the license or at your option any later version"
    ),
    "agpl-terms": (
        "you can redistribute it and/or modify it under the terms of the gnu affero general public license as published by the free"
        " software foundation"
    ),
    "lgpl-2.1-or-later": "either version 2.1 of the license or at your option any later version",
    "cc0-waiver": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
    "mpl-2-notice-published": "this source code form is subject to the terms of the mozilla public license v. 2.0",
    "mpl-2-notice": "this source code form is subject to the terms of the mozilla public license v 2.0",
    "cc-by-4-notice": "licensed under cc by 4.0",
    "cc-by-sa-4-notice": "licensed under cc by-sa 4.0",
    "cc-by-nc-4-notice": "licensed under cc by-nc 4.0",
    "cc-by-nd-4-notice": "licensed under cc by-nd 4.0",
    "cc-by-4-short": "this work is licensed under cc by 4.0",
    "cc-by-sa-4-short": "this work is licensed under cc by-sa 4.0",
    "cc-by-nc-4-short": "this work is licensed under cc by-nc 4.0",
    "cc-by-nd-4-short": "this work is licensed under cc by-nd 4.0",
    "cc-by-4-work": "this work is licensed under a creative commons attribution 4.0 international license",
    "cc-by-sa-4-work": "this work is licensed under a creative commons attribution-sharealike 4.0 international license",
    "cc-by-nc-4-work": "this work is licensed under a creative commons attribution-noncommercial 4.0 international license",
    "cc-by-nd-4-work": "this work is licensed under a creative commons attribution-noderivatives 4.0 international license",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

#: Licences by SPDX identifier, each with its rules: sentence identifiers in order.
RULES = [
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2-notice-the-license", "apache-2-compliance"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-licensed"]),
    ("MIT", ["mit-notice-project"]),
    ("MIT", ["mit-grant", "mit-keep-notice", "mit-as-is"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement"]),
    ("GPL-3.0-only", ["gpl-3-notice"]),
    ("GPL-3.0-only", ["gpl-3-notice-licensed"]),
    ("GPL-2.0-only", ["gpl-2-notice-licensed"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-2-terms"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-3-terms"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-terms", "gpl-2-or-later"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-terms", "gpl-3-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-terms"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "lgpl-2.1-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-terms"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "gpl-3-or-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-terms"]),
    ("AGPL-3.0-or-later", ["agpl-terms", "gpl-3-or-later"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("MPL-2.0", ["mpl-2-notice-published"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-work"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-work"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4-notice"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4-work"]),
    ("CC-BY-4.0", ["cc-by-4-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-short"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4-short"]),
    ("Unlicense", ["unlicense"]),
]
# A line that names a licence by its identifier is a sentence of its own.
for _licence in sorted({licence for licence, _ in RULES}):
    SENTENCES[f"spdx-{_licence}"] = f"spdx-license-identifier {_licence.lower()}"
    RULES.append((_licence, [f"spdx-{_licence}"]))

#: Sentences that name a holder or a work, as patterns, and how they read with the names left out.
SLOTS = {
    r"neither the names? of .{1,200}? nor the names? of (?:its|their|any) contributors": "neither the name of the copyright holder nor the names of its contributors",
    r"^to the extent possible under law .{1,200}? has waived all copyright and related or neighboring rights to .{1,200}$": SENTENCES["cc0-waiver"],
}
IDENTIFIER_LINE = r"(?i)SPDX-License-Identifier:[ \t]*\(?([\w.+-]+)"
#: The longer rule of a pair applies alone.
INSTEAD_OF = {"BSD-3-Clause": "BSD-2-Clause"}

#: Comment marks at the start of a line, and those that close a comment at its end.
COMMENT = r"(?m)^[ \t]*(?://+|--+|/\*+|\*+/?|#+|;+|%+|<!--)[ \t]*|(?:\*/|-->)[ \t]*$"
#: A sentence ends at its mark, but not after the "v." of a version or in a name before "nor", at a blank line, or before a line that opens as licence sentences do.
SENTENCE_END = r"(?<=[.!?;:])(?!(?<=\b[vV]\.)\s+\d)(?!\s+nor\b)\s+|\n\s*\n|\n(?=[\s*#/-]*(?:Licensed|Released|This|Permission|Redistribution|Neither|Unless|You|The|Copyright)\b)"


def _normalised(sentence: Column) -> Column:
    """Lower case, single spaces, no list marks, quotes, brackets or closing marks."""
    plain = F.regexp_replace(F.lower(sentence), r"[\"'“”‘’()*#,]|^\s*(?:[-/•]+|\d+[.)])\s|[.!?;:]+\s*$", " ")
    # Lines may be wrapped after a hyphen within a word.
    said = F.trim(F.regexp_replace(F.regexp_replace(plain, r"(?<=\p{L})-\s+", "-"), r"\s+", " "))
    for pattern, nameless in SLOTS.items():
        said = F.regexp_replace(said, pattern, nameless)
    return said


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` (SPDX, sorted) and ``sentences`` (identifiers in order) of documents with a licence.

    Null and empty texts have none.  Rows that share a ``doc_id``, null
    included, are one document, read in the order of their sentences.
    """
    known = docs.sparkSession.createDataFrame([(text, name) for name, text in SENTENCES.items()], "sentence string, name string")
    longest = 2 * max(map(len, SENTENCES.values()))
    plain = F.regexp_replace(F.regexp_replace("text", COMMENT, ""), IDENTIFIER_LINE, "\n\nspdx-license-identifier $1\n\n")
    parts = docs.select("doc_id", F.posexplode(F.split(plain, SENTENCE_END)).alias("place", "part"))
    # Known sentences say one of these words, and are of bounded length once indents are gone.
    parts = parts.where(F.col("part").rlike(r"(?i)licen[sc]e|permi|distribut|copyright|warrant|software"))
    parts = parts.withColumn("part", F.regexp_replace("part", r"\s+", " ")).where(F.length("part") <= longest)
    found = parts.select("doc_id", "place", _normalised(F.col("part")).alias("sentence")).join(F.broadcast(known), "sentence")
    # A sentence said again adds nothing to a rule after its first and last place.
    once = found.groupBy("doc_id", "name").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    both = once.select("doc_id", "name", F.explode(F.array_distinct(F.array("first", "last"))).alias("place"))
    named = both.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("place", "name")))["name"].alias("sentences"))
    said = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    held = F.array_compact(F.array(*[F.when(said.like("%" + "%".join(f" {name} " for name in rule) + "%"), licence) for licence, rule in RULES]))
    licences = F.array_sort(F.array_distinct(held))
    for longer, shorter in INSTEAD_OF.items():
        licences = F.when(F.array_contains(licences, longer), F.array_remove(licences, shorter)).otherwise(licences)
    return named.select("doc_id", licences.alias("licences"), "sentences").where(F.size("licences") > 0)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in any document."""
    return find_licences(documents(spark, root))
