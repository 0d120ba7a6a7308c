"""Recognise licences by their sentences.

Known licence sentences have identifiers; a rule names a licence by the
identifiers that must follow one another.  Sentences are compared by their words
alone, so case, punctuation, comment signs and the breaks of wrapped lines do not
matter.  Each row is looked at by itself, so no text is shuffled.

Only DataFrame functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans.inputs import read_table

#: Identifier of each known sentence.  Three dots stand for 1 to 12 words, such as a holder's name.
SENTENCES = {
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-notice-long": "Licensed under the Apache License, Version 2.0 (the \"License\").",
    "apache-2.0-foundation": "The ASF licenses this file to you under the Apache License, Version 2.0 (the \"License\").",
    "apache-2.0-compliance": "You may not use this file except in compliance with the License.",
    "mit-release": "Released under the MIT License.",
    "mit-notice": "Licensed under the MIT License.",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-inclusion": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "bsd-permission": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-names": "Neither the name of ... nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-warranty": "This software is provided by ... \"as is\" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.",
    "isc-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-permission-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl-2.0-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "gpl-3-work": "This work is licensed under the GNU General Public License, version 3.",
    "cc0-1.0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    "cc0-1.0-waiver": "To the extent possible under law, ... has waived all copyright and related or neighboring rights to ...",
    "cc0-1.0-mark": "This work is marked with CC0 1.0 Universal.",
    "cc0-1.0-notice": "Licensed under CC0 1.0.",
    "all-rights": "All rights reserved.",
}
#: Each rule's licence and the sentences that state it, in this order.
RULES = [
    ("Apache-2.0", ["apache-2.0-notice"]),
    ("Apache-2.0", ["apache-2.0-notice-long", "apache-2.0-compliance"]),
    ("Apache-2.0", ["apache-2.0-foundation", "apache-2.0-compliance"]),
    ("MIT", ["mit-release"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-permission", "mit-inclusion"]),
    ("BSD-2-Clause", ["bsd-permission", "bsd-source", "bsd-binary", "bsd-warranty"]),
    ("BSD-3-Clause", ["bsd-permission", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-4-Clause", ["bsd-permission", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("ISC", ["isc-permission"]),
    ("ISC", ["isc-permission-and"]),
    ("MPL-2.0", ["mpl-2.0-notice"]),
    ("GPL-3.0-only", ["gpl-3-work"]),
    ("CC0-1.0", ["cc0-1.0-dedication"]),
    ("CC0-1.0", ["cc0-1.0-waiver"]),
    ("CC0-1.0", ["cc0-1.0-mark"]),
    ("CC0-1.0", ["cc0-1.0-notice"]),
    ("Proprietary", ["all-rights"]),
]
#: Counts only where no other licence is stated.
OTHERWISE = "Proprietary"
# The GNU notices start with "... is free software:", which ends a line or part of a sentence.
for _short, _long, _version in [("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Library General", "2.0"), ("LGPL", "Lesser General", "2.1"),
                                ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]:
    _terms, _number = f"You can redistribute it and/or modify it under the terms of the GNU {_long} Public License", _version.removesuffix(".0")
    for _name, _licence, _spelling in [
            ("later", "or-later", f"{_terms} as published by the Free Software Foundation, either version {_number} of the License, or (at your option) any later version."),
            ("any-later", "or-later", f"{_terms} as published by the Free Software Foundation, either version {_number} of the License, or any later version."),
            ("only", "only", f"{_terms} as published by the Free Software Foundation, version {_number} of the License."),
            ("only-named", "only", f"{_terms} version {_number} as published by the Free Software Foundation.")]:
        SENTENCES[f"{_short.lower()}-{_version}-{_name}"] = _spelling
        RULES.append((f"{_short}-{_version}-{_licence}", [f"{_short.lower()}-{_version}-{_name}"]))
for _short, _long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _name, _spelling in [("notice", f"Licensed under CC {_short} 4.0."), ("work", f"This work is licensed under CC {_short} 4.0."),
                             ("work-a", f"This work is licensed under a Creative Commons {_long} 4.0 International License."),
                             ("work-the", f"This work is licensed under the Creative Commons {_long} 4.0 International License.")]:
        SENTENCES[f"cc-{_short.lower()}-4.0-{_name}"] = _spelling
        RULES.append((f"CC-{_short}-4.0", [f"cc-{_short.lower()}-4.0-{_name}"]))

#: A stop before white space, or a line without letters and digits: here a sentence ends.
_ENDS = r"[.!?]['\x22)\]”]*(?=\s|$)|\n[^\p{L}\p{Nd}\n]*\n"
#: What such an end becomes.
_END = "\x01"
#: Line ends, colons and semicolons: here a known sentence may begin, end or go on.
_BREAKS = r"\n-\r:;"
_WITHIN, _ACROSS = f"[ {_BREAKS}]+", f"[ {_BREAKS}{_END}]+"


def _pattern(spelling: str) -> str:
    """Matches the sentence's words; an end may lie between them only where the spelling has one, or beside a name."""
    pattern = between = ""
    for token in re.findall(r"\.\.\.|[.!?](?=\s)|[^\W_]+", spelling.lower()):
        if token == "...":
            pattern += between + rf"[\p{{L}}\p{{Nd}}]+(?:{_ACROSS}[\p{{L}}\p{{Nd}}]+){{0,11}}?"
            between = _ACROSS
        elif token in ".!?":
            between = _ACROSS
        else:
            pattern += between + token
            between = _WITHIN
    return pattern


def scan_licences(docs: DataFrame, sentences: dict[str, str] | None = None, rules: list[tuple[str, list[str]]] | None = None,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, licences, sentences) for every row with a recognised sentence.

    ``sentences`` lists the identifiers found, in their order in the text, and
    ``licences`` those whose rule they fulfil, sorted, each once; it is empty if
    the sentences fulfil no rule.  "Proprietary" stands only where no other licence does.  A sentence ends at a blank line, or at a stop,
    question or exclamation mark before white space.  A known sentence may also
    begin or end at a line's end, a colon or a semicolon, as headings have no
    stop, and may be wrapped over any number of lines.  Of several that begin at
    one place the longest counts.  Each row is a document of its own, whatever its
    doc_id.  Null and empty texts have no sentences.
    """
    known = {name: _pattern(s) for name, s in (SENTENCES if sentences is None else sentences).items()}
    longest_first = "|".join(sorted(known.values(), key=len, reverse=True))
    sentence = rf"(?:^|[{_BREAKS}{_END}]) ?(?:[0-9]{{1,2}} )?({longest_first})(?= ?(?:[{_BREAKS}{_END}]|$))"
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), _ENDS, _END), rf"[^\p{{L}}\p{{Nd}}{_BREAKS}{_END}]+", " ")
    parts = docs.select(F.col(doc_id).alias("doc_id"), F.regexp_extract_all(plain, F.lit(sentence), F.lit(1)).alias("found"))
    names = F.transform("found", lambda s: F.coalesce(*[F.when(s.rlike(f"^(?:{p})$"), F.lit(name)) for name, p in known.items()]))
    found = parts.where(F.size("found") > 0).select("doc_id", names.alias("sentences"))
    sequence = F.concat(F.lit("\n"), F.array_join("sentences", "\n"), F.lit("\n"))
    met = [F.when(sequence.contains("\n" + "\n".join(needed) + "\n"), F.lit(name)) for name, needed in (RULES if rules is None else rules)]
    licences = found.select("doc_id", F.array_sort(F.array_distinct(F.array_compact(F.array(*met)))).alias("licences"), "sentences")
    return licences.withColumn("licences", F.when(F.size("licences") > 1, F.array_remove("licences", OTHERWISE)).otherwise(F.col("licences")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states, for documents with a known licence sentence."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
