"""Licence recognition against plain Python, and rules of several sentences."""

import re
import textwrap
from collections import Counter

import pytest

from lakeshelf.llm.licences import SENTENCES, document_licences, scan_licences
from lakeshelf.plans.inputs import read_table


def test_documents(spark, medium_dir):
    plain = {" ".join(re.findall(r"[^\W_]+", s.lower())): i for i, s in SENTENCES.items()}
    want = {}
    for row in read_table(spark, medium_dir, "documents").collect():
        parts = re.split(r"(?<=[.!?])[ \t]+|[\n-\r]+", row["text"])
        if found := [plain[n] for n in (" ".join(re.findall(r"[^\W_]+", p.lower())) for p in parts) if n in plain]:
            want[row["doc_id"]] = found
    got = {r["doc_id"]: r for r in document_licences(spark, medium_dir).collect()}
    assert {d: r["sentences"] for d, r in got.items()} == want
    assert len(Counter(x for r in got.values() for x in r["licences"])) >= 4


def test_rules_and_odd_rows(spark):
    notice, terms = SENTENCES["apache-2.0-notice-long"], SENTENCES["apache-2.0-compliance"]
    rows = [(1, f"Intro.  {notice.upper()}\n{terms} More."), (2, f"{terms} {notice}"), (3, None), (4, ""), (5, "RELEASED under   the mit-license!\nall rights reserved"),
            (6, "Released under the MIT License. " * 3), (7, "The MIT License is not named here.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, sentences string")
    got = {r["doc_id"]: (r["licences"], len(r["sentences"])) for r in scan_licences(docs).collect()}
    assert got == {1: (["Apache-2.0"], 2), 2: ([], 2), 5: (["MIT"], 2), 6: (["MIT"], 3)}
    assert scan_licences(docs.limit(0)).collect() == []


def test_rights_reserved_beside_a_licence(spark):
    docs = spark.createDataFrame([(None, "Copyright Example. All rights reserved.\n\n" + "\n".join(parts)) for parts in (NOTICES["BSD-3-Clause"], [])] * 2, "doc_id long, text string")
    assert sorted(r["licences"] for r in scan_licences(docs).collect()) == [["BSD-3-Clause"]] * 2 + [["Proprietary"]] * 2


WARRANTY = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.'
BSD = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
       "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
       "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."]
GNU = "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
NOTICES = {
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.', "You may obtain a copy of the License at"],
    "MIT": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "BSD-2-Clause": [*BSD, WARRANTY],
    "BSD-3-Clause": [*BSD, "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", WARRANTY],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "GPL-3.0-or-later": [GNU.format("This program", "General", 3)],
    "GPL-2.0-or-later": [GNU.format("Example", "General", 2).replace("software:", "software;").replace("Foundation,", "Foundation;")],
    "LGPL-2.1-or-later": [GNU.format("This library", "Lesser General", 2.1)],
    "AGPL-3.0-or-later": [GNU.format("This program", "Affero General", 3)],
    "CC-BY-SA-4.0": ["This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."],
}


@pytest.mark.parametrize("layout", ["one line", "wrapped", "comment"])
def test_standard_notices(spark, layout):
    def laid_out(parts):
        if layout == "one line":
            return "Example 1.0, a tool. " + " ".join(parts) + " More text follows."
        lines = "\n\n".join(textwrap.fill(p, 60) for p in ["Example 1.0, a tool", *parts, "More text follows"])
        return lines if layout == "wrapped" else textwrap.indent(lines, " * ", lambda line: True).replace("\n", "\r\n")

    docs = spark.createDataFrame([(i, laid_out(parts)) for i, parts in enumerate(NOTICES.values())], "doc_id long, text string")
    got = {r["doc_id"]: r["licences"] for r in scan_licences(docs).collect()}
    assert got == {i: [name] for i, name in enumerate(NOTICES)}
