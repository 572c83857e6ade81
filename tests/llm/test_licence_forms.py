"""Licence texts with names, indents and identifiers.  The holders and works are made up for the tests."""

from velomart.llm.licences import SENTENCES, find_licences

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
NAMED = "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
AGPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
CC0 = "To the extent possible under law, Jane Example has waived all copyright and related or neighboring rights to The Example Tables."


def test_names_indents_and_identifiers(spark):
    indented = "\n".join(" " * 400 + word for word in LGPL.split())
    texts = {
        "BSD-2-Clause": [BSD],
        "BSD-3-Clause": [BSD + NAMED],
        "LGPL-2.1-or-later": [LGPL, indented],
        "AGPL-3.0-or-later": [AGPL],
        "CC0-1.0": [CC0],
        "MIT": ["# SPDX-License-Identifier: MIT\nimport os\n", "/* SPDX-License-Identifier: mit */"],
    }
    rows = [(f"{licence} {i}", text) for licence, said in texts.items() for i, text in enumerate(said)]
    rows += [("none", "The words SPDX-License-Identifier: Unheard-Of name no known licence."), ("none", None)]
    found = {r["doc_id"]: r["licences"] for r in find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == {name: [name.split()[0]] for name, _ in rows if name != "none"}
    assert len(set(SENTENCES.values())) == len(SENTENCES)
