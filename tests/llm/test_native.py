"""Leaks, licences and quotations.  All messages and questions are made up for the tests."""

import textwrap

from velomart.llm import licences, quotations, template_leaks

ITEM = "Yesterday Anna bought 12 apples for 3 dollars and then Anna gave 5 of the 12 apples to her friend Peter in Berlin"
CHANGED = "Yesterday Maria bought 30 apples for 7 dollars and then Maria gave 9 of the 30 apples to her friend Jonas in Paris"


def test_a_question_is_found_with_its_values_changed(spark):
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short")], "item_id long, text string")
    rows = [(1, f"so it goes {ITEM} and on"), (2, f"well {CHANGED} indeed"), (3, "nothing of the kind " * 20), (4, None), (None, ITEM), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["changed_values"] for r in template_leaks.benchmark_leaks(docs, benchmark).collect()}
    assert set(found) == {1, 2, None} and found[1] == 0 and found[2] > 5
    left = template_leaks.without_leaks(docs, benchmark)
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 4, 4] and left.columns == docs.columns
    assert template_leaks.benchmark_leaks(docs.limit(0), benchmark).count() == 0


def leaks(spark, items, texts):
    """Pairs of item and document, both by place in their list."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r["item_id"], r["doc_id"]) for r in template_leaks.benchmark_leaks(docs, benchmark).collect()}


def test_short_and_renamed_questions_are_found_at_every_position(spark):
    items = [
        "What is the largest planet in our solar system?",
        "Who painted the Mona Lisa?",
        "Tom has 5 apples and 3 pears. Tom eats 2 pears. How many pears are left?",
    ]
    said = [items[0], items[1], items[2].replace("Tom", "Anna")]
    texts = [f"{'word ' * before}{text} more words" for text in said for before in range(5)]
    assert leaks(spark, items, texts) == {(place // 5, place) for place in range(15)}


def test_numbers_and_stock_phrases_alone_are_no_leak(spark):
    numbers = "Find the median of 3, 7, 8, 5, 12, 14, 21, 13, 18, 2, 9"
    phrase = "please read the following text with care and then"
    long_item = f"{phrase} say why a red fox by the old mill ran from the small dog that the miller had kept in his barn since the flood"
    scattered = f"{phrase} tell us how a blue bird on the new roof flew over the large cat which the baker has seen near his shop before the storm"
    prices = "Prices of 31, 45, 52, 67, 71, 88, 93, 104, 115, 126, 137, 148"
    changed = "Find the median of 4, 6, 1, 15, 22, 34, 41, 53, 68, 72, 99"
    assert leaks(spark, [numbers, long_item], [prices, scattered, numbers, changed, long_item]) == {(0, 2), (0, 3), (1, 4)}


def test_rules_need_their_sentences_in_order(spark):
    said = licences.SENTENCES
    bsd = [said[name].capitalize() for name in ("bsd-grant", "bsd-source", "bsd-binary")]
    rows = [
        (1, "Some prose without an end\nLicensed under the Apache License, Version 2.0."),
        (2, ":\n* ".join(bsd) + "."),
        (3, ". ".join(reversed(bsd)) + "."),
        (4, ". ".join([*bsd, said["bsd-no-endorsement"]]) + "."),
        (5, "We talk about software and a license."),
        (6, None),
        (7, "Released under the MIT License. Licensed under CC BY-NC 4.0."),
    ]
    found = {r["doc_id"]: r["licences"] for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["BSD-2-Clause"], 4: ["BSD-3-Clause"], 7: ["CC-BY-NC-4.0", "MIT"]}


def test_replies_follow_what_they_quote(spark):
    rows = [
        (1, "Hello all\nhow are you"),
        (2, "> Hello all\n> how are you\nfine"),
        (3, "On Monday, Ann wrote:\n>> Hello all\n>> how are you\n> fine\ngood to hear"),
        (4, "> fine\nwhy?"),
        (5, None),
        (6, "> words nobody wrote\nhm"),
        (7, "> > > Hello all\n> > > how are you\n> > fine\n> good to hear\nyes"),
        (7, None),
        (None, "lost"),
    ]
    found = quotations.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {(r["message_id"], r["conversation_id"], r["depth"], r["text"]) for r in found} == {
        (1, 1, 0, "Hello all\nhow are you"), (2, 1, 1, "fine"), (3, 1, 2, "good to hear"), (4, 1, 2, "why?"),
        (5, 5, 0, ""), (6, 6, 0, "hm"), (7, 1, 3, "yes"),
    }


def parents(spark, texts):
    """The parent of each message, numbered from 1."""
    rows = spark.createDataFrame(list(enumerate(texts, 1)), "message_id long, text string")
    return {r["message_id"]: r["parent_id"] for r in quotations.reply_links(rows).collect()}


def test_replies_to_repeated_words_stay_in_their_conversation(spark):
    texts = ["Red or blue?", "> Red or blue?\nThanks", "Tea or milk?", "> Tea or milk?\nThanks", "> Tea or milk?\nNeither"]
    texts += ["> > Red or blue?\n> Thanks\nSure", "> Thanks\nFine", "> > > Red or blue?\n> > Thanks\n> Sure\nBye", "> > Thanks\n> Sure\nOh"]
    assert parents(spark, texts) == {1: None, 2: 1, 3: None, 4: 3, 5: 3, 6: 2, 7: 4, 8: 6, 9: 6}


def test_parts_of_a_message_can_be_quoted(spark):
    first = "Hi all,\n\nThe bridge is closed. We take\nthe ferry at nine.\n\nWho brings the bread?"
    texts = [first, "> Who brings the bread?\nI do", "> The bridge is closed.\nOh\n> Who brings the bread?\nNot me", "> the ferry at nine.\nToo early"]
    texts += ["> Hi all,\n> nobody wrote this line\n> nor did anyone write that one\n> and here is a third\n> and a fourth of them\nhm"]
    assert parents(spark, texts) == {1: None, 2: 1, 3: 1, 4: 1, 5: None}


FREE = (
    "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
    " the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
)
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
    " documentation and/or other materials provided with the distribution.",
]
#: Notices as their licences publish them, by paragraph.
NOTICES = {
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this"
        " file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ],
    "MIT": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the'
        ' "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,'
        " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to"
        " the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF'
        " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the"
        " above copyright notice and this permission notice appear in all copies."
    ],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    ],
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": [
        *BSD,
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this"
        " software without specific prior written permission.",
    ],
    "GPL-2.0-or-later": [FREE.format(";", ";", 2)],
    "GPL-3.0-or-later": [FREE.format(":", ",", 3)],
    "CC-BY-4.0": ["This work is licensed under CC BY 4.0. To view a copy of this license, visit https://creativecommons.org/licenses/by/4.0/"],
    "CC-BY-ND-4.0": ["This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def test_published_notices_are_recognised_plain_and_as_comments(spark):
    rows = []
    for name, paragraphs in NOTICES.items():
        lines = "\n\n".join(textwrap.fill(paragraph, 70) for paragraph in paragraphs).split("\n")
        rows += [(f"{name} {mark}", "\n".join(mark + line for line in lines) + "\n\ncode()") for mark in ("", "// ", "# ", " * ", "-- ")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r["doc_id"]: r["licences"] for r in found} == {doc_id: [doc_id.split(" ")[0]] for doc_id, _ in rows}
