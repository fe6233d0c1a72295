"""Tests for license detection. The documents and copyright holders are fictional."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from sitegauge.llm import license_templates, queries
from sitegauge.llm.licenses import scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    SENTENCE,
    collect_by_id,
    make_documents_df,
    get_physical_plan,
    read_table_rows,
)


def as_source_file(license_text):
    paragraphs = [textwrap.fill(part, 60) for part in license_text.split("\n\n")]
    header = "\n\n".join(["Copyright (c) 2019 Example Widgets", *paragraphs])
    return (
        "/*\n"
        + textwrap.indent(header, " * ", lambda _: True)
        + f"\n */\n\n{SENTENCE * 30}"
    )


CASES = [
    (license_templates.MIT, "MIT"),
    (license_templates.MIT.upper().replace("SOFTWARE IS", "PROGRAM IS"), "MIT"),
    (license_templates.BSD_2_CLAUSE, "BSD-2-Clause"),
    (
        f"© 2001 Ann. All rights reserved.\n\n{license_templates.BSD_3_CLAUSE}",
        "BSD-3-Clause",
    ),
    (as_source_file(license_templates.ISC), "ISC"),
    (as_source_file(license_templates.APACHE_HEADER), "Apache-2.0"),
    (f"{LONG_TEXT}\nLicensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    (
        f"{SENTENCE}\r\n© 2020 Example Ltd. Released under the MIT licence.\r\n{SENTENCE}",
        "MIT",
    ),
    ("Distributed under the GNU General Public License, version 2", "GPL-2.0"),
    (f"{SENTENCE}. Released under the MIT License. {SENTENCE}.", "MIT"),
    (
        f"{SENTENCE}! Licensed under the Apache\nLicense, Version 2.0. {SENTENCE}",
        "Apache-2.0",
    ),
    (
        "Home | About us | Licensed under CC BY-SA 4.0 | Contact the editors",
        "CC-BY-SA-4.0",
    ),
    ("# SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1"),
    ("This work is licensed under the Example Company License.", None),
    ("This project is released under the terms of the EULA.", None),
    ("This project is released under the terms of the Eclipse License.", None),
    ("This work is licensed under CC BY-NC 3.0.", None),
    ("Not licensed under the MIT License.", None),
    ("This work isn't licensed under the GNU General Public License, version 3", None),
    ("SPDX-License-Identifier: CC-BY-NC-SA-2.5", None),
    (license_templates.APACHE_HEADER.replace("2.0", "1.1"), None),
    ("She studied at MIT and holds a license to drive.", None),
]


def test_classifies_license_texts_headers_and_notices(spark):
    rows = (
        scan_licenses(make_documents_df(spark, [text for text, _ in CASES]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license for row in rows] == [expected for _, expected in CASES]
    assert "LicenseRef-All-Rights-Reserved" in [
        match.license for match in rows[3].matches
    ]


def test_detects_standalone_and_embedded_license_texts(spark):
    texts = license_templates.load_license_texts() | {
        "MIT": license_templates.MIT,
        "ISC": license_templates.ISC,
        "BSD-2-Clause": license_templates.BSD_2_CLAUSE,
        "BSD-3-Clause": license_templates.BSD_3_CLAUSE,
    }
    embedded = [
        f"{LONG_TEXT[:90_000]}\n\n{text}\n\n{SENTENCE}" for text in texts.values()
    ]
    rows = (
        scan_licenses(make_documents_df(spark, [*texts.values(), *embedded]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.license, row.dice) for row in rows] == [
        (name, 1) for name in texts
    ] * 2


@pytest.mark.parametrize(("min_dice", "passages"), [(0.5, 1), (0.8, 1), (0.8, 5)])
def test_size_filtering_matches_brute_force(spark, min_dice, passages):
    rng = random.Random(1)

    def generate_phrase():
        return " ".join(
            rng.choices(["red", "green", "blue", "black"], k=rng.randint(1, 16))
        )

    def bigrams(text):
        return set(pairwise(re.findall("[a-z]+", text)))

    def dice(a, b):
        return (
            2 * len(bigrams(a) & bigrams(b)) / max(1, len(bigrams(a)) + len(bigrams(b)))
        )

    def find_matches(text):
        best = {}
        for passage in [
            text,
            *text.split("\n\n"),
            *text.split("\n"),
            *text.split(". "),
        ]:
            neg_dice, name = min(
                (-dice(passage, body), name) for name, body in templates.items()
            )
            if -neg_dice >= min_dice:
                scores = (len(bigrams(passage) & bigrams(templates[name])), -neg_dice)
                best[name] = tuple(map(max, scores, best.get(name, scores)))
        return [
            (name, best[name][1])
            for name in sorted(best, key=lambda n: (-best[n][0], n))
        ]

    def generate_document():
        return "".join(
            rng.choice(["\n\n", "\n", ". "]) + generate_phrase()
            for _ in range(passages)
        )

    templates = {f"L{index}": generate_phrase() for index in range(8)}
    texts = [generate_document() for _ in range(200)]
    expected = [
        (*(matches[0] if matches else (None, 0.0)), matches)
        for matches in map(find_matches, texts)
    ]
    result_df = scan_licenses(
        make_documents_df(spark, texts), list(templates.items()), min_dice
    )
    assert [row[1:] for row in result_df.orderBy("doc_id").collect()] == expected


def test_finds_match_sharing_only_one_of_the_longest_bigrams(spark):
    templates = [("Short", "extraordinarily longwinded a b c d e")]
    result_df = scan_licenses(
        make_documents_df(spark, ["a b c d e", "b c d e"]), templates
    )
    assert collect_by_id(result_df, "dice") == {0: 0.8, 1: 0.0}


def test_detects_document_notices_without_python_udfs(spark, medium_data):
    result_df = queries.document_licenses(spark, medium_data)
    license_by_id = collect_by_id(result_df, "license")
    for row in read_table_rows(medium_data, "documents"):
        has_notice = "icense" in row["text"] or "rights reserved" in row["text"]
        assert (license_by_id[row["doc_id"]] is not None) == has_notice
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "NestedLoop")
    )


def test_handles_edge_case_rows_and_empty_inputs(spark, odd_documents):
    rows = scan_licenses(odd_documents).collect()
    assert sorted(row.doc_id or 0 for row in rows) == list(range(8))
    assert all(row[1:] == (None, 0.0, []) for row in rows)
    assert scan_licenses(odd_documents.limit(0)).count() == 0
    assert collect_by_id(
        scan_licenses(make_documents_df(spark, [SENTENCE]), templates=[]), "dice"
    ) == {0: 0.0}
