"""Tests for license detection by sentence sequence. The copyright holders are fictional."""

import re
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from channelmill.llm import licenses, queries
from channelmill.llm.license_rules import RULES, SENTENCE_PATTERNS
from channelmill.llm.licenses import scan_licenses
from tests.llm.corpora import create_corpus_df, edge_case_documents, get_executed_plan
from tests.support import collect_sorted_rows

COPYRIGHT_HEADER = "Copyright (c) 2019 Example Corp.\nAll rights reserved.\n\n"
BSD_GRANT = "Redistribution and use in source and binary forms are permitted on these conditions:\n"
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above\n * copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = (
    "3. Our name may not be used to endorse or promote products derived from this software "
    "without specific prior written permission.\n"
)
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person\n# obtaining a copy. "
)
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU = (
    "You can redistribute it under the terms of the GNU {} Public License as published by the "
    "Free Software Foundation; either version {} of the License, or (at your option) any later "
    "version."
)
APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License");\n// you may not use this file '
    "except in compliance with the License.\n// You may obtain a copy of the License at\n//\n"
    "//     http://www.apache.org/licenses/LICENSE-2.0"
)

LICENSE_CASES = [
    (
        COPYRIGHT_HEADER
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_GRANT, [], "unknown"),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + "It is licensed to you alone. "
        + BSD_BINARY_CLAUSE,
        [],
        "unknown",
    ),
    (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (COPYRIGHT_HEADER + APACHE_NOTICE, ["Apache-2.0"], "permissive"),
    (GNU.format("General", "2"), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser General", "2.1"), ["LGPL-2.1-or-later"], "copyleft"),
    (
        GNU.format("Affero General", "3") + " See the AGPL.",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"], "permissive"),
    (
        "Code: GPLv3. Released under the MIT Licence.",
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Creative Commons Attribution-ShareAlike 3.0 applies",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Photo (CC BY-NC-ND 4.0), map (CC BY)",
        ["CC-BY-NC-ND-4.0", "CC-BY"],
        "non_commercial",
    ),
    ("Dedicated to the public domain under CC0.", ["CC0-1.0"], "public_domain"),
    (
        "word " * 200_000 + "ALL  RIGHTS\nRESERVED",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under the Frobnitz Terms.", [], "unknown"),
    (
        "Er kam mit dem Hund. Her driving licence expired. Apache helicopters.",
        [],
        "none",
    ),
]


def test_detects_license_notices(spark):
    result_df = scan_licenses(
        create_corpus_df(spark, [(n, case[0]) for n, case in enumerate(LICENSE_CASES)])
    )
    assert collect_sorted_rows(result_df.drop("sentence_ids")) == [
        (n, *case[1:]) for n, case in enumerate(LICENSE_CASES)
    ]


def test_detects_short_notices_without_false_positives(spark):
    cases = [
        ("This code is available under Apache-2.0", ["Apache-2.0"], "permissive"),
        ("Provided under the BSD 3-Clause terms", ["BSD-3-Clause"], "permissive"),
        ("Simplified BSD or MIT", ["BSD-2-Clause", "MIT"], "permissive"),
        ("Source is under MPL 2.0", ["MPL-2.0"], "copyleft"),
        ("EPL-2.0 or later", ["EPL-2.0"], "copyleft"),
        ("Offered under MIT or ISC", ["MIT", "ISC"], "permissive"),
        ("CC\nBY-NC 4.0", ["CC-BY-NC-4.0"], "non_commercial"),
        ("photo_cc_by_4.0", ["CC-BY-4.0"], "permissive"),
        ("They studied at Harvard and MIT.", [], "none"),
        ("The site runs on Apache 2.4.", [], "none"),
        ("Sales rose by 4.0 percent. It needs Python 3 or later.", [], "none"),
    ]
    result_df = scan_licenses(
        create_corpus_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    assert collect_sorted_rows(result_df.drop("sentence_ids")) == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def expand_pattern(parsed):
    """Return a sample string for each path through a parsed regex, using one character per class."""

    def expand_node(opcode, value):
        match opcode.name:
            case "LITERAL":
                return [chr(value)]
            case "RANGE":
                return [chr(value[0])]
            case "IN":
                return expand_node(*value[0])
            case "BRANCH":
                return [text for branch in value[1] for text in expand_pattern(branch)]
            case "SUBPATTERN":
                return expand_pattern(value[-1])
            case "MAX_REPEAT":
                return [
                    text * n
                    for text in expand_pattern(value[2])
                    for n in {value[0], value[0] or 1}
                ]
            case "ASSERT_NOT":
                return [""]

    return {
        "".join(texts) for texts in product(*(expand_node(*node) for node in parsed))
    }


def test_cue_prefilter_drops_no_matches_across_word_separators(spark, monkeypatch):
    phrases = expand_pattern(re._parser.parse("|".join(SENTENCE_PATTERNS.values())))
    texts = [
        text.replace(" ", separator)
        for text in sorted(phrases)
        for separator in (" ", "_", "\n * ")
    ]
    docs = create_corpus_df(spark, list(enumerate(texts)))
    with_prefilter = collect_sorted_rows(scan_licenses(docs))
    monkeypatch.setattr(licenses, "_has_cue", lambda text: lit(True))
    without_prefilter = collect_sorted_rows(scan_licenses(docs))
    n_mismatches = sum(
        a != b for a, b in zip(with_prefilter, without_prefilter, strict=True)
    )
    assert n_mismatches == 0, f"{n_mismatches} of {len(texts)} texts differ"


def test_returns_matched_sentence_ids(spark):
    result_df = scan_licenses(
        create_corpus_df(spark, [(1, COPYRIGHT_HEADER + BSD_GRANT + BSD_SOURCE_CLAUSE)])
    ).select("sentence_ids")
    assert collect_sorted_rows(result_df) == [
        (["copyright", "rights_reserved", "bsd_grant", "bsd_source"],)
    ]


def test_rules_reference_only_known_sentence_ids():
    referenced_ids = {
        term.rstrip("?*+") for rule in RULES for term in rule.sequence.split()
    }
    assert referenced_ids <= set(SENTENCE_PATTERNS)


def test_handles_edge_case_documents(spark):
    rows = collect_sorted_rows(
        scan_licenses(create_corpus_df(spark, edge_case_documents())).drop("doc_id")
    )
    assert rows == [([], "none", [])] * len(edge_case_documents())
    assert collect_sorted_rows(scan_licenses(create_corpus_df(spark, []))) == []


def test_query_detects_declared_licenses_without_python_udfs_or_shuffle(
    spark, data_root
):
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Released under the MIT License": "MIT",
        "GNU General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    data_dir = data_root / "sf0.1"
    expected = {
        row["doc_id"]: {
            license_by_notice[notice]
            for notice in license_by_notice
            if notice in " ".join(row["text"].split())
        }
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    }
    result_df = queries.document_licenses(spark, str(data_dir))
    assert {
        doc_id: set(names) for doc_id, names, _, _ in collect_sorted_rows(result_df)
    } == expected
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Exchange", get_executed_plan(result_df)
    )
