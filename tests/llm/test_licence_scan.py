import textwrap

from quaydesk.llm.licence_rules import RULES, build_notice_rule
from quaydesk.llm.licence_scan import scan_licences
from tests.llm.corpora import to_multiset, create_df, make_document_rows

BSD_CLAUSES = [
    step[0]
    for step in next(rule for rule in RULES if rule.licence == "BSD-3-Clause").steps
]
MIT = [step[0] for step in next(rule for rule in RULES if rule.licence == "MIT").steps]
[[ISC]] = next(rule for rule in RULES if rule.licence == "ISC").steps


def format_as_comment(*paragraphs):
    return "\n#\n".join(
        textwrap.fill(text, 60, initial_indent="# ", subsequent_indent="# ")
        for text in paragraphs
    )


# The copyright holders and works in these notices are fictional.
CASES = {
    "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore prose.": [
        "Apache-2.0"
    ],
    'Copyright 2031 Quill Works\nLicensed under the Apache License,\nVersion 2.0 (the "License");\nyou may': [
        "Apache-2.0"
    ],
    "a line without a stop\nReleased under the MIT License\nand another": ["MIT"],
    "First. THIS PROJECT IS  LICENSED UNDER THE TERMS OF THE MIT LICENCE! Last.": [
        "MIT"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Distributed under GPLv2 or later.": ["GPL-2.0"],
    "Available under the LGPL v2.1.": ["LGPL-2.1"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Text is available under a Creative Commons Attribution 4.0 International License.": [
        "CC-BY-4.0"
    ],
    "/* SPDX-License-Identifier: GPL-2.0-only */\nint main;": ["GPL-2.0"],
    "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND Zlib\nfn main": [
        "Apache-2.0",
        "MIT",
        "Zlib",
    ],
    "# SPDX-License-Identifier: GPL-2.0+ WITH Bison-exception-2.2": ["GPL-2.0"],
    "---\ntitle: Quill\nlicense: cc-by-sa-4.0\n---": ["CC-BY-SA-4.0"],
    '{\n  "name": "quill",\n  "license": "ISC",\n  "main": "index.js"\n}': ["ISC"],
    '[package]\nlicense = "MIT OR Apache-2.0"': ["Apache-2.0", "MIT"],
    "      GNU LESSER GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\nEveryone is": [
        "LGPL-3.0"
    ],
    "      Apache License\n   Version 2.0, January 2004\n\nTERMS AND CONDITIONS": [
        "Apache-2.0"
    ],
    format_as_comment("Copyright 2031 Quill Works", f"{ISC}."): ["ISC"],
    "This Source Code Form is subject to the terms of the Mozilla Public\r\nLicense, v. 2.0. If a copy": [
        "MPL-2.0"
    ],
    "© 2031 Quill Works, all rights reserved": ["All-Rights-Reserved"],
    "All rights reserved. Released under the MIT License. Licensed under CC BY-NC 4.0. Released under MIT.": [
        "CC-BY-NC-4.0",
        "MIT",
        "All-Rights-Reserved",
    ],
    format_as_comment("Copyright (c) 2031 Quill Works", f"{MIT[0]}:", f"{MIT[1]}."): [
        "MIT"
    ],
    format_as_comment(
        f"{BSD_CLAUSES[0]}:", f"1. {BSD_CLAUSES[1]}.", f"2. {BSD_CLAUSES[2]}."
    ): ["BSD-2-Clause"],
    format_as_comment(
        *BSD_CLAUSES[:3], BSD_CLAUSES[3].replace("the copyright holder", "Quill Works")
    ): ["BSD-3-Clause"],
    "Filler sentence. " * 20_000 + "Released under the MIT License.": ["MIT"],
    format_as_comment(BSD_CLAUSES[0], BSD_CLAUSES[2], BSD_CLAUSES[1]): [],
    format_as_comment(MIT[0], "One.", "Two.", "Three.", MIT[1]): [],
    "This work is not licensed under the MIT License.": [],
    "We discussed whether the MIT License is better. Not all rights reserved by them were used.": [],
    "Licensed under the Apache License, Version 2.1.": [],
    "MIT or ISC. Which licence is shorter?": [],
    "Driving licence: MIT campus only\nlicense: ask us": [],
    "": [],
    None: [],
}


def test_detects_licence_declarations_and_ignores_mentions(spark):
    results = (
        scan_licences(create_df(spark, make_document_rows(list(CASES))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licences for row in results] == list(CASES.values())
    assert [row.licence for row in results] == [
        licences[0] if licences else None for licences in CASES.values()
    ]
    assert {(row.licence, row.category) for row in results} <= {
        (None, None),
        *((r.licence, r.category) for r in RULES),
    }


def test_each_rule_matches_every_variant_of_its_final_sentence(spark):
    cases = [
        (
            ".\n".join([*(step[0] for step in rule.steps[:-1]), final_sentence]),
            [rule.licence],
        )
        for rule in RULES
        for final_sentence in rule.steps[-1]
    ]
    results = (
        scan_licences(create_df(spark, make_document_rows([text for text, _ in cases])))
        .orderBy("doc_id")
        .collect()
    )
    assert [(text, row.licences) for (text, _), row in zip(cases, results)] == cases


def test_custom_rules_match_without_builtin_keywords(spark):
    rules = [
        build_notice_rule("House", "restricted", "For staff only", "Do not copy", gap=0)
    ]
    docs = create_df(
        spark,
        make_document_rows(
            ["For staff only. Do not copy!", "Do not copy! For staff only."]
        ),
    )
    assert to_multiset(
        scan_licences(docs, rules).select("doc_id", "licence")
    ) == to_multiset([(0, "House"), (1, None)])


def test_edge_case_rows_have_no_licence_and_scan_avoids_shuffles_and_python_udfs(
    docs, rows
):
    result_df = scan_licences(docs)
    assert to_multiset(result_df.select("doc_id", "licence")) == to_multiset(
        (row[0], None) for row in rows
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
