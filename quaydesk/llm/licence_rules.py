"""Standard licence notice text and the ordered detection rules built from it."""

from dataclasses import dataclass
from itertools import product

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PUBLIC_DOMAIN = "public_domain"
RESERVED = "reserved"


@dataclass(frozen=True)
class Rule:
    """Matches a licence if a sentence from each of the ``steps`` occurs, in order, at most ``gap`` sentences apart."""

    licence: str
    category: str
    steps: tuple[tuple[str, ...], ...]
    gap: int = 0


def build_notice_rule(
    licence: str, category: str, *sentences: str, gap: int = 2
) -> Rule:
    """Build a rule that matches the sentences of a standard licence notice in order."""
    return Rule(licence, category, tuple((sentence,) for sentence in sentences), gap)


def build_statement_rules(licence: str, category: str, *aliases: str) -> list[Rule]:
    """Build rules that match a "Licensed under ..." statement for a licence or its aliases, and its SPDX tag."""
    sentences = tuple(f"Licensed under {name}" for name in (licence, *aliases))
    spdx_ids = (licence, f"{licence}-only", f"{licence}-or-later")
    return [
        Rule(licence, category, (sentences,)),
        Rule(licence, category, (("SPDX-License-Identifier",), spdx_ids)),
    ]


def _build_gnu_rules(
    short_name: str, title: str, version: str, release_date: str
) -> list[Rule]:
    licence = f"{short_name}-{version}"
    short_version = version.removesuffix(".0")
    name_variants = product(
        (title, f"GNU {title}", short_name, f"GNU {short_name}"),
        ("", " only", " or later"),
    )
    terms = f"you can redistribute it and/or modify it under the terms of the GNU {title} as published by the "
    terms += "Free Software Foundation"
    version_clause = f"either version {short_version} of the License, or (at your option) any later version"
    return [
        build_notice_rule(
            licence,
            COPYLEFT,
            f"GNU {title}",
            f"Version {short_version}, {release_date}",
            gap=0,
        ),
        build_notice_rule(licence, COPYLEFT, f"{terms}, {version_clause}"),
        build_notice_rule(licence, COPYLEFT, terms, version_clause, gap=0),
        *build_statement_rules(
            licence,
            COPYLEFT,
            *(f"{name} {short_version}{suffix}" for name, suffix in name_variants),
        ),
    ]


def _build_creative_commons_rules(code: str, title: str, category: str) -> list[Rule]:
    rules = []
    for version, jurisdiction in (("4.0", "International"), ("3.0", "Unported")):
        name = f"Creative Commons {title} {version}"
        rules += build_statement_rules(
            f"CC-{code}-{version}", category, name, f"{name} {jurisdiction}"
        )
    return rules


# The clauses of the BSD licences, and the grant and condition of the MIT licence.
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission",
)
_MIT_CLAUSES = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
    "and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the Software",
)

# The grant that the ISC and zero-clause BSD licences share, the condition of the ISC licence, and the grant and first
# restriction of the zlib licence.
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted"
)
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies"
_ZLIB_CLAUSES = (
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
    "alter it and redistribute it freely, subject to the following restrictions",
    "The origin of this software must not be misrepresented",
)

# Rules are in priority order: stricter terms first, and longer notices before any they contain. "All rights reserved"
# comes last because it also opens many permissive notices. Licences are named by their SPDX identifiers.
RULES = (
    *_build_creative_commons_rules(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED
    ),
    *_build_creative_commons_rules(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED
    ),
    *_build_creative_commons_rules("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    *_build_creative_commons_rules("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    *_build_gnu_rules(
        "AGPL", "Affero General Public License", "3.0", "19 November 2007"
    ),
    *_build_gnu_rules("GPL", "General Public License", "3.0", "29 June 2007"),
    *_build_gnu_rules("GPL", "General Public License", "2.0", "June 1991"),
    *_build_gnu_rules("LGPL", "Lesser General Public License", "3.0", "29 June 2007"),
    *_build_gnu_rules("LGPL", "Lesser General Public License", "2.1", "February 1999"),
    *_build_creative_commons_rules("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    build_notice_rule(
        "MPL-2.0",
        COPYLEFT,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    *build_statement_rules("MPL-2.0", COPYLEFT, "Mozilla Public License 2.0"),
    *build_statement_rules("EPL-2.0", COPYLEFT, "Eclipse Public License 2.0"),
    build_notice_rule(
        "Apache-2.0", PERMISSIVE, "Apache License", "Version 2.0, January 2004", gap=0
    ),
    *build_statement_rules("Apache-2.0", PERMISSIVE, "Apache Software License 2.0"),
    build_notice_rule("BSD-3-Clause", PERMISSIVE, *_BSD_CLAUSES),
    *build_statement_rules(
        "BSD-3-Clause", PERMISSIVE, "3-Clause BSD License", "New BSD License"
    ),
    build_notice_rule("BSD-2-Clause", PERMISSIVE, *_BSD_CLAUSES[:3]),
    *build_statement_rules(
        "BSD-2-Clause", PERMISSIVE, "2-Clause BSD License", "Simplified BSD License"
    ),
    build_notice_rule("MIT", PERMISSIVE, *_MIT_CLAUSES),
    *build_statement_rules("MIT", PERMISSIVE),
    build_notice_rule("ISC", PERMISSIVE, f"{_ISC_GRANT}, {_ISC_CONDITION}"),
    *build_statement_rules("ISC", PERMISSIVE),
    build_notice_rule("0BSD", PERMISSIVE, _ISC_GRANT),
    *build_statement_rules("0BSD", PERMISSIVE, "Zero-Clause BSD License"),
    build_notice_rule("Zlib", PERMISSIVE, *_ZLIB_CLAUSES),
    *build_statement_rules("Zlib", PERMISSIVE),
    *build_statement_rules("BSL-1.0", PERMISSIVE, "Boost Software License 1.0"),
    *_build_creative_commons_rules("BY", "Attribution", PERMISSIVE),
    *build_statement_rules("CC0-1.0", PUBLIC_DOMAIN, "CC0", "CC0 1.0 Universal"),
    build_notice_rule(
        "Unlicense",
        PUBLIC_DOMAIN,
        "This is free and unencumbered software released into the public domain",
    ),
    *build_statement_rules("Unlicense", PUBLIC_DOMAIN),
    build_notice_rule("All-Rights-Reserved", RESERVED, "All rights reserved"),
)
