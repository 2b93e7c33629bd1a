"""Templates for common license notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One variant of a license notice.

    Licenses in the same ``family`` share most of their wording, so only the best match is reported.
    ``terms`` is the category of reuse that the license allows.
    """

    license: str
    family: str
    terms: str
    text: str


# Ordered from least to most restrictive.
TERMS = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

_NOTICE_PREFIXES = ("licensed under", "released under", "distributed under")
# Maps each Creative Commons version to the suffix of its full license name.
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def _build_notice_templates(
    spdx_id: str, family: str, terms: str, names: list[str], *texts: str
) -> list[Template]:
    declarations = (f"{prefix} {name}" for name in names for prefix in _NOTICE_PREFIXES)
    tag = f"SPDX-License-Identifier: {spdx_id}"
    return [
        Template(spdx_id, family, terms, text) for text in (tag, *declarations, *texts)
    ]


def _build_gnu_templates(spdx_id: str, name: str, version: str) -> list[Template]:
    header = (
        f"under the terms of the GNU {name} as published by the Free Software Foundation, "
        f"either version {version} of the License"
    )
    return _build_notice_templates(
        spdx_id, "GNU", "copyleft", [f"the GNU {name}, version {version}"], header
    )


def _build_cc_templates(code: str, name: str, terms: str) -> list[Template]:
    templates = []
    for version, suffix in _CC_VERSIONS.items():
        names = [
            f"CC {code} {version}",
            f"a Creative Commons {name} {version} {suffix} License",
        ]
        footer = f"available under the Creative Commons {name} License {version}"
        templates += _build_notice_templates(
            f"CC-{code}-{version}", "CC", terms, names, footer
        )
    return templates


# SPDX identifiers, common license names, and excerpts from the standard notices.
TEMPLATES = (
    *_build_notice_templates(
        "MIT",
        "MIT",
        "permissive",
        ["the MIT License"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    *_build_notice_templates(
        "Apache-2.0", "Apache", "permissive", ["the Apache License, Version 2.0"]
    ),
    *_build_notice_templates(
        "BSD-2-Clause",
        "BSD",
        "permissive",
        ["the BSD 2-Clause License"],
        "other materials provided with the distribution. This software is provided by",
    ),
    *_build_notice_templates(
        "BSD-3-Clause",
        "BSD",
        "permissive",
        ["the BSD 3-Clause License"],
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    *_build_notice_templates(
        "ISC",
        "ISC",
        "permissive",
        ["the ISC License"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    *_build_notice_templates(
        "MPL-2.0",
        "MPL",
        "copyleft",
        ["the Mozilla Public License 2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    *_build_gnu_templates("GPL-2.0", "General Public License", "2"),
    *_build_gnu_templates("GPL-3.0", "General Public License", "3"),
    *_build_gnu_templates("LGPL-2.1", "Lesser General Public License", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "Lesser General Public License", "3"),
    *_build_gnu_templates("AGPL-3.0", "Affero General Public License", "3"),
    *_build_cc_templates("BY", "Attribution", "permissive"),
    *_build_cc_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_cc_templates("BY-ND", "Attribution-NoDerivatives", "restricted"),
    *_build_cc_templates("BY-NC", "Attribution-NonCommercial", "restricted"),
    *_build_cc_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    *_build_cc_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    *_build_notice_templates("CC0-1.0", "CC0", "public-domain", ["CC0 1.0"]),
    *_build_notice_templates(
        "Unlicense",
        "Unlicense",
        "public-domain",
        [],
        "This is free and unencumbered software released into the public domain",
    ),
    Template("All-Rights-Reserved", "Reserved", "proprietary", "All rights reserved"),
)
