"""Templates for common licenses: standard headers, grant clauses and one-line notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One text variant of a license. A match must include every word in ``essential``."""

    license_id: str
    text: str
    essential: str


# Published license texts, without their copyright lines.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

# Maps SPDX identifiers to the names and versions used in notices.
_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": [
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, Version 2.0",
    ],
    "CC0-1.0": ["CC0 1.0"],
    "Unlicense": ["the Unlicense"],
}
_GNU_LICENSES = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["3.0", "4.0"]


def _build_license_names() -> dict[str, list[str]]:
    names = dict(_NAMES)
    for license_id, variant, version in _GNU_LICENSES:
        names[license_id] = [
            f"the GNU {variant} Public License{prefix}{version}"
            for prefix in (", version ", " v")
        ]
    for variant in _CC_KINDS:
        full_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version in _CC_VERSIONS:
            names[f"CC-{variant}-{version}"] = [
                f"CC {variant} {version}",
                f"a Creative Commons {full_name} {version}",
            ]
    return names


def build_standard_templates() -> list[Template]:
    templates = [
        Template("MIT", _MIT_GRANT, "granted free sell"),
        Template("ISC", _ISC_GRANT, "granted any purpose"),
        Template("BSD-2-Clause", _BSD_GRANT, "permitted retain reproduce"),
        Template(
            "BSD-3-Clause",
            f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}",
            "permitted retain reproduce endorse",
        ),
        Template("Apache-2.0", _APACHE_HEADER, "Apache 2.0"),
        Template("MPL-2.0", _MPL_HEADER, "Mozilla 2.0"),
        Template("Unlicense", _UNLICENSE_GRANT, "unencumbered public domain"),
        Template("All-Rights-Reserved", "All rights reserved", "All rights reserved"),
    ]
    for license_id, variant, version in _GNU_LICENSES:
        templates.append(
            Template(
                license_id,
                _GNU_HEADER.format(variant, version),
                f"GNU {variant} {version}",
            )
        )
    for license_id, names in _build_license_names().items():
        templates.append(
            Template(
                license_id,
                f"SPDX-License-Identifier: {license_id}",
                f"SPDX {license_id}",
            )
        )
        for name in names:
            essential = name.removeprefix("the ").removeprefix("a ")
            templates.append(
                Template(license_id, f"licensed under {name}", f"under {essential}")
            )
    return templates
