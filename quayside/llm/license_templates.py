"""Standard notices and short texts of common public licenses, keyed by SPDX identifier."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_notices(*names: str) -> list[str]:
    prefixes = ("Licensed under", "Released under", "This work is licensed under")
    return [f"{prefix} {name}" for name in names for prefix in prefixes]


def _gnu_templates(variant: str, version: str) -> list[str]:
    name = f"the GNU {variant} Public License"
    header = f"""This program is free software: you can redistribute it and/or modify it under the
    terms of {name} as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version."""
    return [header, *_build_notices(f"{name}, version {version}")]


def _creative_commons_templates(terms: str) -> list[str]:
    full_name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
    return _build_notices(
        f"CC {terms} 4.0", f"a Creative Commons {full_name} 4.0 International License"
    )


_LICENSE_TEXTS = {
    "MIT": [_MIT, *_build_notices("the MIT License")],
    "ISC": [_ISC, *_build_notices("the ISC License")],
    "Apache-2.0": [_APACHE, *_build_notices("the Apache License, Version 2.0")],
    "MPL-2.0": [_MOZILLA, *_build_notices("the Mozilla Public License, Version 2.0")],
    "Unlicense": [_UNLICENSE],
    "BSD-2-Clause": [
        f"{_BSD_TERMS} {_BSD_DISCLAIMER}",
        *_build_notices("the BSD 2-Clause License"),
    ],
    "BSD-3-Clause": [
        f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        *_build_notices("the BSD 3-Clause License"),
    ],
    "GPL-2.0": _gnu_templates("General", "2"),
    "GPL-3.0": _gnu_templates("General", "3"),
    "LGPL-2.1": _gnu_templates("Lesser General", "2.1"),
    "LGPL-3.0": _gnu_templates("Lesser General", "3"),
    "AGPL-3.0": _gnu_templates("Affero General", "3"),
    "CC0-1.0": _build_notices("CC0 1.0 Universal"),
    **{
        f"CC-{terms}-4.0": _creative_commons_templates(terms)
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    },
}

TEMPLATES = {
    **{
        name: [*texts, f"SPDX-License-Identifier: {name}"]
        for name, texts in _LICENSE_TEXTS.items()
    },
    ALL_RIGHTS_RESERVED: [
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ],
}
