"""Text templates for common licenses and their standard notices, keyed by SPDX identifier."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT = f"""{_MIT_GRANT}

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE_NOTICE_START = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

# Full names of the Creative Commons license terms, and the scope label used by each version.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_SCOPES = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}


def _build_bsd_templates(n_clauses: int, *conditions: str) -> tuple[str, ...]:
    return *_build_short_notices(f"BSD {n_clauses}-Clause License"), " ".join(
        [*conditions, _BSD_DISCLAIMER]
    )


def _build_gnu_templates(name: str, version: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under the GNU {name}, version {version}.",
        f"""This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU {name} as published by the Free Software Foundation, either version {version} of
        the License, or (at your option) any later version.""",
    )


def _build_creative_commons_templates(code: str, version: str) -> tuple[str, ...]:
    name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
    if version != "4.0":
        name = name.replace("NoDerivatives", "NoDerivs")
    scope = _CREATIVE_COMMONS_SCOPES[version]
    return (
        f"Licensed under CC {code} {version}.",
        f"This work is licensed under CC {code} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
    )


def _build_short_notices(name: str) -> tuple[str, ...]:
    verbs = ("Licensed", "Released", "Distributed")
    return (
        *(f"{verb} under the {name}." for verb in verbs),
        f"This project is licensed under the {name}.",
        f"This project is licensed under the {name} - see the LICENSE file for details.",
    )


TEMPLATES = {
    "AGPL-3.0": _build_gnu_templates("Affero General Public License", "3"),
    "Apache-2.0": (
        *_build_short_notices("Apache License, Version 2.0"),
        _APACHE_NOTICE_START,
    ),
    "BSD-2-Clause": _build_bsd_templates(2, _BSD_CONDITIONS),
    "BSD-3-Clause": _build_bsd_templates(3, _BSD_CONDITIONS, _BSD_THIRD_CLAUSE),
    **{
        f"CC-{code}-{version}": _build_creative_commons_templates(code, version)
        for code in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
        for version in _CREATIVE_COMMONS_SCOPES
    },
    "CC0-1.0": ("This work is marked with CC0 1.0 Universal.",),
    "GPL-2.0": _build_gnu_templates("General Public License", "2"),
    "GPL-3.0": _build_gnu_templates("General Public License", "3"),
    "ISC": (*_build_short_notices("ISC License"), _ISC_GRANT),
    "LGPL-2.1": _build_gnu_templates("Lesser General Public License", "2.1"),
    "LGPL-3.0": _build_gnu_templates("Lesser General Public License", "3"),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    "MIT": (*_build_short_notices("MIT License"), _MIT_GRANT, _MIT),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
