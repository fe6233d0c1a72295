"""Default licence texts and notices for licence scans, keyed by SPDX id."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from importlib import resources
from itertools import product
from typing import NamedTuple

# For each bundled licence file, the start of a paragraph that distinguishes it from related
# licences. That paragraph is used to detect the licence inside a longer document.
_SIGNATURES = {
    "Apache-2.0": '"License" shall mean the terms and conditions for use',
    "CC0-1.0": "For these and/or other purposes and motivations",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "MPL-2.0": '1.12. "Secondary License" means',
}

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

MIT = f"""{_MIT_GRANT}

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

ISC = f"""{_ISC_GRANT}

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""

BSD_2_CLAUSE = f"{_BSD_GRANT}\n\n{_BSD_DISCLAIMER}"
BSD_3_CLAUSE = f"{_BSD_GRANT}\n{_BSD_NO_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}"

_APACHE_OPENING = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

APACHE_HEADER = f"""{_APACHE_OPENING}

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU_OPENING = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_GNU_DISCLAIMER = """This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the {name} for more details. You should have received a copy of the {name} along with this
program. If not, see"""

_AGPL_PREAMBLE = """The GNU Affero General Public License is a free, copyleft license for software
and other kinds of works, specifically designed to ensure cooperation with the community in the case
of network server software."""

_CC_ACCEPTANCE = """By exercising the Licensed Rights (defined below), You accept and agree to be
bound by the terms and conditions of this {name} Public License ("Public License")."""

# Abbreviation, full name and versions of each GNU licence.
_GNU_LICENSES = [
    ("GPL", "GNU General Public License", ["2", "3"]),
    ("LGPL", "GNU Library General Public License", ["2"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
]

_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# Common formats for one-line licence notices.
_NOTICE_FORMATS = [
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This project is released under the terms of {}",
]


class LicenseTemplate(NamedTuple):
    """Reference `text` for a `license`. A matching passage must contain all `names` verbatim."""

    license: str
    text: str
    names: tuple[str, ...] = ()


@cache
def default_templates() -> tuple[LicenseTemplate, ...]:
    """Return templates for full texts, distinctive paragraphs, file headers and one-line notices."""
    texts_by_license = {
        "MIT": [MIT, _MIT_GRANT],
        "ISC": [ISC, _ISC_GRANT],
        "BSD-2-Clause": [BSD_2_CLAUSE, _BSD_GRANT],
        "BSD-3-Clause": [
            BSD_3_CLAUSE,
            f"{_BSD_GRANT}\n{_BSD_NO_ENDORSEMENT}",
            _BSD_NO_ENDORSEMENT,
        ],
        "AGPL-3.0": [_AGPL_PREAMBLE],
    }
    inline_templates = (
        LicenseTemplate(license_id, text)
        for license_id, variants in texts_by_license.items()
        for text in variants
    )
    return (
        *inline_templates,
        *_full_text_templates(),
        *_header_templates(),
        *_notice_templates(),
    )


def load_license_texts() -> dict[str, str]:
    """Load the bundled full licence texts, keyed by licence id."""
    files = sorted((resources.files(__package__) / "license_texts").iterdir(), key=str)
    return {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files}


def _full_text_templates() -> Iterator[LicenseTemplate]:
    for license_id, text in load_license_texts().items():
        signature = _SIGNATURES[license_id]
        paragraphs = (" ".join(paragraph.split()) for paragraph in text.split("\n\n"))
        for passage in (
            text,
            next(
                paragraph for paragraph in paragraphs if paragraph.startswith(signature)
            ),
        ):
            yield LicenseTemplate(license_id, passage, (signature,))


def _header_templates() -> Iterator[LicenseTemplate]:
    for text in (APACHE_HEADER, _APACHE_OPENING):
        yield LicenseTemplate("Apache-2.0", text, ("Apache License, Version 2.0",))
    yield LicenseTemplate("MPL-2.0", _MPL_HEADER, ("Mozilla Public License, v. 2.0",))
    unlicense = (
        "This is free and unencumbered software released into the public domain."
    )
    yield LicenseTemplate("Unlicense", unlicense, ("public domain",))
    yield LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", ("rights reserved",)
    )
    for abbreviation, name, versions in _GNU_LICENSES:
        for version in versions:
            opening = _GNU_OPENING.format(name=name, version=version)
            for text in (opening, f"{opening}\n\n{_GNU_DISCLAIMER.format(name=name)}"):
                yield LicenseTemplate(
                    f"{abbreviation}-{float(version)}",
                    text,
                    (name, f"version {version}"),
                )


def _notice_templates() -> Iterator[LicenseTemplate]:
    aliases_by_license = {
        "MIT": ["the MIT License"],
        "ISC": ["the ISC License"],
        "BSD-2-Clause": ["the BSD 2-Clause License"],
        "BSD-3-Clause": ["the BSD 3-Clause License"],
        "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
        "MPL-2.0": ["the Mozilla Public License 2.0"],
        "CC0-1.0": ["CC0 1.0"],
    }
    for abbreviation, name, versions in _GNU_LICENSES:
        for version in versions:
            aliases = [
                f"the {name}, version {version}",
                f"the GNU {abbreviation} v{version}",
            ]
            aliases_by_license[f"{abbreviation}-{float(version)}"] = aliases
    for code in _CC_LICENSES:
        terms = "-".join(_CC_TERMS[term] for term in code.split("-"))
        name = f"Creative Commons {terms} 4.0 International"
        aliases_by_license[f"CC-{code}-4.0"] = [f"CC {code} 4.0", f"a {name} License"]
        yield LicenseTemplate(
            f"CC-{code}-4.0", _CC_ACCEPTANCE.format(name=name), (name,)
        )
    for license_id, aliases in aliases_by_license.items():
        tag = f"SPDX-License-Identifier: {license_id}"
        yield LicenseTemplate(license_id, tag, (tag,))
        for name, notice_format in product(aliases, _NOTICE_FORMATS):
            yield LicenseTemplate(
                license_id, notice_format.format(name), (re.sub("^(the|a) ", "", name),)
            )
