"""Texts, standard notices and one-line statements for well-known licences.

Licences are named by their SPDX identifiers.
"""

from collections.abc import Iterator
from itertools import product

_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

{_NO_WARRANTY}"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

ISC = f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear
in all copies.

{_ISC_DISCLAIMER}"""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

BSD_3_CLAUSE = f"{_BSD_CONDITIONS}\n\n{_BSD_NO_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}"

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version 3 of the License,
or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
more details.

You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>."""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_LICENCE_TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "AGPL-3.0": _GPL_NOTICE.format(name="GNU Affero General Public License"),
    "Apache-2.0": APACHE_NOTICE,
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": BSD_3_CLAUSE,
    "GPL-3.0": _GPL_NOTICE.format(name="GNU General Public License"),
    "ISC": ISC,
    "LGPL-3.0": _GPL_NOTICE.format(name="GNU Lesser General Public License"),
    "MIT": MIT,
    "MPL-2.0": _MPL_NOTICE,
}

# Maps each licence family to its full name and versions.
_FAMILIES = {
    "0BSD": ("Zero-Clause BSD License", [""]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "Apache": ("Apache License", ["1.1", "2.0"]),
    "BSD-2-Clause": ("Simplified BSD License", [""]),
    "BSD-3-Clause": ("New BSD License", [""]),
    "CC-BY": ("Creative Commons Attribution", ["2.0", "3.0", "4.0"]),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ["2.0", "3.0", "4.0"]),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ["3.0", "4.0"]),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ["2.0", "3.0", "4.0"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "ISC": ("ISC License", [""]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "MIT": ("MIT License", [""]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
}

# Phrases that can precede the licence name in a one-line statement.
_SUBJECTS = ("", "This work is", "This file is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "a", "the terms of the")

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
_RIGHTS_RESERVED_NOTICE = "All rights reserved."


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield a ``(licence_id, text)`` pair for each known licence text, notice or statement."""
    yield RIGHTS_RESERVED, _RIGHTS_RESERVED_NOTICE
    for family, (title, versions) in _FAMILIES.items():
        for version in versions:
            licence_id = f"{family}-{version}".rstrip("-")
            aliases = _build_licence_aliases(family, title, version)
            yield licence_id, f"SPDX-License-Identifier: {licence_id}"
            for phrases in product(_SUBJECTS, _VERBS, _ARTICLES, aliases):
                yield licence_id, " ".join(phrases)
            if licence_id in _LICENCE_TEXTS:
                headings = "", *aliases, f"The {title} ({licence_id})"
                for parts in product(
                    headings,
                    ("", _RIGHTS_RESERVED_NOTICE),
                    [_LICENCE_TEXTS[licence_id]],
                ):
                    yield licence_id, "\n\n".join(parts)


def _build_licence_aliases(family: str, title: str, version: str) -> list[str]:
    version_numbers = {version, version.removesuffix(".0")}
    aliases = {
        f"{family} {version}",
        f"{family} {version} License",
        f"{title} {version}",
    }
    if title.startswith("Creative Commons"):
        aliases |= {
            f"{title} {version} License",
            f"{title} {version} International License",
        }
    elif version:
        aliases |= {f"{title}, version {number}" for number in version_numbers}
        aliases |= {
            f"{name} v{number}"
            for name in (family, title)
            for number in version_numbers
        }
    return sorted(aliases)
