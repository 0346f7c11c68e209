"""Text templates for detecting common licences, keyed by SPDX identifier.

Templates cover each licence's one-line notices, standard header and full text (or title, for long licences).
"""

_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

MIT_TEXT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

{_NO_WARRANTY} IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
OR OTHER DEALINGS IN THE SOFTWARE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_2_TEXT = f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}"
BSD_3_TEXT = f"{_BSD_CONDITIONS}\n\n{_BSD_NO_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}"

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def _build_notices(*names: str) -> list[str]:
    """Build the common one-line notices for each licence name."""
    templates = (
        "{}",
        "Licensed under the {}",
        "Released under the {}",
        "This work is licensed under the {}",
    )
    return [template.format(name) for name in names for template in templates]


def gnu_header(name: str, version: str) -> str:
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""


def _gnu_variants(name: str, version: str, date: str) -> list[str]:
    header = gnu_header(name, version)
    return [
        *_build_notices(f"{name}, version {version}"),
        f"{name} Version {version}, {date}",
        header,
    ]


def _creative_commons_variants(code: str, name: str) -> list[str]:
    return _build_notices(
        f"CC {code} 4.0", f"Creative Commons {name} 4.0 International License"
    )


_LICENSE_VARIANTS = {
    "MIT": [*_build_notices("MIT License"), MIT_TEXT],
    "Apache-2.0": [
        *_build_notices("Apache License, Version 2.0"),
        "Apache License Version 2.0, January 2004",
        APACHE_HEADER,
    ],
    "BSD-2-Clause": [*_build_notices("BSD 2-Clause License"), BSD_2_TEXT],
    "BSD-3-Clause": [*_build_notices("BSD 3-Clause License"), BSD_3_TEXT],
    "ISC": [*_build_notices("ISC License"), ISC_GRANT],
    "MPL-1.1": _build_notices("Mozilla Public License Version 1.1"),
    "MPL-2.0": [*_build_notices("Mozilla Public License Version 2.0"), MPL_HEADER],
    "GPL-1.0": _gnu_variants("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": _gnu_variants("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu_variants("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": _gnu_variants("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu_variants(
        "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _gnu_variants("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": _gnu_variants(
        "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "CC0-1.0": _build_notices("CC0 1.0 Universal"),
    "CC-BY-4.0": _creative_commons_variants("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_variants("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons_variants("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons_variants("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_variants(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_variants(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "Unlicense": [
        *_build_notices("Unlicense"),
        "This is free and unencumbered software released into the public domain.",
    ],
}

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Licences that require at most attribution.
PERMISSIVE_LICENSES = (
    "MIT",
    "Apache-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "ISC",
    "CC0-1.0",
    "CC-BY-4.0",
    "Unlicense",
)

TEMPLATES = {
    spdx_id: [*variants, f"SPDX-License-Identifier: {spdx_id}"]
    for spdx_id, variants in _LICENSE_VARIANTS.items()
}
TEMPLATES[RIGHTS_RESERVED] = ["All rights reserved."]
