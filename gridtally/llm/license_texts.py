"""Built-in catalogue of public licence texts, standard headers and one-line notices."""

import re
from importlib import resources
from itertools import product

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_GNU_GRANT = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

# SPDX identifier -> (licence body, optional titles).
_FULL_TEXTS = {
    "MIT": (_MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "ISC": (_ISC.format(condition=_ISC_CONDITION), ["ISC License"]),
    "0BSD": (_ISC.format(condition=""), ["BSD Zero Clause License"]),
    "BSD-2-Clause": (_BSD.format(third_clause=""), ["BSD 2-Clause License"]),
    "BSD-3-Clause": (
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        ["BSD 3-Clause License"],
    ),
    "Zlib": (_ZLIB, ["zlib License"]),
    "Apache-2.0": (_APACHE_HEADER, []),
}

# Licence families as (short name, long name, versions).
_VERSIONED_LICENSES = [
    ("Apache", "Apache License", ["1.1", "2.0"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("CC0", "Creative Commons Zero", ["1.0"]),
    ("CC-BY", "Creative Commons Attribution", ["3.0", "4.0"]),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ["3.0", "4.0"]),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
]

# Boundary between the licence terms and the "how to apply" appendix, which copies often omit.
_END_OF_TERMS = re.compile(r"END OF TERMS AND CONDITIONS|(?=ADDENDUM: How to use)")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def get_known_license_texts() -> list[tuple[str, str]]:
    """Return ``(license_id, text)`` pairs for all built-in licence texts, headers and notices."""
    texts = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    aliases = [(license_id, license_id) for license_id in [*_FULL_TEXTS, "Unlicense"]]
    for license_id, (body, titles) in _FULL_TEXTS.items():
        texts += [(license_id, f"{title}\n{body}") for title in ["", *titles]]
    texts += _load_license_files()
    for short_name, long_name, versions in _VERSIONED_LICENSES:
        for version in versions:
            license_id, short_version = f"{short_name}-{version}", version.removesuffix(
                ".0"
            )
            aliases += [
                (license_id, f"{name} {version}") for name in (short_name, long_name)
            ]
            if short_name.startswith("CC-"):
                aliases.append(
                    (
                        license_id,
                        f"{long_name} {version} {'Unported' if short_version == '3' else 'International'}",
                    )
                )
            if short_name.endswith("GPL"):
                aliases.append((license_id, f"GNU {short_name} {version}"))
                for work in ("program", "library"):
                    grant = _GNU_GRANT.format(
                        work=work, name=long_name, version=short_version
                    )
                    texts.append((f"{license_id}-or-later", grant))
    notice_templates = [
        "Licensed under {}.",
        "Licensed under the {} License.",
        "License: {}",
        "SPDX-License-Identifier: {}",
    ]
    return texts + [
        (license_id, template.format(alias))
        for (license_id, alias), template in product(aliases, notice_templates)
    ]


def _load_license_files() -> list[tuple[str, str]]:
    """Load each licence in ``license_files``, both in full and without its appendix if it has one."""
    texts = []
    for file in (resources.files(__package__) / "license_files").iterdir():
        license_id, text = file.name.removesuffix(".txt"), file.read_text(
            encoding="utf-8"
        )
        end_match = _END_OF_TERMS.search(text)
        texts += [
            (license_id, text[:end])
            for end in {len(text), *(end_match.span() if end_match else ())}
        ]
    return sorted(texts)
