"""License text templates used for license detection, keyed by SPDX identifier.

``TEMPLATES`` contains common one-line notices, recommended license headers, and the full texts of
short licenses. ``FULL_TEXTS`` contains long licenses as they appear in license files. The Creative
Commons legal codes are not included and are matched by title.
"""

import re
from importlib import resources

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {kind} Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}
Public License for more details."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_AFFERO_OPENING = """GNU AFFERO GENERAL PUBLIC LICENSE
Version 3, 19 November 2007

"""

_AFFERO_PURPOSE = """software and other kinds of works, specifically designed to ensure cooperation
with the community in the case of network server software.

The licenses for most software and other practical works are designed to take away your freedom to
share and change the works. By contrast, our General Public Licenses are intended to guarantee your
freedom to share and change all versions of a program--to make sure it remains free software for all
its users.

"""

_AFFERO_REASONS = """Developers that use our General Public Licenses protect your rights with two
steps: (1) assert copyright on the software, and (2) offer you this License which gives you legal
permission to copy, distribute and/or modify the software.

A secondary benefit of defending all users' freedom is that improvements made in alternate versions
of the program, if they receive widespread use, become available for other developers to
incorporate. Many developers of free software are heartened and encouraged by the resulting
cooperation. However, in the case of software used on network servers, this result may fail to come
about. The GNU General Public License permits making a modified version and letting the public
access it on a server without ever releasing its source code to the public.

The GNU Affero General Public License is designed specifically to ensure that, in such cases, the
modified source code becomes available to the community. It requires the operator of a network
server to provide the source code of the modified version running there to the users of that server.
Therefore, public use of a modified version, on a publicly accessible server, gives the public
access to the source code of the modified version.

An older license, called the Affero General Public License and published by Affero, was designed to
accomplish similar goals. This is a different license, not a version of the Affero GPL, but Affero
has released a new version of the Affero GPL which permits relicensing under this license.

"""

_AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.

Notwithstanding any other provision of this License, if you modify the Program, your modified
version must prominently offer all users interacting with it remotely through a computer network (if
your version supports such interaction) an opportunity to receive the Corresponding Source of your
version by providing access to the Corresponding Source from a network server at no charge, through
some standard or customary means of facilitating copying of software. This Corresponding Source
shall include the Corresponding Source for any work covered by version 3 of the GNU General Public
License that is incorporated pursuant to the following paragraph.

Notwithstanding any other provision of this License, you have permission to link or combine any
covered work with a work licensed under version 3 of the GNU General Public License into a single
combined work, and to convey the resulting work. The terms of this License will continue to apply to
the part which is the covered work, but the work with which it is combined will remain governed by
version 3 of the GNU General Public License.

"""

_AFFERO_ADVICE = """If your software can interact with users remotely through a computer network,
you should also make sure that it provides a way for users to get its source. For example, if your
program is a web application, its interface could display a "Source" link that leads users to an
archive of the code. There are many ways you could offer source, and different solutions will be
better for different programs; see section 13 for the specific requirements.

"""


def _read_full_text(spdx_id: str) -> str:
    return (
        resources.files(__package__) / "license_texts" / f"{spdx_id}.txt"
    ).read_text("utf-8")


def _build_agpl_text(gpl_text: str) -> str:
    """Build the AGPL by replacing the GPL passages that differ. For matching, not legal use."""
    text = gpl_text.partition("The GNU General Public License does not permit")[0]
    text = re.sub(r"GNU\s+General", "GNU Affero General", text)
    for start, end, replacement in (
        ("GNU GENERAL", "Copyright (C) 2007", _AFFERO_OPENING),
        ("software and other kinds", "When we speak", _AFFERO_PURPOSE),
        ("To protect your rights", "The precise terms", _AFFERO_REASONS),
        ("13. Use with", "14. Revised", _AFFERO_SECTION),
        ("If the program does terminal", "You should also get", _AFFERO_ADVICE),
    ):
        text = text[: text.index(start)] + replacement + text[text.index(end) :]
    return text


def _build_gnu_templates(kind: str, version: str) -> tuple[str, ...]:
    notice = f"Licensed under the GNU {kind} Public License, version {version}."
    return notice, _GNU.format(kind=kind, version=version)


def _build_creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"Creative Commons {name} 4.0 International Public License",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


# Creative Commons license conditions, mapped from abbreviation to full name.
_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Keywords that identify a license when a notice does not use its SPDX identifier.
LONG_NAMES = {
    "MPL-2.0": "Mozilla 2",
    "EPL-2.0": "Eclipse 2",
    "GPL-2.0": "General Public 2",
    "GPL-3.0": "General Public 3",
    "LGPL-2.1": "Lesser General Public 2.1",
    "LGPL-3.0": "Lesser General Public 3",
    "AGPL-3.0": "Affero General Public 3",
    "BUSL-1.1": "Business Source 1.1",
    "SSPL-1.0": "Server Side Public",
    **{
        f"CC-{code}-4.0": f"Creative Commons {name} 4"
        for code, name in _CONDITIONS.items()
    },
}

TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": ("Licensed under the MIT License.", "Released under the MIT License.", _MIT),
    "ISC": ("Licensed under the ISC License.", _ISC),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD.format(third_clause=""),
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", _APACHE),
    "MPL-2.0": ("Mozilla Public License Version 2.0", _MOZILLA),
    "EPL-2.0": ("Made available under the terms of the Eclipse Public License 2.0.",),
    "GPL-2.0": _build_gnu_templates("General", "2"),
    "GPL-3.0": _build_gnu_templates("General", "3"),
    "LGPL-2.1": _build_gnu_templates("Lesser General", "2.1"),
    "LGPL-3.0": _build_gnu_templates("Lesser General", "3"),
    "AGPL-3.0": _build_gnu_templates("Affero General", "3"),
    "BUSL-1.1": ("Licensed under the Business Source License 1.1.",),
    "Elastic-2.0": ("Licensed under the Elastic License 2.0.",),
    "SSPL-1.0": ("Licensed under the Server Side Public License, version 1.",),
    **{
        f"CC-{code}-4.0": _build_creative_commons_templates(code, name)
        for code, name in _CONDITIONS.items()
    },
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "CC0 1.0 Universal Public Domain Dedication",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
}

FULL_TEXTS: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (_read_full_text("Apache-2.0"),),
    "MPL-2.0": (_read_full_text("MPL-2.0"),),
    "GPL-2.0": (_read_full_text("GPL-2.0"),),
    "GPL-3.0": (_read_full_text("GPL-3.0"),),
    "LGPL-2.1": (_read_full_text("LGPL-2.1"),),
    # LGPL-3.0 adds permissions to the GPL, and the two are often distributed in the same file.
    "LGPL-3.0": (
        _read_full_text("LGPL-3.0"),
        _read_full_text("LGPL-3.0") + _read_full_text("GPL-3.0"),
    ),
    "AGPL-3.0": (_build_agpl_text(_read_full_text("GPL-3.0")),),
}
