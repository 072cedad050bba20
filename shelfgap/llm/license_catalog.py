"""Built-in license catalog, keyed by SPDX identifier.

This module contains the full text of short licenses, the standard file header of long ones, and
one-line notices for all of them. The full texts of long licenses are in ``license_texts``, except
for AGPL-3.0, CC-BY-4.0, CC-BY-NC-4.0 and CC-BY-NC-SA-4.0, whose full texts therefore do not match.
``licenses.scan_licenses`` also accepts a larger custom catalog.
"""

from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

# Maps each license id to its category and the aliases used in notices.
_LICENSES = {
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"]),
    "Unlicense": ("public_domain", []),
    "MIT": ("permissive", ["MIT License (MIT)"]),
    "ISC": ("permissive", []),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "Apache-2.0": ("permissive", ["Apache License 2.0", "Apache License, Version 2.0"]),
    "CC-BY-4.0": ("permissive", ["Creative Commons Attribution 4.0 International"]),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International"],
    ),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    ),
    "LGPL-3.0": (
        "copyleft",
        ["LGPLv3", "GNU Lesser General Public License, version 3"],
    ),
    "GPL-2.0": ("copyleft", ["GPLv2", "GNU General Public License, version 2"]),
    "GPL-3.0": ("copyleft", ["GPLv3", "GNU General Public License, version 3"]),
    "AGPL-3.0": (
        "copyleft",
        ["AGPLv3", "GNU Affero General Public License, version 3"],
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        ["Creative Commons Attribution-NonCommercial 4.0 International"],
    ),
    "CC-BY-NC-SA-4.0": (
        "non_commercial",
        ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"],
    ),
    ALL_RIGHTS_RESERVED_ID: ("proprietary", []),
}

# A notice is any combination of subject, verb and article, followed by a license name.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_NOTICE_ARTICLES = ("", "a", "the", "the terms of the")

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
    AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} Public License as published by the Free Software Foundation, either version
    {version} of the License, or (at your option) any later version.
    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
    the GNU {name} Public License for more details.
    You should have received a copy of the GNU {name} Public License along with this program. If
    not,"""
_GNU_URL_SUFFIX = " see <https://www.gnu.org/licenses/>."
_GPL_2_HEADER = _GNU_HEADER.format(name="General", version=2)

_UNLICENSE = """
    This is free and unencumbered software released into the public domain.
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software,
    either in source code form or as a compiled binary, for any purpose, commercial or
    non-commercial, and by any means.
    In jurisdictions that recognize copyright laws, the author or authors of this software dedicate
    any and all copyright interest in the software to the public domain. We make this dedication
    for the benefit of the public at large and to the detriment of our heirs and successors. We
    intend this dedication to be an overt act of relinquishment in perpetuity of all present and
    future rights to this software under copyright law.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_CC_ADDRESS = (
    " or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."
)
_CC_HEADERS = {
    f"CC-{terms}-4.0": [
        f"""This work is licensed under {article} {name} License. To view a copy of this license,
        visit https://creativecommons.org/licenses/{terms.lower()}/4.0/{address}"""
        for name in _LICENSES[f"CC-{terms}-4.0"][1]
        for article in ("the", "a")
        for address in (_CC_ADDRESS, "")
    ]
    for terms in ("BY", "BY-SA", "BY-NC", "BY-NC-SA")
}

# The published text or file header of each license, without the title and copyright line.
LICENSE_TEXTS = {
    "MIT": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
    AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
    either express or implied. See the License for the specific language governing permissions and
    limitations under the License.""",
    "MPL-2.0": """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": f"""{_GPL_2_HEADER} write to the Free Software Foundation, Inc.,
    51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.""",
    "GPL-3.0": _GNU_HEADER.format(name="General", version=3) + _GNU_URL_SUFFIX,
    "LGPL-3.0": _GNU_HEADER.format(name="Lesser General", version=3) + _GNU_URL_SUFFIX,
    "AGPL-3.0": _GNU_HEADER.format(name="Affero General", version=3) + _GNU_URL_SUFFIX,
    "Unlicense": f"{_UNLICENSE}\nFor more information, please refer to <https://unlicense.org/>",
    "CC0-1.0": """
    To the extent possible under law, the author(s) have dedicated all copyright and related and
    neighboring rights to this software to the public domain worldwide. This software is
    distributed without any warranty.
    You should have received a copy of the CC0 Public Domain Dedication along with this software.
    If not, see <http://creativecommons.org/publicdomain/zero/1.0/>.""",
    **{license_id: headers[0] for license_id, headers in _CC_HEADERS.items()},
    ALL_RIGHTS_RESERVED_ID: "All rights reserved.",
}

# Other published variants of the texts above.
_LICENSE_TEXT_VARIANTS = {
    "GPL-2.0": [
        _GPL_2_HEADER + _GNU_URL_SUFFIX,
        f"""{_GPL_2_HEADER} write to the Free Software Foundation, Inc.,
        59 Temple Place, Suite 330, Boston, MA 02111-1307 USA.""",
    ],
    "LGPL-3.0": [LICENSE_TEXTS["LGPL-3.0"].replace("program", "library")],
    "Unlicense": [_UNLICENSE],
    **{license_id: headers[1:] for license_id, headers in _CC_HEADERS.items()},
}


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog, with a ``license_id``, ``category`` and ``text`` per known text."""
    rows = [
        {"license_id": license_id, "category": category, "text": text}
        for license_id, (category, aliases) in _LICENSES.items()
        for text in _texts(license_id, [license_id, *aliases])
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _texts(license_id: str, names: list[str]) -> Iterator[str]:
    titles = [
        f"{a} {name} {suffix}"
        for a in _NOTICE_ARTICLES
        for name in names
        for suffix in ("", "License")
    ]
    yield f"SPDX-License-Identifier: {license_id}"
    yield from (
        f"{subj} {verb} {title}"
        for subj in _NOTICE_SUBJECTS
        for verb in _NOTICE_VERBS
        for title in titles
    )
    for body in (
        LICENSE_TEXTS[license_id],
        *_LICENSE_TEXT_VARIANTS.get(license_id, []),
    ):
        yield from (f"{title}\n{body}" for title in ["", *titles])
    full_text_path = files("shelfgap.llm") / "license_texts" / f"{license_id}.txt"
    if full_text_path.is_file():
        yield full_text_path.read_text(encoding="utf-8")
