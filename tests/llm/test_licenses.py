"""Tests that license detection tolerates formatting changes but rejects wording changes."""

import hashlib
import random
import re
import textwrap
from importlib.resources import files
from itertools import combinations

import pyarrow as pa
import pytest

from shelfgap.llm import licenses
from shelfgap.llm.license_catalog import (
    ALL_RIGHTS_RESERVED_ID,
    LICENSE_TEXTS,
    build_license_catalog,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    index_by_doc_id,
    generate_text,
)

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]
LICENSE_TEXTS_DIR = files("shelfgap.llm") / "license_texts"
LONG_LICENSE_IDS = (
    "Apache-2.0",
    "CC-BY-SA-4.0",
    "CC0-1.0",
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-3.0",
    "MPL-2.0",
)
FULL_LICENSE_TEXTS = {
    name: (LICENSE_TEXTS_DIR / f"{name}.txt").read_text(encoding="utf-8")
    for name in LONG_LICENSE_IDS
}
# Extract the standard file header from the license's appendix.
GPL_2_HEADER = (
    FULL_LICENSE_TEXTS["GPL-2.0"]
    .split("<name of author>")[1]
    .split("Also add information")[0]
)
AGPL_HEADER = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Affero General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU Affero General Public License for more details.
#
# You should have received a copy of the GNU Affero General Public License
# along with this program.  If not, see <http://www.gnu.org/licenses/>."""
CC_HEADER = """This work is licensed under the Creative Commons Attribution-NonCommercial 4.0
International License. To view a copy of this license, visit
http://creativecommons.org/licenses/by-nc/4.0/."""

# The copyright holders are fictional.
CASES = {
    "titled": (
        f"The MIT License\n\nCopyright (c) 2021 Ann Example\n{MIT}",
        True,
        ["MIT"],
    ),
    "in a comment": (
        textwrap.indent(f"© 2020 Someone\n{MIT}".upper(), " * "),
        True,
        ["MIT"],
    ),
    "one word a line": ("\n".join(MIT.split()), True, ["MIT"]),
    "respelled": (
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
        True,
        ["MIT"],
    ),
    "bulleted": (
        "Copyright 1999 Example Ltd\r\nAll rights reserved.\r\n"
        + BSD.replace("1.", "*").replace("2.", "(b)").replace("HOLDER OR", "OWNER OR"),
        True,
        ["BSD-3-Clause"],
    ),
    "reworded": (MIT.replace("free of charge", "for a fee"), False, []),
    "with a further term": (f"{MIT} No military use.", False, []),
    "a notice": (
        f"{generate_text(1, 30)}\nReleased under the MIT Licence.",
        False,
        ["MIT"],
    ),
    "a paragraph": (
        f"{LICENSE_TEXTS['MPL-2.0']}\n\n{generate_text(2, 30)}",
        False,
        ["MPL-2.0"],
    ),
    "a denial": (
        f"{generate_text(3, 30)}\nNot licensed under the MIT License.",
        False,
        [],
    ),
    "another version": (
        f"{generate_text(4, 30)}\nLicensed under CC BY-NC 3.0.",
        False,
        [],
    ),
    "two notices": (
        "// SPDX-License-Identifier: Apache-2.0\nLicensed under CC BY-NC 4.0.\n" * 2,
        False,
        ["Apache-2.0", "CC-BY-NC-4.0"],
    ),
    "after a line": (
        f"A library.\nCopyright (c) 2020, Ann Example\nAll rights reserved.\n{BSD}",
        False,
        ["BSD-3-Clause"],
    ),
    "with the holder's name": (
        "Copyright 2020 Example & Sons. All rights reserved.\n"
        + BSD.replace("of the copyright holder", "of Example &\nSons, Inc.").replace(
            "THE COPYRIGHT HOLDER OR", "EXAMPLE OR"
        ),
        True,
        ["BSD-3-Clause"],
    ),
    "reserved only": (
        "// © 2020 Example Ltd. All rights reserved.\nint x;",
        False,
        [ALL_RIGHTS_RESERVED_ID],
    ),
    "in a read-me": (
        f"# Tool\n\n{generate_text(5, 40)}\n## Licence\n{MIT}\n\n## Thanks",
        False,
        ["MIT"],
    ),
    "a header before code": (
        f"/*{textwrap.indent(LICENSE_TEXTS['Apache-2.0'], ' *')}\n */\npackage example;",
        False,
        ["Apache-2.0"],
    ),
    "a GNU header before code": (
        f"#!/bin/sh{AGPL_HEADER}\nexit 0",
        False,
        ["AGPL-3.0"],
    ),
    "under a heading": (
        f"Terms of use\n{FULL_LICENSE_TEXTS['GPL-3.0']}",
        False,
        ["GPL-3.0"],
    ),
    "a GPL 2 header": (GPL_2_HEADER, True, ["GPL-2.0"]),
    "an AGPL header": (AGPL_HEADER, True, ["AGPL-3.0"]),
    "an LGPL header": (AGPL_HEADER.replace("Affero", "Lesser"), True, ["LGPL-3.0"]),
    "a Creative Commons header": (CC_HEADER, True, ["CC-BY-NC-4.0"]),
    **{
        f"the wording of {name}": (text, True, [name])
        for name, text in LICENSE_TEXTS.items()
    },
    **{
        f"all of {name}": (text, True, [name])
        for name, text in FULL_LICENSE_TEXTS.items()
    },
}
ROWS = [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES.values())]


@pytest.fixture(scope="module")
def found(session):
    return index_by_doc_id(
        licenses.scan_licenses(documents(session, ROWS + EDGE_CASE_ROWS))
    )


@pytest.mark.parametrize("name", CASES)
def test_detects_expected_licenses(found, name):
    row = found[list(CASES).index(name)]
    assert (row["is_license"], row["license_ids"]) == CASES[name][1:]


def test_every_catalog_license_has_reference_text(session):
    assert (
        set(build_license_catalog(session).toArrow()["license_id"].to_pylist())
        == LICENSE_TEXTS.keys()
    )


def test_matches_brute_force_over_line_ranges(session):
    def normalize(text):
        return tuple(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))

    def find_licenses(text):
        lines = [
            line for line in text.split("\n") if not line.startswith("Copyright 2")
        ]
        spans = (
            lines[start:stop] for start, stop in combinations(range(len(lines) + 1), 2)
        )
        return sorted(
            {ids_by_text.get(normalize(" ".join(span))) for span in spans} - {None}
        )

    def generate_document(seed):
        rng = random.Random(seed)
        parts = rng.choices(
            [*license_texts, "use", "it", "\nCopyright 2020 Ann\n"], k=seed % 9
        )
        separators = [" ", " ", ", ", "\n", ".\r\n\n * "]
        return re.sub(r"(?<!right) ", lambda _: rng.choice(separators), " ".join(parts))

    # Short synthetic license texts.
    license_texts = [
        "Use it",
        "use it freely under this LICENSE",
        "use this licence",
        "Keep it",
        "Ours",
    ]
    ids_by_text = {normalize(text): f"L{n}" for n, text in enumerate(license_texts)}
    entries = {
        "license_id": list(ids_by_text.values()),
        "category": ["permissive"] * 5,
        "text": license_texts,
    }
    rows = [(seed, generate_document(seed)) for seed in range(400)]
    catalog_df = session.createDataFrame(pa.table(entries))
    actual = index_by_doc_id(
        licenses.scan_licenses(documents(session, rows), catalog_df)
    )
    for doc_id, text in rows:
        license_ids = actual[doc_id]["license_ids"]
        expected = find_licenses(text)
        assert (
            license_ids == expected
            or actual[doc_id]["is_license"]
            and license_ids[0] in expected
        )
    assert sum(len(row["license_ids"]) for row in actual.values()) > 200


def test_selects_most_restrictive_category(found):
    assert found[list(CASES).index("two notices")]["category"] == "non_commercial"


def test_edge_case_rows_have_digest_and_no_license(found):
    assert found.keys() == get_texts_by_id(ROWS + EDGE_CASE_ROWS).keys()
    assert {
        found[doc_id]["category"] for doc_id in get_texts_by_id(EDGE_CASE_ROWS)
    } == {None}
    assert (
        found[9001]["digest"] == found[9004]["digest"] == hashlib.sha256().hexdigest()
    )
    assert (
        found[9010]["digest"] == hashlib.sha256(b"the text that sorts last").hexdigest()
    )


def test_catalog_above_broadcast_limit_and_empty_input(session, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", 1)
    entries = {
        "license_id": ["Ours", "Twin", "Blank", None],
        "category": ["in_house", "copyleft", "permissive", "permissive"],
        "text": ["For staff only.", "for STAFF only", None, "For staff only"],
    }
    catalog_df = session.createDataFrame(pa.table(entries))
    docs_df = documents(session, [(1, "FOR staff, only!"), (2, "")])
    actual = index_by_doc_id(licenses.scan_licenses(docs_df, catalog_df))
    assert (actual[1]["license_ids"], actual[1]["category"]) == (
        ["Ours", "Twin"],
        "in_house",
    )
    assert actual[2]["license_ids"] == []
    assert (
        index_by_doc_id(licenses.scan_licenses(documents(session, []), catalog_df))
        == {}
    )
