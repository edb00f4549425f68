"""Tests for license scanning on a synthetic file tree with fictional authors."""

import math
import random
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from tenorline.llm.license_matching import Templates, match_headers
from tenorline.llm.license_templates import FULL_TEXTS, TEMPLATES
from tenorline.llm.licenses import scan_licenses
from tests.llm.support import collect_by_id, random_text, table

OWNER = "Copyright (c) 2021 Example Author. All rights reserved.\n"
RESERVED = "LicenseRef-All-Rights-Reserved"


def make_licensed_source(license_id: str) -> str:
    return (
        textwrap.indent(OWNER + textwrap.fill(TEMPLATES[license_id][-1], 50), "// ")
        + "\nint x;\n"
    )


# Each entry is (path, text, expected license, path of the file that determines the license).
TREE = [
    ("a/LICENSE", OWNER + TEMPLATES["MIT"][-1], "MIT", "a/LICENSE"),
    ("a/x/y/deep.c", random_text(1, 50), "MIT", "a/LICENSE"),
    ("/a//./empty.c", None, "MIT", "a/LICENSE"),
    ("a/license.py", "def license(): pass", "MIT", "a/LICENSE"),
    (
        "a/talk.txt",
        "Her driving licence gave her no permission to fly.",
        "MIT",
        "a/LICENSE",
    ),
    ("a/v/COPYING.md", TEMPLATES["BSD-2-Clause"][-1], "BSD-2-Clause", "a/v/COPYING.md"),
    ("a/v/LICENSE-OTHER", "", "NOASSERTION", "a/v/LICENSE-OTHER"),
    ("a/v/w/near.c", "", "BSD-2-Clause", "a/v/COPYING.md"),
    ("a/odd/Licence.txt", "Ask us first.", "NOASSERTION", "a/odd/Licence.txt"),
    ("a/odd/f.c", "x", "NOASSERTION", "a/odd/Licence.txt"),
    (
        "a/end.txt",
        random_text(2, 50_000) + "\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "a/end.txt",
    ),
    ("a/tag.c", "/* SPDX-License-Identifier: GPL-2.0 */", "GPL-2.0", "a/tag.c"),
    ("ab/apart.c", "x", None, None),
    ("ab/mine.c", OWNER, RESERVED, "ab/mine.c"),
    (None, "x", None, None),
    (None, "Released under the MIT License.", "MIT", None),
    *(
        (f"h/{name}.c", make_licensed_source(name), name, f"h/{name}.c")
        for name in TEMPLATES
    ),
]


# Notices worded differently from the templates, mapped to the expected license
# when the directory contains an MIT license file.
NOTICES = {
    "SPDX-License-Identifier: BUSL-1.1": "BUSL-1.1",
    "SPDX-License-Identifier: CC0-1.0": "CC0-1.0",
    "<!-- SPDX-License-Identifier: GPL-3.0-or-later -->": "GPL-3.0",
    "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note)": "GPL-2.0",
    "SPDX-License-Identifier: PolyForm-Noncommercial-1.0.0": "NOASSERTION",
    "SPDX-License-Identifier: MIT AND GPL-3.0": "NOASSERTION",
    "SPDX-License-Identifier: Acme-1.0\nParts are released under the MIT License.": "NOASSERTION",
    "Licensed under the Elastic License, Version 2.0.": "Elastic-2.0",
    "Licensed under the Acme License, Version 2.0.": "NOASSERTION",
    "Licensed under the Acme License, Version 2.0.\nIt runs on Apache servers.": "NOASSERTION",
    "Licensed under the Apache License, Version 1.1.": "NOASSERTION",
    "Licensed under the GNU General Public License, version 1.": "NOASSERTION",
    "This file is not licensed under the MIT License.": "NOASSERTION",
    "# It may no longer be\n# distributed under the MIT License.": "NOASSERTION",
    "Licensed under a private licence, not the MIT License.": "NOASSERTION",
    "This isn't released under the MIT License. It is licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
    "The photos are licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
    "The maps are licensed under CC BY-NC-SA 4.0, like the tables.": "CC-BY-NC-SA-4.0",
    "Licensed under CC BY-NC 3.0.": "NOASSERTION",
    "This library is distributed under the terms of the MIT license.": "MIT",
    "Licensed under the terms found in the LICENSE file.": "MIT",
    "The film was released under another title, without permission.": "MIT",
}


def files(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), path=pa.string(), text=pa.string())


def test_file_notice_takes_precedence_over_nearest_license_file(spark):
    tree = TREE + [(f"a/crowd/{n}", "x", "MIT", "a/LICENSE") for n in range(200)]
    rows = [(doc_id, *file[:2]) for doc_id, file in enumerate(tree)]
    result_df = scan_licenses(
        files(spark, [*rows, rows[0], (None, "ab/LICENSE", "no id")])
    )
    assert collect_by_id(result_df, "license", "decided_by") == dict(
        enumerate(file[2:] for file in tree)
    )
    assert [collect_by_id(result_df, "basis")[n] for n in (0, 1, 12)] == [
        ("own",),
        ("inherited",),
        ("none",),
    ]


def test_non_template_notices_are_classified_conservatively(spark):
    rows = [(2 * n, f"a/{n}.txt", notice) for n, notice in enumerate(NOTICES)]
    rows += [(-1, "a/LICENSE", TEMPLATES["MIT"][-1])]
    non_mit_indices = [n for n, name in enumerate(NOTICES.values()) if name != "MIT"]
    rows += [(2 * n + 1, f"a/{n}/LICENSE", list(NOTICES)[n]) for n in non_mit_indices]
    actual = collect_by_id(scan_licenses(files(spark, rows)), "license")
    assert {notice: actual[2 * n][0] for n, notice in enumerate(NOTICES)} == NOTICES
    assert [actual[2 * n + 1] for n in non_mit_indices] == [
        actual[2 * n] for n in non_mit_indices
    ]


def test_detects_notice_embedded_in_long_line(spark):
    notices = [(name, TEMPLATES[name][-1]) for name in TEMPLATES]
    notices += [
        (
            "GPL-3.0",
            "we have released it under the GNU General Public License, version 3.",
        )
    ]
    rows = [
        (
            doc_id,
            "x",
            " ".join(
                [random_text(doc_id, 1000), *notice.split(), random_text(-doc_id, 1000)]
            ),
        )
        for doc_id, (_, notice) in enumerate(notices)
    ]
    actual = collect_by_id(scan_licenses(files(spark, rows)), "license")
    assert actual == {doc_id: (name,) for doc_id, (name, _) in enumerate(notices)}


def test_detects_wrapped_headers_without_line_prefixes(spark):
    comment_styles = ("{}\n", '"""\n{}\n"""\n', "/*\n{} */\n", "<!-- {}\n-->\n")
    headers = [
        (
            name,
            style.format(OWNER + textwrap.fill(TEMPLATES[name][-1], width)).replace(
                "\n", newline
            ),
        )
        for name in (
            "MIT",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "GPL-2.0",
            "GPL-3.0",
            "Unlicense",
        )
        for style in comment_styles
        for width, newline in ((20, "\n"), (64, "\r\n"), (79, "\n"))
    ]
    headers.append(("Unlicense", textwrap.fill(TEMPLATES["Unlicense"][-1], 64) + "\n"))
    rows = [
        (
            doc_id,
            f"{doc_id}.txt",
            f"{random_text(doc_id, 300)}\n{header}{random_text(-doc_id, 300)}",
        )
        for doc_id, (_, header) in enumerate(headers)
    ]
    actual = collect_by_id(scan_licenses(files(spark, rows)), "license", "similarity")
    assert actual == {doc_id: (name, 1.0) for doc_id, (name, _) in enumerate(headers)}


def test_license_files_are_matched_on_full_text_and_inherited(spark):
    texts = [
        (name, variant)
        for name, (text, *_) in FULL_TEXTS.items()
        for terms in [text.partition("END OF TERMS AND CONDITIONS")[0]]
        for variant in (
            text,
            terms,
            OWNER + textwrap.fill(terms, 60),
            f"{text}\nThe bundled parser:\nReleased under the MIT License.",
        )
    ]
    texts.append(("LGPL-3.0", FULL_TEXTS["GPL-3.0"][0] + FULL_TEXTS["LGPL-3.0"][0]))
    rows = [(2 * n, f"{n}/COPYING", text) for n, (_, text) in enumerate(texts)]
    rows += [(2 * n + 1, f"{n}/src/main.c", "int x;") for n in range(len(texts))]
    actual = collect_by_id(scan_licenses(files(spark, rows)), "license", "decided_by")
    assert actual == {
        n: (texts[n // 2][0], f"{n // 2}/COPYING") for n in range(len(rows))
    }


def test_detects_creative_commons_license_by_title(spark):
    title = (
        "Creative Commons Attribution-NonCommercial 4.0 International Public\nLicense"
    )
    files_df = files(
        spark,
        [(1, "LICENSE", f"{random_text(1, 400)}\n{title}\n{random_text(2, 2000)}")],
    )
    assert collect_by_id(scan_licenses(files_df), "license", "similarity") == {
        1: ("CC-BY-NC-4.0", 1.0)
    }


def test_best_header_match_equals_brute_force_over_line_windows():
    rng = random.Random(0)
    vocabulary = "licence share this and alike freely it other".split()
    headers = Templates(
        [("A", "share this licence and share alike"), ("B", "licence it freely")]
    )
    for _ in range(200):
        lines = [
            rng.choices(vocabulary, k=rng.choice([0, 1, 2, 3, 8])) for _ in range(8)
        ]
        windows = [
            sum(lines[first : last + 1], [])
            for last in range(len(lines))
            for first in range(last + 1)
            if sum(map(len, lines[first:last])) < 6
        ]
        candidates = [window[:6] for window in windows if "licence" in window]
        candidates += [line for line in lines if "licence" in line]
        cosines = [headers.compare(" ".join(candidate)) for candidate in candidates]
        text = "\n".join(map(" ".join, lines))
        assert match_headers(text, headers, 0.1) == headers.best(cosines, 0.1)


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    notice = "Share this licence, share it freely"
    template = "share this licence and share alike"

    def count_terms(text: str) -> Counter:
        words = re.findall("[a-z]+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    corpus = [
        template,
        "licence withheld",
        *(f"SPDX-License-Identifier: {name}" for name in "AB"),
    ]
    doc_freq = Counter(term for text in corpus for term in count_terms(text))

    def vectorize(text: str) -> dict:
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(4 / (doc_freq[term] or 4)))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        w * vectorize(template).get(term, 0) for term, w in vectorize(notice).items()
    )
    files_df = files(spark, [(1, "LICENSE", notice), (2, "x/y", "")])
    result_df = scan_licenses(
        files_df, {"A": [template], "B": ["licence withheld"]}, min_similarity=0.1
    )
    assert collect_by_id(result_df, "license", "similarity") == dict.fromkeys(
        (1, 2), ("A", round(cosine, 6))
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).collect() == []


def test_rejects_empty_templates(spark):
    with pytest.raises(ValueError):
        scan_licenses(files(spark, []), {})
