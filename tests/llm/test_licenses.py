import math
import random
import re
import textwrap
from collections import Counter
from pathlib import PurePosixPath

import pyarrow as pa
import pytest

from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import collect_tuples
from vereda.llm import license_templates as wordings
from vereda.llm.licenses import MIN_COSINE, UNRECOGNIZED, match_templates, scan_licenses

# The copyright holder and the projects are fictional.
COPYRIGHT_LINE = "Copyright (c) 2021 Example Works. All rights reserved."
LGPL_HEADER = wordings.gnu_header("GNU Lesser General Public License", "2.1")


def make_comment_header(text, prefix):
    return textwrap.indent(f"{COPYRIGHT_LINE}\n\n{text}\n", prefix, lambda line: True)


SOURCE_TREE_CASES = [
    (
        "app/LICENSE",
        f"{COPYRIGHT_LINE}\n\n{wordings.MIT_TEXT}",
        "MIT",
        "license_file",
        "app/LICENSE",
    ),
    ("app/src/deep/er/main.py", "print(1)", "MIT", "inherited", "app/LICENSE"),
    ("./app//empty.py", None, "MIT", "inherited", "app/LICENSE"),
    (
        "app/license.py",
        "def check_license(key): ...",
        "MIT",
        "inherited",
        "app/LICENSE",
    ),
    (
        "app/story.txt",
        "She lost her driving licence under the sofa.",
        "MIT",
        "inherited",
        "app/LICENSE",
    ),
    (
        "app/a.py",
        make_comment_header(wordings.APACHE_HEADER, "# ") + "import os\n" * 99,
        "Apache-2.0",
        "notice",
        "app/a.py",
    ),
    (
        "app/b.c",
        f"/*\n{make_comment_header(wordings.BSD_3_TEXT, ' * ')} */\nint b;",
        "BSD-3-Clause",
        "notice",
        "app/b.c",
    ),
    (
        "app/c.go",
        make_comment_header(wordings.BSD_2_TEXT, "// ") + "package c",
        "BSD-2-Clause",
        "notice",
        "app/c.go",
    ),
    (
        "app/d.rs",
        "// SPDX-License-Identifier: MPL-2.0\nfn main() {}",
        "MPL-2.0",
        "notice",
        "app/d.rs",
    ),
    (
        "app/long.txt",
        "words\n" * 200_000 + "Licensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "notice",
        "app/long.txt",
    ),
    (
        "app/vendor/COPYING.txt",
        LGPL_HEADER,
        "LGPL-2.1",
        "license_file",
        "app/vendor/COPYING.txt",
    ),
    ("app/vendor/lib/x.c", "", "LGPL-2.1", "inherited", "app/vendor/COPYING.txt"),
    (
        "app/private/LICENCE",
        "Ask us first.",
        UNRECOGNIZED,
        "license_file",
        "app/private/LICENCE",
    ),
    ("app/private/y.c", "int y;", UNRECOGNIZED, "inherited", "app/private/LICENCE"),
    ("application/z.c", "int z;", None, "none", None),
    ("tie/LICENSE", "ISC License", "ISC", "license_file", "tie/LICENSE"),
    ("tie/COPYING", "ISC License", "ISC", "license_file", "tie/COPYING"),
    ("tie/twice", "", "ISC", "inherited", "tie/COPYING"),
    ("tie/twice", "", "ISC", "inherited", "tie/COPYING"),
    (
        "both/COPYING",
        "Licensed under CC BY-SA 4.0.",
        "CC-BY-SA-4.0",
        "license_file",
        "both/COPYING",
    ),
    (
        "both/LICENSE-BUNDLED",
        wordings.MIT_TEXT,
        "MIT",
        "license_file",
        "both/LICENSE-BUNDLED",
    ),
    ("both/a.c", "", "CC-BY-SA-4.0", "inherited", "both/COPYING"),
    (
        "unclear/LICENSE",
        "Ask us first.",
        UNRECOGNIZED,
        "license_file",
        "unclear/LICENSE",
    ),
    (
        "unclear/LICENSE-BUNDLED",
        wordings.MIT_TEXT,
        "MIT",
        "license_file",
        "unclear/LICENSE-BUNDLED",
    ),
    ("unclear/a.c", "", UNRECOGNIZED, "inherited", "unclear/LICENSE"),
    (
        "shut/LICENSE",
        COPYRIGHT_LINE,
        wordings.RIGHTS_RESERVED,
        "license_file",
        "shut/LICENSE",
    ),
    (
        "shut/LICENSE-BUNDLED",
        wordings.MIT_TEXT,
        "MIT",
        "license_file",
        "shut/LICENSE-BUNDLED",
    ),
    ("shut/a.c", "", wordings.RIGHTS_RESERVED, "inherited", "shut/LICENSE"),
    (
        "closed.txt",
        f"{COPYRIGHT_LINE}\nText.",
        wordings.RIGHTS_RESERVED,
        "notice",
        "closed.txt",
    ),
    (
        "open.txt",
        f"{COPYRIGHT_LINE}\nText.\nReleased under the MIT License.",
        "MIT",
        "notice",
        "open.txt",
    ),
    (
        None,
        "This work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0",
        "notice",
        None,
    ),
    (None, None, None, "none", None),
]


def collect_license_scan(spark, paths, texts):
    files_df = documents(
        spark, texts, [None] * len(texts), path=pa.array(paths, pa.string())
    )
    return (
        scan_licenses(with_conflicting_columns(files_df))
        .select("path", "license", "origin", "declared_in")
        .collect()
    )


def test_notices_take_precedence_and_other_files_inherit_nearest_license_file(spark):
    rows = collect_license_scan(
        spark,
        [case[0] for case in SOURCE_TREE_CASES],
        [case[1] for case in SOURCE_TREE_CASES],
    )
    assert Counter(map(tuple, rows)) == Counter(
        (path, *expected) for path, _, *expected in SOURCE_TREE_CASES
    )


def test_root_license_file_applies_to_all_paths(spark):
    rows = collect_license_scan(
        spark, ["LICENSE.md", "a", "/b/c/d", None], [wordings.MPL_HEADER, "", "", ""]
    )
    assert {row.path for row in rows if row.license == "MPL-2.0"} == {
        "LICENSE.md",
        "a",
        "/b/c/d",
    }


def detect_license_notices(spark, texts_by_path):
    """Map each path to the license in its own notice, scanning under a root LICENSE that it would otherwise inherit."""
    rows = collect_license_scan(
        spark, ["LICENSE", *texts_by_path], [LGPL_HEADER, *texts_by_path.values()]
    )
    return {row.path: row.license for row in rows if row.origin == "notice"}


def test_full_header_is_matched_at_any_position(spark):
    # The surrounding code and the copyright holders are synthetic.
    code = "".join(f"step_{i} = run({i})\n" for i in range(150))
    holders = "THE FIRST AND SECOND EXAMPLE WORKS OF NORTH AND SOUTH NOWHERE, THEIR HEIRS AND THEIR MANY FRIENDS"
    headers = [
        ("MIT", wordings.MIT_TEXT),
        ("BSD-2-Clause", wordings.BSD_2_TEXT),
        ("BSD-3-Clause", wordings.BSD_3_TEXT),
        (
            "BSD-2-Clause",
            re.sub("THE COPYRIGHT HOLDERS?", holders, wordings.BSD_2_TEXT),
        ),
        ("BSD-3-Clause", re.sub(r"\d\.", "*", wordings.BSD_3_TEXT)),
    ]
    layouts = {
        "shebang": lambda header: f"#!/bin/sh\n\n{make_comment_header(header, '# ')}{code}",
        "php": lambda header: f"<?php\n/*\n{make_comment_header(header, ' * ')} */\n{code}",
        "docstring": lambda header: f'"""Helpers.\n\n{COPYRIGHT_LINE}\n\n{header}\n"""\n{code}',
        "plain": lambda header: header,
        "amid_code": lambda header: f"{code}{header}\n{code}",
        "last": lambda header: f"{code}{header}",
    }
    cases = [
        (f"{layout}/{i}", name, render(header))
        for layout, render in layouts.items()
        for i, (name, header) in enumerate(headers)
    ]
    assert detect_license_notices(spark, {path: text for path, _, text in cases}) == {
        path: name for path, name, _ in cases
    }


def test_surrounding_text_does_not_affect_notice_detection(spark):
    # The sentences are synthetic, and none is an exact copy of a template.
    sentences = {
        "This project is licensed under the MIT License.": "MIT",
        "Distributed under the MIT License.": "MIT",
        "// This source code is licensed under the MIT license found in the\n"
        "// LICENSE file in the root directory of this source tree.": "MIT",
        "# Our little parser is made available under the Apache\n# License, Version 2.0, to everyone.": "Apache-2.0",
        "Use of this module is governed by a BSD 3-Clause license kept beside it.": "BSD-3-Clause",
        "You may share it under the GNU Lesser General Public License, version 3, if you wish.": "LGPL-3.0",
        "You may share it under the GNU General Public License, version 2, if you wish.": "GPL-2.0",
        "All photographs here are offered under CC BY-NC-SA 4.0 by their makers.": "CC-BY-NC-SA-4.0",
        "All photographs here are offered under CC BY 4.0 by their makers.": "CC-BY-4.0",
        "We give these scripts away under the Unlicense as they are.": "Unlicense",
        "Made by Example Works, with all rights\nreserved by its owners": wordings.RIGHTS_RESERVED,
        "This project is licensed under the Apache License, Version 1.1.": UNRECOGNIZED,
        "This work is licensed under the terms that we sent you.": UNRECOGNIZED,
        "She studied at MIT and lost her driving licence there.": None,
    }
    cases = [
        (f"{padding}/{i}", name, "word " * padding + sentence + " word" * padding)
        for padding in (0, 200, 405)
        for i, (sentence, name) in enumerate(sentences.items())
    ]
    assert detect_license_notices(spark, {path: text for path, _, text in cases}) == {
        path: name for path, name, _ in cases if name
    }


def test_restricted_files_are_not_classified_as_permissive(spark):
    # The notices are synthetic.
    cases = {
        "// SPDX-License-Identifier: BUSL-1.1": UNRECOGNIZED,
        "// SPDX-License-Identifier: EPL-2.0": UNRECOGNIZED,
        "Licensed under GPLv3": UNRECOGNIZED,
        "# License: ask our lawyers": UNRECOGNIZED,
        "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.": UNRECOGNIZED,
        "This code is NOT licensed under the MIT License. Confidential. All rights reserved.": wordings.RIGHTS_RESERVED,
        "It is no longer distributed under the\n# Apache License, Version 2.0.": UNRECOGNIZED,
        "It isn't released under the MIT License but licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Unlike the MIT License, our terms forbid resale.": None,
        wordings.gnu_header("GNU General Public License", "1"): "GPL-1.0",
        wordings.gnu_header("GNU Library General Public License", "2"): "LGPL-2.0",
        "Subject to the Mozilla Public License Version 1.1.": "MPL-1.1",
    }
    expected = {str(i): name for i, name in enumerate(cases.values()) if name}
    assert (
        detect_license_notices(spark, {str(i): text for i, text in enumerate(cases)})
        == expected
    )


def test_strictest_notice_takes_precedence_and_each_template_matches_its_license(spark):
    # The notices are synthetic.
    bundled_notice = (
        f"\n\nIt includes a parser under these terms:\n\n{wordings.MIT_TEXT}"
    )
    cases = {
        f"Licensed under the GNU General Public License, version 3.{bundled_notice}": "GPL-3.0",
        f"{LGPL_HEADER}\n\nThe pictures are licensed under CC BY-NC 4.0.{bundled_notice}": "CC-BY-NC-4.0",
        f"// SPDX-License-Identifier: BUSL-1.1{bundled_notice}": UNRECOGNIZED,
        "// SPDX-License-Identifier: (MIT OR ISC) AND LicenseRef-Example": UNRECOGNIZED,
        "// SPDX-License-Identifier: MIT OR Apache-2.0": "MIT",
        "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": "Apache-2.0",
        "<!-- SPDX-License-Identifier: MIT. Enjoy it -->": "MIT",
        "Business Source License 1.1\n\nChange License: Apache License, Version 2.0": UNRECOGNIZED,
        f'{wordings.APACHE_HEADER}\n\nWith the "Commons Clause", you may not sell it.': UNRECOGNIZED,
        "Released under the MIT License, for non-commercial use only.": UNRECOGNIZED,
        f"{wordings.BSD_3_TEXT}\n\nIt may not be used for commercial purposes.": UNRECOGNIZED,
        "Released under the Unlicense for any purpose, commercial or non-commercial.": "Unlicense",
        "Her driving licence is for personal use only.": None,
    }
    for name, variants in wordings.TEMPLATES.items():
        cases |= {
            f"{padding}{template} {padding}": name
            for template in variants
            for padding in ("", "word " * 9)
        }
    detected = detect_license_notices(
        spark, {str(i): text for i, text in enumerate(cases)}
    )
    assert {text: detected.get(str(i)) for i, text in enumerate(cases)} == cases


def terms(text):
    words = re.findall(r"[a-z]+|\d\.\d", text.lower())
    return Counter([*words, *zip(words, words[1:])])


def find_closest_template(text, templates, max_words=math.inf):
    """Return (cosine, license, evidence) for the closest template of at most `max_words` words, using dense TF-IDF."""
    corpus = [
        (name, template, terms(template))
        for name, variants in templates.items()
        for template in variants
    ]

    def compute_tfidf(counts):
        idf = {
            term: 1
            + math.log(
                (1 + len(corpus)) / (1 + sum(term in entry[2] for entry in corpus))
            )
            for term in counts
        }
        return Counter(
            {term: (1 + math.log(count)) * idf[term] for term, count in counts.items()}
        )

    text_vec, matches = compute_tfidf(terms(text)), []
    for name, template_vec in (
        (name, compute_tfidf(counts))
        for name, template, counts in corpus
        if len(template.split()) <= max_words
    ):
        evidence = sum(
            text_vec[term] * weight for term, weight in template_vec.items()
        ) / math.hypot(*template_vec.values())
        matches.append(
            (evidence / (math.hypot(*text_vec.values()) or 1), name, evidence)
        )
    return max(matches)


def test_cosine_similarity_matches_dense_reference(spark):
    templates = {
        "one": ["red green blue", "red red yellow 2.0"],
        "two": ["green yellow black red"],
    }
    passages = [
        "Red, green; BLUE",
        "yellow black and unknown words",
        "red red red 2.0",
        "nothing shared",
    ]
    matches_df = match_templates(
        spark.createDataFrame(list(enumerate(passages)), "passage int, text string"),
        templates,
    )
    expected = {
        i: pytest.approx(find_closest_template(text, templates))
        for i, text in enumerate(passages[:3])
    }
    assert {
        row.passage: (row.cosine, row.license, row.evidence)
        for row in matches_df.collect()
    } == expected


def test_random_tree_matches_brute_force_window_scan_and_ancestor_lookup(spark):
    templates = {
        "one": ["red green license blue"],
        "two": ["green yellow black license red white pink"],
    }
    rng = random.Random(0)
    words_by_path = {}
    declared_licenses = {}
    for i in range(200):
        path = "/".join(
            [
                *rng.choices("abc", k=rng.randrange(4)),
                rng.choice(["LICENSE", *[str(i)] * 9]),
            ]
        )
        notice = [
            word
            for word in rng.choice([*templates.values()])[0].split()
            if rng.random() < 0.7
        ]
        words_by_path[path] = [
            "license",
            *["word"] * rng.randrange(3),
            *notice,
            *["word"] * rng.randrange(20),
        ]
    for path, words in words_by_path.items():
        windows = [
            (words[start : start + size], size)
            for size in (4, 7)
            for start in range(max(1, len(words) - size + 1))
        ]
        matches = [
            find_closest_template(" ".join(window), templates, size)
            for window, size in [(words, math.inf), *windows]
        ]
        if strong_matches := [
            (evidence, name)
            for cosine, name, evidence in matches
            if cosine >= MIN_COSINE
        ]:
            declared_licenses[path] = max(strong_matches)[1]
        elif path.endswith("LICENSE"):
            declared_licenses[path] = UNRECOGNIZED

    def resolve_license(path):
        sources = [
            path,
            *(str(parent / "LICENSE") for parent in PurePosixPath(path).parents),
        ]
        return next(
            (
                (path, declared_licenses[source], source)
                for source in sources
                if source in declared_licenses
            ),
            (path, None, None),
        )

    result_df = scan_licenses(
        documents(
            spark, list(map(" ".join, words_by_path.values())), path=list(words_by_path)
        ),
        templates,
    )
    assert collect_tuples(result_df, "path", "license", "declared_in") == sorted(
        map(resolve_license, words_by_path)
    )


def test_empty_input(spark):
    assert collect_license_scan(spark, [], []) == []
