import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from gapfold.llm import jobs
from gapfold.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from gapfold.llm.licenses import MIN_COSINE, TemplateIndex, scan_licenses
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    mutate_text,
    generate_text,
)
from tests.support import assert_rows_equal

SCHEMA = "repo string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
BSD_LICENSE_TEXT = max(
    (text for identifier, text in TEMPLATES if identifier == "BSD-3-Clause"), key=len
)

LGPL_HEADER = """/* Copyright (C) 2020 Example Authors. All rights reserved.
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version. */
int main(int argc, char **argv) { return run_loop(argc, argv, default_options()); }"""


def detect_licenses(*texts, templates=TEMPLATES, min_cosine=MIN_COSINE):
    return [
        tuple(match.values())
        for match in TemplateIndex(templates, min_cosine)
        .match(pa.array(texts))
        .to_pylist()
    ]


def test_each_template_matches_its_own_license():
    assert [
        license_id
        for license_id, _ in detect_licenses(*[text for _, text in TEMPLATES])
    ] == [name for name, _ in TEMPLATES]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("# SPDX-License-Identifier: MIT\nimport os", "MIT"),
        (LGPL_HEADER, "LGPL-2.1"),
        (
            "Copyright 2020 Example\nAll rights reserved.\n\n"
            + BSD_LICENSE_TEXT.replace(". ", ".\n\n"),
            "BSD-3-Clause",
        ),
        (f"All rights reserved.\n{generate_text(50, 1)}\n“{MIT}”", "MIT"),
        ("© All rights reserved.", ALL_RIGHTS_RESERVED),
        (
            "The general public may apply for a license under the new version of the law.",
            None,
        ),
        ("", None),
        ("GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "LGPL-2.0"),
        ("GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989", "GPL-1.0"),
        ("MOZILLA PUBLIC LICENSE\nVersion 1.1\n\nAll Rights Reserved.", "MPL-1.1"),
        ("Creative Commons Legal Code\n\nCC0 1.0 Universal", "CC0-1.0"),
        ("Licensed under CC BY-NC 3.0.", "CC-BY-NC-3.0"),
        ("Licensed under the Apache License, Version 2", "Apache-2.0"),
        (LGPL_HEADER.replace("2.1", "7.5"), "NOASSERTION"),
        ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */", "MIT OR Apache-2.0"),
        ("SPDX-License-Identifier: BSD-4-Clause", "BSD-4-Clause"),
        (
            "SPDX-License-Identifier: (GPL-2.0+ WITH Some-note) OR Zlib",
            "(GPL-2.0 WITH Some-note) OR NOASSERTION",
        ),
    ],
)
def test_detects_reworded_and_embedded_notices(text, expected):
    assert detect_licenses(text)[0][0] == expected


def test_cosine_similarity_matches_reference_tf_idf():
    templates = [("A", "red red green"), ("B", "green blue")]

    def unit_vector(text):
        weights = {
            word: (1 + math.log(n))
            * (
                1
                + math.log(
                    3
                    / (
                        1
                        + sum(
                            word in template_text.split()
                            for _, template_text in templates
                        )
                    )
                )
            )
            for word, n in Counter(re.findall("[a-z]+", text.lower())).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    text = "Red, green; red: RED other"
    cosine = sum(
        weight * unit_vector(text)[word]
        for word, weight in unit_vector("red red green").items()
    )
    assert detect_licenses(text, templates=templates, min_cosine=0.5) == [
        ("A", pytest.approx(cosine, abs=1e-4))
    ]


def test_files_inherit_from_nearest_licensed_directory(spark, as_if_large):
    cases = [
        (("r", "LICENSE", MIT), "MIT", None),
        (("r", "src/deep/er/a.py", "code"), "MIT", ""),
        (("r", "src/deep/er/a.py", "code"), "MIT", ""),
        (("r", "src/license.py", None), "MIT", ""),
        (
            ("r", "src/own.py", f"{generate_text(100_000, 1)}\n# {APACHE}"),
            "Apache-2.0",
            None,
        ),
        (("r", "vendor/COPYING.txt", APACHE), "Apache-2.0", None),
        (("r", "./vendor//lib/b.py", ""), "Apache-2.0", "vendor"),
        (("r", "vendored/c.py", "code"), "MIT", ""),
        (("r", "dual/LICENSE-MIT", MIT), "MIT", None),
        (("r", "dual/LICENSE-APACHE", APACHE), "Apache-2.0", None),
        (("r", "dual/d.py", "code"), "Apache-2.0 AND MIT", "dual"),
        (("r", "closed/LICENSE", "Ask us first."), "NOASSERTION", "closed"),
        (("r", "closed/e.py", "code"), "NOASSERTION", "closed"),
        (("r", None, "code"), None, None),
        (("r", "", "code"), "MIT", ""),
        (("other", "src/f.py", "code"), None, None),
        ((None, "LICENCE.md", APACHE), "Apache-2.0", None),
        ((None, "g.py", "code"), "Apache-2.0", ""),
    ]
    actual = scan_licenses(
        documents(spark, [file for file, *_ in cases], SCHEMA)
    ).collect()
    expected = [(file[1], *result) for file, *result in cases]
    assert_rows_equal(
        [(row.path, row.license, row.inherited_from) for row in actual], expected
    )
    assert_colliding_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [], SCHEMA)).collect() == []


def test_job_matches_brute_force_with_templates_dir(spark, tmp_path):
    # These license texts are synthetic.
    full_texts = {
        name: generate_text(400, seed)
        for seed, name in enumerate(["Alpha", "Beta", "Gamma"])
    }
    rng = random.Random(1)
    for name, text in full_texts.items():
        (tmp_path / f"{name}.txt").write_text(text)
    directories = [
        (repo, tuple(rng.choices("ab", k=rng.randint(0, 4))))
        for repo in "rs"
        for _ in range(40)
    ]
    license_by_dir = {
        directory: rng.choice(list(full_texts))
        for directory in rng.sample(directories, 9)
    }
    mutated_texts = {name: mutate_text(text, 9, 1) for name, text in full_texts.items()}
    files = [
        (repo, "/".join([*parts, "COPYING"]), mutated_texts[name])
        for (repo, parts), name in license_by_dir.items()
    ]
    files += [
        (repo, "/".join([*parts, "code.py"]), generate_text(30, 9))
        for repo, parts in directories
    ]
    documents(spark, files, SCHEMA).write.parquet(str(tmp_path / "files.parquet"))

    def find_nearest_license(repo: str, path: str) -> str | None:
        parts = tuple(path.split("/"))
        return next(
            filter(
                None,
                (
                    license_by_dir.get((repo, parts[:depth]))
                    for depth in reversed(range(len(parts)))
                ),
            ),
            None,
        )

    result_df = jobs.file_licenses(
        spark, str(tmp_path), templates_dir=str(tmp_path)
    ).select("repo", "path", "license")
    assert_rows_equal(
        result_df,
        [(repo, path, find_nearest_license(repo, path)) for repo, path, _ in files],
    )
