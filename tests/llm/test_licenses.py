"""Licence scan on standard headers and licence files, and its scores against a plain-Python TF-IDF."""

import math
from collections import Counter

import pytest

from clinlake.llm import licenses

APACHE = """# Copyright 2020 Some Body
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
import os"""


def gnu_header(version, mark=" * "):
    lines = f"""This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,"""
    return "/*\n" + "\n".join(mark + line for line in lines.split("\n")) + "\n */\nint main() {}"


MIT = """MIT License

Copyright (c) 2021 Some Body

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""

FILES = [  # made up for this test but for the licences' own wording
    ("a/apache.py", APACHE, "Apache-2.0"),
    ("a/two.c", gnu_header(2), "GPL-2.0"), ("a/three.c", gnu_header(3), "GPL-3.0"), ("a/three.sh", gnu_header(3, "# "), "GPL-3.0"),
    ("a/unknown.c", gnu_header(7), None),  # a version that no notice has
    ("b/COPYING", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Everyone may copy", "GPL-2.0"),
    ("c/LICENSE", "                                 Apache License\n                           Version 2.0, January 2004\n"
                  "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS", "Apache-2.0"),
    ("d/notice.txt", "Licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("e/LICENSE.txt", MIT, "MIT"), ("e/deep/er/x.py", "print()", "MIT"), ("e/deep/none", None, "MIT"),
    ("f/prose.txt", "The program of the day\nis free for all\nwho have a license to drive", None),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame([(p, t) for p, t, _ in FILES], "path string, text string").repartition(3)


def test_headers_titles_and_notices_name_their_version(files):
    got = {r.path: r.license for r in licenses.file_licenses(files).collect()}
    assert got == {path: name for path, _, name in FILES}


def test_scores_equal_a_plain_tf_idf(files):
    texts = [text or "" for _, text, _ in FILES]
    held = Counter(word for text in texts for word in set(licenses.words_of(text)))

    def vector(words):
        return {w: n * (math.log((len(texts) + 1) / (held[w] + 1)) + 1) for w, n in Counter(words).items()}

    def cosine(a, b):
        return sum(v * b.get(w, 0) for w, v in a.items()) / math.prod(math.sqrt(sum(v * v for v in x.values())) for x in (a, b))

    want = {}
    for path, text, _ in FILES:
        scores = [(cosine(vector(words), vector(own)), -line, name)
                  for line, words in licenses.passages(path, text or "")
                  for name, notices in licenses.NOTICES.items() for own in map(licenses.words_of, notices)
                  if {w for w in own if w[:1].isdigit()} <= set(words)]
        if scores and max(scores)[0] >= 0.8:
            want[path] = max(scores)[0]
    got = {r.path: r.score for r in licenses.matching_passages(files, licenses.NOTICES).collect()}
    assert got == pytest.approx(want)


def test_whole_licence_files_against_given_texts(spark, tmp_path):
    own = "\n\n".join(f"Section {k}. The holder of farm {k} may sow, reap and share corn." for k in range(30))
    (tmp_path / "Corn-1.0.txt").write_text(own)
    texts = licenses.read_license_texts(str(tmp_path))
    frame = spark.createDataFrame([("x/LICENSE", "Corn for all\n\n" + own), ("x/y/z.txt", "code"), ("x/other.txt", own), ("x/other.txt", own),
                                   (None, "The MIT License (MIT)")], "path string, text string")
    got = {(r.path, r.license, r.license_path) for r in licenses.file_licenses(frame, licenses.NOTICES | texts).collect()}
    assert got == {("x/LICENSE", "Corn-1.0", "x/LICENSE"), ("x/y/z.txt", "Corn-1.0", "x/LICENSE"), ("x/other.txt", "Corn-1.0", "x/LICENSE"),
                   (None, None, None)}
    assert licenses.file_licenses(frame.limit(0)).count() == 0
