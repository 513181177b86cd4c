"""Find the licence of each file by its text, or by the licence file of the nearest directory above."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.staging import staged
from clinlake.llm.text_words import lowered_words

# How each licence is named: in short notices, in the standard headers of source files (their first paragraph, which
# says the version) and at the top of licence files.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "MIT": [
        "Released under the MIT License.", "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "proprietary": ["All rights reserved."],
}
# The GNU licences share their wording: name, what it covers in the header, version, and date of the licence.
for _name, _title, _covered, _version, _date in [
    ("GPL-2.0", "GNU General Public License", "program", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "program", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "library", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "library", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "program", "3", "19 November 2007"),
]:
    NOTICES[_name] = [
        f"This work is licensed under the {_title}, version {_version}.", f"Licensed under the {_title}, version {_version}.",
        f"This {_covered} is free software; you can redistribute it and/or modify it under the terms of the {_title} as published by "
        f"the Free Software Foundation; either version {_version} of the License, or (at your option) any later version.",
        f"{_title} Version {_version}, {_date}"]
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)([.-].*)?$"
COPYRIGHT = (b"copyright", b"\xc2\xa9", b"c")  # first word of the lines that often stand above a notice
MOST_WORDS = 300_000  # distinct words that a task gathers before it passes them on


def words_of(line: str) -> list[bytes]:
    """Lower-cased words without punctuation around them."""
    return [word for word in (raw.strip(b".,;:()[]<>\"'*#/-") for raw in lowered_words(line)) if word]


def document_frequencies(files: DataFrame) -> DataFrame:
    """(word, files): in how many texts each word occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(set(words_of(text or "")))
                if len(found) > MOST_WORDS:
                    yield pd.DataFrame({"word": found.keys(), "files": found.values()})
                    found = Counter()
        yield pd.DataFrame({"word": found.keys(), "files": found.values()})

    return files.select("text").mapInPandas(count, "word binary, files long").groupBy("word").agg(F.sum("files").alias("files"))


def passages(path: str | None, text: str) -> Iterator[tuple[int, list[bytes]]]:
    """(number of the first line, words) of all that may be a notice: each line, each paragraph, and a whole licence file.

    A paragraph ends at a line without words, such as one that only has a
    comment mark.  Copyright lines at its start don't count.
    """
    lines = [words_of(line) for line in text.split("\n")]
    for number, line in enumerate(lines):
        if line:
            yield number, line
    start = 0
    for end in [k for k, line in enumerate(lines) if not line] + [len(lines)]:
        while start < end and lines[start][0] in COPYRIGHT:
            start += 1
        if end - start > 1:
            yield start, [word for line in lines[start:end] for word in line]
        start = end + 1
    if path is not None and re.match(LICENSE_FILE, path.rsplit("/", 1)[-1]):
        yield 0, [word for line in lines for word in line]


def read_license_texts(folder: str) -> dict[str, list[str]]:
    """Whole licence texts from the files of ``folder``, each named for its licence, to add to NOTICES."""
    texts: dict[str, list[str]] = {}
    for file in sorted(Path(folder).iterdir()):
        if file.is_file():
            texts[file.name.removesuffix(".txt")] = [file.read_text(encoding="utf-8", errors="replace")]
    return texts


def matching_passages(files: DataFrame, notices: dict[str, list[str]], least: float = 0.8) -> DataFrame:
    """(path, license, score, line): the best match of each file of ``files`` (path, text) that has one.

    A passage matches a notice if it has all its numbers, as versions differ in
    nothing else, and the cosine of their TF-IDF vectors is ``least`` or more;
    ties go to the earlier line, then to the licence first by name.  The rarity
    of words is taken over all files.  A passage's words outside the notices
    only lower its cosine, so those that fail without them are out at once;
    just the rest need the rarity of all their words.
    """
    frequencies = staged(document_frequencies(files), "word_files")
    total = files.count()
    rarity = F.log((F.lit(total) + 1) / (F.col("files") + 1)) + 1
    targets = [(name, Counter(words_of(text))) for name, texts in sorted(notices.items()) for text in texts]
    known = sorted({word for _, counts in targets for word in counts})
    weight = dict.fromkeys(known, math.log(total + 1) + 1) | {
        bytes(word): value for word, value in frequencies.where(F.col("word").isin([bytearray(w) for w in known])).select(
            "word", rarity).collect()}
    place = {word: k for k, word in enumerate(known)}
    vectors = np.array([[counts[word] * weight[word] for word in known] for _, counts in targets])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    numbers = [{word for word in counts if word[:1].isdigit()} for _, counts in targets]

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, text in batch.itertuples(index=False):
                for number, passage in passages(path, text or ""):
                    own = Counter(passage)
                    inside = [(place[word], times * weight[word]) for word, times in own.items() if word in place]
                    if not inside:
                        continue
                    at, values = map(np.array, zip(*inside))
                    products, norm = vectors[:, at] @ values, float(np.linalg.norm(values))
                    for target in np.flatnonzero(products >= least * norm * (1 - 1e-9)):
                        if not numbers[target] <= own.keys():
                            continue
                        others = [(word, times) for word, times in own.items() if word not in place]
                        rows.append((path, number, int(target), float(products[target]), norm ** 2, others))
            yield pd.DataFrame(rows, columns=["path", "line", "target", "product", "inside", "others"])

    found = files.select("path", "text").mapInPandas(
        candidates, "path string, line int, target int, product double, inside double, "
                    "others array<struct<word: binary, times: int>>")
    found = staged(found.withColumn("passage", F.monotonically_increasing_id()), "license_passages")
    outside = found.select("passage", F.explode("others").alias("other")).join(
        frequencies, F.col("other.word") == F.col("word")).groupBy("passage").agg(
        F.sum((F.col("other.times") * rarity) ** 2).alias("outside"))
    names = F.array(*[F.lit(name) for name, _ in targets])
    return found.join(outside, "passage", "left").select(
        "path", F.element_at(names, F.col("target") + 1).alias("license"), "line",
        (F.col("product") / F.sqrt(F.col("inside") + F.coalesce("outside", F.lit(0.0)))).alias("score")).where(
        F.col("score") >= least).groupBy("path").agg(
        F.max_by(F.struct("license", "score", "line"), F.struct("score", -F.col("line"), F.col("license"))).alias("best")).select(
        "path", "best.*")


def directory(path: str | Column) -> Column:
    """The directory part of a path, '' at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licenses(files: DataFrame, notices: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """Add to ``files`` (path, text) license, score and license_path, the file that states it.

    A file's own notice comes first.  A file without one has the licence of
    the licence file in the nearest directory at or above its own; of several
    there, the one first by name.  Without any, and for a null path without a
    notice, all three are null.  Repeated paths are told apart by nothing:
    each row gets the best match of all texts under its path.  Null and empty
    texts have no notice of their own, and an empty table gives no rows.
    ``notices`` replaces NOTICES, for example by these and whole licence texts.
    """
    own = staged(matching_passages(files, notices or NOTICES, least), "file_licenses")
    name = F.regexp_extract("path", "[^/]*$", 0)
    stated = own.where(name.rlike(LICENSE_FILE)).groupBy(directory("path").alias("above")).agg(
        F.min_by(F.struct("license", "score", F.col("path").alias("license_path")), "path").alias("stated"))
    directories = files.where("path is not null").select(directory("path").alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    nearest = directories.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(stated, "above").groupBy(
        "directory").agg(F.max_by("stated", F.length("above")).alias("inherited"))
    found = files.select("path").join(own.select(F.col("path").alias("own_path"), F.struct(
        "license", "score", F.col("path").alias("license_path")).alias("own")), F.col("path") == F.col("own_path"), "left").join(
        nearest, directory("path") == F.col("directory"), "left")
    return found.select("path", F.coalesce("own", "inherited").alias("found")).select("path", "found.*")
