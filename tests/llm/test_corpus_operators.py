"""The corpus operators against plain-Python versions, on small tables with odd rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ontime.llm import licenses, line_dedup, repeated_passages
from ontime.llm.fm_index import SequenceIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns that operators use inside; they must not get in the way.
SCHEMA = "doc_id long, text string, source string, id long, node string, size string, n string, body string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: NULL, empty, blank, repeated, nearly repeated and long ones."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)] + ["Été", " x", "|"]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, base = make(70), make(120)
    out = [None, "", " \n\t", "one", "One", "two words", "TWO WORDS", passage, base, base.upper(), base]
    out += [make(30) + " " + passage[3:] + "\n" + make(20) for _ in range(4)]
    for k in range(8):
        words = base.split()
        words[rng.randrange(120)] = f"changed{k}"
        out.append(" ".join(words))
    out += [make(3000), "same " * 300, "same " * 299, make(60) + "\n" + make(12)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", -1, "x", "y", "z", "b") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages(docs, texts):
    check_passages(docs, texts, 2000)


def test_passages_around_a_common_phrase(spark):
    # Invented texts: all hold one phrase, and some repeat 60 words around it.
    rng = random.Random(8)
    make = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    phrase, before, after = make(30), make(15), make(15)
    texts = {i: f"{make(60)} {phrase} {make(60)}" for i in range(40)}
    texts |= {i: f"{make(9)} {before} {phrase} {after} {make(9)}" for i in range(40, 50)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = docs.withColumnRenamed("doc_id", "id")
    _, kinds = repeated_passages._segments_and_kinds(rows, 50, 1000)
    held = {}
    for k in kinds.collect():
        held.setdefault(k["name"], []).append((k["id"], k["windows"] + 50))
    assert max(sum(n for _, n in group) for group in held.values() if len({i for i, _ in group}) > 1) <= 1000
    check_passages(docs, texts, 1000)


def check_passages(docs, texts, shard_words):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    found = by_id(repeated_passages.remove_repeated_passages(docs, shard_words=shard_words))
    for i, w in words.items():
        gone = {
            k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(50)
        }
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == (len(w), len(gone), kept)


def test_index_matches_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(20):
        sequences = [rng.integers(0, 3, rng.integers(1, 12)) for _ in range(8)]
        owners = rng.integers(0, 5, 8)
        index = SequenceIndex(sequences, owners)
        found = index.matches()
        text = lambda s: ",".join(map(str, s)) + ","
        for k, s in enumerate(sequences):
            others = ["," + text(o) for o, w in zip(sequences, owners) if w < owners[k]]
            for at in range(len(s)):
                lengths = [n for n in range(1, len(s) - at + 1) if any("," + text(s[at : at + n]) in o for o in others)]
                assert found[index.begin[k] + at] == max(lengths, default=0)


@pytest.mark.parametrize("tile_lines", [8192, 3])
def test_repeated_lines(docs, texts, tile_lines):
    earlier, expected = [], {}
    for i, text in texts.items():
        kept = []
        for line in (text or "").split("\n"):
            words = set(WORD.findall(lower(line)))
            if not any(100 * len(words & e) >= 80 * len(words | e) for e in earlier if words):
                kept.append(line)
            earlier.append(words)
        expected[i] = None if text is None else "\n".join(kept)
    assert {i: r["text"] for i, r in by_id(line_dedup.drop_repeated_lines(docs, tile_lines=tile_lines)).items()} == expected


def test_license_notices(spark):
    rows = [(1, "Some prose here.\nReleased under the MIT License."), (2, "A licensed driver reads."), (3, None), (4, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["line"], r["family"]) for r in found] == [(1, 1, "mit")]


def found_families(spark, texts):
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [sorted({r["family"] for r in found if r["doc_id"] == i}) for i in range(len(texts))]


def test_usual_license_notices(spark):
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public
 * License as published by the Free Software Foundation."""
    mpl = "// This Source Code Form is subject to the terms of the Mozilla\n// Public License, v. 2.0."
    texts = {
        "GNU General Public License v3": "gpl",
        "Apache License 2.0": "apache",
        "SPDX-License-Identifier: Apache-2.0": "apache",
        "GNU Lesser General Public License": "lgpl",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        gpl: "gpl",
        mpl: "mpl",
    }
    assert found_families(spark, texts) == [[f] for f in texts.values()]
    assert found_families(spark, ["Sold to the Mozilla\n\nPublic license plates."]) == [[]]


def test_names_without_a_license(spark):
    texts = [
        "She studied under the MIT professor for three years.",
        "Students from MIT and Apache helicopter pilots met.",
        "The director took artistic license with the story.",
    ]
    assert found_families(spark, texts) == [[], [], []]


def test_further_license_families(spark):
    texts = {
        "Released under the ISC License.": ["isc"],
        "SPDX-License-Identifier: CC0-1.0": ["cc0"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "Eclipse Public License - v 2.0": ["epl"],
        "Distributed under the Boost Software License, Version 1.0.": ["boost"],
        "Redistributions of source code must retain the above copyright notice": ["bsd"],
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED': ["mit"],
        "Licensed under Apache 2.0 or BSD 3-clause": ["apache", "bsd"],
        "Dual-licensed under MIT or Apache-2.0": ["apache", "mit"],
        "Available under MIT": ["mit"],
    }
    assert found_families(spark, texts) == list(texts.values())


def test_license_notices_in_long_paragraphs(spark):
    # Invented words around the notices.
    rng = random.Random(4)
    prose = lambda: " ".join(rng.choice(["ba", "ke", "lo", "mi"]) + rng.choice(["tan", "ser", "vol", "nik"]) for _ in range(300))
    mit, both = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0 or the MIT license."
    assert found_families(spark, [f"{prose()} {mit} {prose()}", f"{prose()} {both} {prose()}", prose()]) == [["mit"], ["apache", "mit"], []]


def test_license_sample_reaches_all_of_a_text(spark):
    rows = spark.createDataFrame([(1, "first line\n" + "a" * 30 + "\nlast"), (2, None), (3, "")], "id long, text string")
    pieces = licenses._sampled_pieces(rows, 10, 10).collect()
    assert "".join(r["piece"] for r in sorted(pieces, key=lambda r: r["place"])) == "first line\n" + "a" * 30 + "\nlast"
    assert licenses._sampled_pieces(rows, 2, 10).count() == 2
