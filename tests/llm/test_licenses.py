"""The license scan, on made-up notices and against a plain search for the reported phrases."""

import random
import re

import pytest

from tessera.llm.licenses import LONGEST, NOTICES, scan_licenses, signatures

SCHEMA = "doc_id long, text string, words string, stops int, found int"


def _scan(spark, texts):
    df = spark.createDataFrame([(i, t, "x", 1, 1) for i, t in enumerate(texts)], SCHEMA)
    return sorted(scan_licenses(df.repartition(2)).collect(), key=lambda r: r["doc_id"])


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
    ("Apache License 2.0 and the Apache License", {"apache-2.0", "apache"}),
    ("either version 3 of the GNU General Public License", {}),
    ("GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
     "option) any later version", {"gpl-3-or-later"}),
    ("GPLv2 or later; LGPL 2.1; LGPL-2.0", {"gpl-2-or-later", "lgpl-2.1", "lgpl-2"}),
    ("GNU Lesser General Public License v2.1", {"lgpl-2.1"}),
    ("PHP License 3.01", {"php-3.01"}),
    ("CC BY-NC-SA 4.0", {"cc-by-nc-sa-4.0"}),
    ("Creative Commons Attribution-ShareAlike 4.0 International", {"cc-by-sa-4.0"}),
    ("https://creativecommons.org/licenses/by-nd/2.5/", {"cc-by-nd-2.5"}),
    ("BSD 3-Clause License", {"bsd-3-clause"}),
    ("permission is hereby granted, free of charge, to any person obtaining a copy of this", {"mit"}),
    ("a boost for software, a common license of the university", {}),
])
def test_the_most_specific_signature_wins(spark, text, labels):
    (row,) = _scan(spark, [text])
    assert {d["label"] for d in row["detections"]} == set(labels)


def test_places_of_notices_equal_a_plain_search(spark):
    draw = random.Random(3)
    parts = [*"gnu general public license apache cc by mit GNU Mit CC-BY mit-license x ü 7 ſ K".split(), "GNU General Public License", "\x00", "_", "\n"]
    texts = ["".join(p + draw.choice([" ", "  ", ", ", "-", ""]) for p in draw.choices(parts, k=draw.randrange(40))) for _ in range(300)]
    texts += [None, "", " \t\n", "apache license", "mit license " * 20_000, texts[0]]
    for text, row in zip(texts, _scan(spark, texts)):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = {(label, i) for phrase, label in NOTICES.items() for i, word in enumerate(words)
                  if word == phrase.split()[0] and words[i:i + len(phrase.split())] == phrase.split()}
        assert row["n_words"] == len(words)
        assert sorted(map(tuple, row["notices"])) == sorted(places)
        assert all(0 <= d["start"] < d["end"] <= len(words) for d in row["detections"])


def test_detections_inside_others_go(spark):
    # A general notice within a version's full name, and one outside of it.
    (row,) = _scan(spark, ["GNU General Public License GPL version 3, GPL"])
    assert [(d["start"], d["end"], d["label"]) for d in row["detections"]] == [(0, 7, "gpl-3"), (7, 8, "gpl")]


def test_signatures_fit_the_words_read_ahead():
    longest = max(len(re.sub(r"\(\?:([^()|]*)(\|[^()]*)?\)\??", r"\1", s.pattern).split()) for s in signatures())
    assert longest < LONGEST


def test_an_empty_table_gives_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
