"""Scan of texts for license notices.

A text is read as lower-case words. The scan stops only at words that begin a
signature, the keywords, and tries the signatures of that keyword in order, the
most specific first; the first that fits gives the detection. Afterwards a
detection goes that lies inside another one of at least its rank, so that
"apache license version 2 0" is not also reported as an unversioned notice.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import read_table

#: Words end at every ASCII character that is no letter or digit.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
#: No signature is longer, in words.
LONGEST = 26

#: Phrases whose every place is reported, whatever else is found there.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Signatures are regular expressions over words joined by single spaces. Each
# begins with its keyword, which should be rare in other texts; {v} stands for each of the versions listed. GNU
# licenses may add that later versions apply too.
LATER = "(?: of the license)? or(?: at your option)?(?: any)? later"
# Notices of a version, rank 3.
VERSIONED = [
    ("gpl-{v}", "gnu general public license(?: as published by the free software foundation)?(?: either)?(?: gpl)? (?:version |v)?{v}", "1 2 3"),
    ("gpl-{v}", "gnu gpl (?:version |v)?{v}", "1 2 3"),
    ("gpl-{v}", "gpl (?:version |v)?{v}", "1 2 3"),
    ("gpl-{v}", "gplv{v}", "1 2 3"),
    ("lgpl-{v}", "gnu (?:lesser|library) general public license(?: lgpl)? (?:version |v)?{v}", "2 2.1 3"),
    ("lgpl-{v}", "gnu lgpl (?:version |v)?{v}", "2 2.1 3"),
    ("lgpl-{v}", "lgpl (?:version |v)?{v}", "2 2.1 3"),
    ("lgpl-{v}", "lgplv{v}", "2 2.1 3"),
    ("agpl-{v}", "gnu affero general public license(?: agpl)? (?:version |v)?{v}", "1 3"),
    ("agpl-{v}", "gnu agpl (?:version |v)?{v}", "1 3"),
    ("agpl-{v}", "agpl (?:version |v)?{v}", "1 3"),
    ("agpl-{v}", "agplv{v}", "1 3"),
    ("gfdl-{v}", "gnu free documentation license(?: gfdl)? (?:version |v)?{v}", "1.1 1.2 1.3"),
    ("gfdl-{v}", "gfdl (?:version |v)?{v}", "1.1 1.2 1.3"),
    ("apache-{v}", "apache(?: software)? license (?:version |v)?{v}", "1.0 1.1 2.0"),
    ("apache-{v}", "apache (?:version |v)?{v}", "1.0 1.1 2.0"),
    ("apache-{v}", "apache org licenses license {v}", "1.0 1.1 2.0"),
    ("mpl-{v}", "mozilla public license(?: mpl)? (?:version |v)?{v}", "1.0 1.1 2.0"),
    ("mpl-{v}", "mpl (?:version |v)?{v}", "1.0 1.1 2.0"),
    ("epl-{v}", "eclipse public license(?: epl)? (?:version |v)?{v}", "1.0 2.0"),
    ("epl-{v}", "epl (?:version |v)?{v}", "1.0 2.0"),
    ("cddl-{v}", "common development and distribution license(?: cddl)? (?:version |v)?{v}", "1.0 1.1"),
    ("cddl-{v}", "cddl (?:version |v)?{v}", "1.0 1.1"),
    ("eupl-{v}", "european union public licen[cs]e(?: eupl)? (?:version |v)?{v}", "1.0 1.1 1.2"),
    ("eupl-{v}", "eupl (?:version |v)?{v}", "1.0 1.1 1.2"),
    ("osl-{v}", "open software license(?: osl)? (?:version |v)?{v}", "1.0 2.0 2.1 3.0"),
    ("afl-{v}", "academic free license(?: afl)? (?:version |v)?{v}", "1.2 2.0 2.1 3.0"),
    ("artistic-{v}", "artistic license (?:version |v)?{v}", "1.0 2.0"),
    ("boost-{v}", "boost software license (?:version |v)?{v}", "1.0"),
    ("boost-{v}", "bsl (?:version |v)?{v}", "1.0"),
    ("cecill-{v}", "cecill (?:version |v)?{v}", "1.0 1.1 2.0 2.1"),
    ("lppl-{v}", "latex project public license(?: lppl)? (?:version |v)?{v}", "1.0 1.1 1.2 1.3"),
    ("lppl-{v}", "lppl (?:version |v)?{v}", "1.0 1.1 1.2 1.3"),
    ("ofl-{v}", "sil open font license(?: ofl)? (?:version |v)?{v}", "1.0 1.1"),
    ("ofl-{v}", "ofl (?:version |v)?{v}", "1.0 1.1"),
    ("php-{v}", "php license (?:version |v)?{v}", "3.0 3.01"),
    ("zpl-{v}", "zope public license(?: zpl)? (?:version |v)?{v}", "1.1 2.0 2.1"),
    ("cpl-{v}", "common public license(?: cpl)? (?:version |v)?{v}", "1.0"),
    ("apsl-{v}", "apple public source license (?:version |v)?{v}", "1.0 1.1 1.2 2.0"),
    ("psf-{v}", "python software foundation license (?:version |v)?{v}", "2"),
    ("odc-by-{v}", "open data commons attribution license (?:version |v)?{v}", "1.0"),
    ("odbl-{v}", "open database license(?: odbl)? (?:version |v)?{v}", "1.0"),
]
# Conditions of the Creative Commons licenses: short forms and full names.
CC_CONDITIONS = {
    "by-nc-sa": ("by nc sa", "attribution non ?commercial share ?alike"),
    "by-nc-nd": ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    "by-nc": ("by nc", "attribution non ?commercial"),
    "by-nd": ("by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    "by-sa": ("by sa", "attribution share ?alike"),
    "by": ("by", "attribution"),
}
CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
# Texts and names that identify one license without a version, rank 2.
NAMED = [
    ("cc0", "cc0"),
    ("cc0", "creative commons zero"),
    ("cc0", "creativecommons org publicdomain zero"),
    ("bsd-2-clause", "bsd 2 clause"),
    ("bsd-2-clause", "bsd two clause"),
    ("bsd-2-clause", "simplified bsd license"),
    ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-3-clause", "bsd three clause"),
    ("bsd-3-clause", "modified bsd license"),
    ("bsd-4-clause", "bsd 4 clause"),
    ("bsd-4-clause", "original bsd license"),
    ("bsd-0-clause", "0bsd"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of"),
    ("mit", "expat license"),
    ("mit-0", "mit no attribution"),
    ("isc", "isc licen[cs]e"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("zlib", "zlib license"),
    ("zlib", "zlib libpng license"),
    ("unlicense", "unlicense"),
    ("unlicense", "unencumbered software released into the public domain"),
    ("wtfpl", "wtfpl"),
    ("beerware", "beerware"),
    ("json", "software shall be used for good not evil"),
    ("postgresql", "postgresql licen[cs]e"),
    ("openssl", "openssl license"),
    ("curl", "curl license"),
    ("ruby", "ruby license"),
    ("ncsa", "university of illinois ncsa open source license"),
    ("ncsa", "ncsa open source license"),
    ("ms-pl", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal license"),
    ("upl", "universal permissive license"),
    ("sspl", "server side public license"),
    ("busl", "business source license"),
    ("elastic", "elastic license"),
    ("vim", "vim license"),
    ("x11", "x11 license"),
    ("w3c", "w3c software(?: notice and)? license"),
    ("qpl", "q public license"),
    ("sleepycat", "sleepycat license"),
    ("gpl", "gpl"),
    ("gpl", "gnu gpl"),
    ("lgpl", "gnu (?:lesser|library) general public license"),
    ("lgpl", "lgpl"),
    ("agpl", "gnu affero general public license"),
    ("agpl", "agpl"),
    ("gfdl", "gnu free documentation license"),
    ("mpl", "mozilla public license"),
    ("epl", "eclipse public license"),
    ("artistic", "artistic license"),
    ("ofl", "open font license"),
    ("odbl", "open database license"),
]
# Notices that name no single license, rank 1.
GENERAL = [
    ("bsd", "bsd(?: style)? licen[cs]ed?"),
    ("apache", "apache licen[cs]ed?"),
    ("mit", "mit licen[cs]ed?"),
    ("creative-commons", "creative commons"),
    ("public-domain", "released into the public domain"),
    ("public-domain", "dedicated to the public domain"),
    ("proprietary", "rights reserved"),
    ("proprietary", "proprietary and confidential"),
    ("spdx", "spdx license identifier"),
]
#: How sure each rank is, from 0 to 1; a notice counts as rank 2.
CONFIDENCE = {3: 1.0, 2: 0.8, 1: 0.4}


class Signature(NamedTuple):
    label: str
    pattern: str
    rank: int

    @property
    def keyword(self) -> str:
        return re.match("[a-z0-9]+", self.pattern)[0]


def signatures() -> list[Signature]:
    """All signatures, in the order in which they are tried."""
    versioned = [*VERSIONED]
    for conditions, (short, name) in CC_CONDITIONS.items():
        versioned += [
            (f"cc-{conditions}-{{v}}", f"cc {short} {{v}}", CC_VERSIONS),
            (f"cc-{conditions}-{{v}}", f"creative commons {name}(?: license)?(?: version)? {{v}}", CC_VERSIONS),
            (f"cc-{conditions}-{{v}}", f"creativecommons org licenses {short} {{v}}", CC_VERSIONS),
        ]
    exact, open_ended = [], []
    for label, pattern, versions in versioned:
        # The longest version comes first, as "2.1" also begins like "2".
        for version in sorted(versions.split(), key=lambda v: v.endswith(".0") or "." not in v):
            whole, _, part = version.partition(".")
            words = f"{whole} {part}" if part.strip("0") else f"{whole}(?: 0)?"
            named = Signature(label.replace("{v}", version), pattern.replace("{v}", words), 3)
            exact.append(named)
            if "gpl" in label:
                open_ended.append(Signature(f"{named.label}-or-later", named.pattern + LATER, 3))
    return [*open_ended, *exact, *(Signature(*s, 2) for s in NAMED), *(Signature(*s, 1) for s in GENERAL)]


def _first_fit(rules: list[Signature]) -> str:
    """SQL for the detection at ``stop`` by the first signature that fits the words ahead, or null.

    Only the signatures of the stop's word are tried.
    """
    of_keyword: dict[str, list[str]] = defaultdict(list)
    for rule in rules:
        pattern = f"'^(?:{rule.pattern})(?= )'"
        end = f"stop.start + size(split(regexp_extract(stop.ahead, {pattern}, 0), ' '))"
        of_keyword[rule.keyword].append(
            f"IF(stop.ahead RLIKE {pattern}, struct(stop.start, {end} AS end, {rule.rank} AS rank, '{rule.label}' AS label), NULL)")
    return "CASE stop.word " + " ".join(f"WHEN '{k}' THEN coalesce({', '.join(fits)})" for k, fits in of_keyword.items()) + " END"


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row its id, ``n_words``, ``notices`` and ``detections``.

    Notices are the places of the phrases in ``NOTICES`` (label, start),
    detections what the signatures found (start, end, rank, label). Places
    count words from 0. Null and empty texts have no words and nothing found.
    Rows are scanned one by one, so ids may be null or repeated, and no text
    is cut, however long.
    """
    rules = signatures()
    keywords = sorted({rule.keyword for rule in rules} | {phrase.split()[0] for phrase in NOTICES})
    spaced = F.translate(F.coalesce(text_col, F.lit("")), string.ascii_uppercase + SEPARATORS,
                         string.ascii_lowercase + " " * len(SEPARATORS))
    words = documents.select(F.col(id_col), F.array_remove(F.split(spaced, " "), "").alias("words"))
    stops = F.filter(F.transform("words", lambda word, i: F.when(word.isin(keywords), i)), lambda i: i.isNotNull())
    ahead = F.transform(stops, lambda i: F.struct(
        i.alias("start"), F.get("words", i).alias("word"),
        F.concat(F.array_join(F.slice("words", i + 1, LONGEST), " "), F.lit(" ")).alias("ahead")))
    stopped = words.select(id_col, F.size("words").cast("long").alias("n_words"), ahead.alias("stops"))

    def places(phrase: str, label: str) -> Column:
        found = F.filter("stops", lambda stop: F.startswith(stop["ahead"], F.lit(f"{phrase} ")))
        return F.transform(found, lambda stop: F.struct(F.lit(label).alias("label"), stop["start"].alias("start")))

    notices = F.flatten(F.array(*(places(*notice) for notice in NOTICES.items())))
    fits = F.expr(f"filter(transform(stops, stop -> {_first_fit(rules)}), fit -> fit IS NOT NULL)")
    found = stopped.select(id_col, "n_words", notices.alias("notices"), fits.alias("found"))

    def is_inside_another(detection: Column, k: Column) -> Column:
        """Whether an earlier detection covers this one; as starts differ, only so many can reach it."""
        before = F.slice("found", F.greatest(k + 2 - LONGEST, F.lit(1)), F.least(k, F.lit(LONGEST - 1)))
        return F.exists(before, lambda d: (d["end"] >= detection["end"]) & (d["rank"] >= detection["rank"]))

    return found.select(id_col, "n_words", "notices", F.filter("found", lambda d, k: ~is_inside_another(d, k)).alias("detections"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The license notices in every document, with the labels of all signatures."""
    scanned = scan_licenses(read_table(spark, tables, "documents"))

    def listed(*labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")

    sure = F.transform("detections.rank", lambda rank: F.element_at(F.create_map(*map(F.lit, sum(CONFIDENCE.items(), ()))), rank))
    noticed = F.transform("notices", lambda _: F.lit(CONFIDENCE[2]))
    return scanned.select(
        "doc_id", "n_words", F.size("notices").cast("long").alias("n_base"),
        F.array_min("notices.start").cast("long").alias("first_word"),
        F.array_max("notices.start").cast("long").alias("last_word"),
        listed(F.col("notices.label")).alias("base_labels"),
        listed(F.col("notices.label"), F.col("detections.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat(sure, noticed)), F.lit(0.0)).alias("score"),
    )
