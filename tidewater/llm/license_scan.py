"""License detection with ordered signature rules, in DataFrame functions only.

A text is folded to lower-case words with single spaces. Each rule is a regular
expression over that form and only runs where a fixed part of one of its
alternatives occurs; no rule runs on a text that has none of these parts. Both
filters are derived from the expressions, so they never hide a match. Rules
have a priority, by how surely they name a license. Where detections overlap,
one that lies inside another of the same or a higher priority is dropped, so
"Apache License, Version 2.0" is reported as that and not also as some Apache
license. License texts are also known by sentences of their own.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

# Phrases that are always reported, wherever their words stand consecutively, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licenses: label, name, SPDX identifier, and address of the text. The last three are regular
# expressions over lower-case words; punctuation has become spaces, so "2.0" reads "2 0".
LICENSES = (
    ("gpl-3.0", "gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?3", "gpl 3 0(?: only| or later)?", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v )?2", "gpl 2 0(?: only| or later)?", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("lgpl-3.0", "gnu lesser general public license (?:version |v )?3", "lgpl 3 0(?: only| or later)?", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "gnu (?:lesser|library) general public license (?:version |v )?2 1", "lgpl 2 1(?: only| or later)?", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl", "gnu (?:lesser|library) general public license", "lgpl", "gnu org (?:copyleft|licenses) lgpl"),
    ("agpl-3.0", "gnu affero general public license(?: version 3| v3)?", "agpl 3 0(?: only| or later)?", "gnu org licenses agpl"),
    ("gfdl", "gnu free documentation license", "gfdl 1 [123](?: only| or later)?", "gnu org licenses fdl"),
    ("gpl", "gnu (?:general public license|gpl)", "gpl", "gnu org (?:copyleft|licenses) gpl"),
    ("apache-2.0", "apache license (?:version |v )?2(?: 0)?", "apache 2 0", "apache org licenses license 2 0"),
    ("apache-1.1", "apache (?:software )?license (?:version |v )?1 1", "apache 1 1", "apache org licenses license 1 1"),
    ("apache-1.0", "apache (?:software )?license (?:version |v )?1 0", "apache 1 0", "apache org licenses license 1 0"),
    ("apache", "apache (?:software )?license", "apache", "apache org licenses"),
    ("mit", "(?:the )?(?:mit|expat) licen[cs]e", "mit", "opensource org licenses? mit"),
    ("mit-0", "mit no attribution(?: license)?", "mit 0", "opensource org licenses? mit 0"),
    ("cc-by-nc-nd", "cc by nc nd(?: [1-4] 0)?", "cc by nc nd [1-4] 0", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa(?: [1-4] 0)?", "cc by nc sa [1-4] 0", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "cc by nc(?: [1-4] 0)?", "cc by nc [1-4] 0", "creativecommons org licenses by nc"),
    ("cc-by-nd", "cc by nd(?: [1-4] 0)?", "cc by nd [1-4] 0", "creativecommons org licenses by nd"),
    ("cc-by-sa", "cc by sa(?: [1-4] 0)?", "cc by sa [1-4] 0", "creativecommons org licenses by sa"),
    ("cc-by", "cc by(?: [1-4] 0)?", "cc by [1-4] 0", "creativecommons org licenses by"),
    ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike", "cc by nc sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s", "cc by nc nd", "creativecommons org licenses by nc nd"),
    ("cc-by-nc", "creative commons attribution non ?commercial", "cc by nc", "creativecommons org licenses by nc"),
    ("cc-by-sa", "creative commons attribution share ?alike", "cc by sa", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s", "cc by nd", "creativecommons org licenses by nd"),
    ("cc-by", "creative commons attribution", "cc by", "creativecommons org licenses by"),
    ("cc0-1.0", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0", "creativecommons org publicdomain zero"),
    ("public-domain", "(?:dedicated to|released into|placed in|in) the public domain", "pddl 1 0", "creativecommons org publicdomain mark"),
    ("unlicense", "(?:the )?unlicense", "unlicense", "unlicense org"),
    ("bsd-2-clause", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd) license", "bsd 2 clause", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd) license", "bsd 3 clause", "opensource org licenses? bsd 3 clause"),
    ("bsd-4-clause", "(?:bsd 4 clause|4 clause bsd|original bsd) license", "bsd 4 clause", "spdx org licenses bsd 4 clause"),
    ("0bsd", "(?:zero clause bsd|bsd zero clause|0bsd) license", "0bsd", "opensource org licenses? 0bsd"),
    ("bsd", "bsd(?: style)? license", "bsd", "opensource org licenses? bsd"),
    ("isc", "isc license", "isc", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla public license (?:version |v )?2(?: 0)?", "mpl 2 0", "mozilla org mpl 2 0"),
    ("mpl-1.1", "mozilla public license (?:version |v )?1 1", "mpl 1 1", "mozilla org mpl 1 1"),
    ("mpl", "mozilla public license", "mpl", "mozilla org mpl"),
    ("epl-2.0", "eclipse public license (?:version |v )?2(?: 0)?", "epl 2 0", "eclipse org legal epl 2 0"),
    ("epl-1.0", "eclipse public license (?:version |v )?1(?: 0)?", "epl 1 0", "eclipse org legal epl v10"),
    ("epl", "eclipse public license", "epl", "eclipse org legal epl"),
    ("eupl-1.2", "european union public licence(?: v?(?:ersion )?1 2)?", "eupl 1 2", "joinup ec europa eu .{0,40}eupl"),
    ("cddl-1.0", "common development and distribution license", "cddl 1 0", "opensource org licenses? cddl 1 0"),
    ("cpl-1.0", "common public license(?: version 1 0)?", "cpl 1 0", "opensource org licenses? cpl1 0"),
    ("bsl-1.0", "boost software license(?: version 1 0)?", "bsl 1 0", "boost org license 1 0"),
    ("busl-1.1", "business source license(?: 1 1)?", "busl 1 1", "mariadb com bsl11"),
    ("sspl-1.0", "server side public license(?: v?(?:ersion )?1)?", "sspl 1 0", "mongodb com licensing server side public license"),
    ("artistic-2.0", "artistic license 2 0", "artistic 2 0", "opensource org licenses? artistic 2 0"),
    ("artistic", "artistic license", "artistic 1 0", "opensource org licenses? artistic"),
    ("zlib", "zlib(?: libpng)? license", "zlib", "zlib net zlib license"),
    ("postgresql", "postgresql license", "postgresql", "postgresql org about licence"),
    ("python-2.0", "python software foundation license(?: version 2)?", "(?:python|psf) 2 0", "docs python org .{0,20}license"),
    ("ofl-1.1", "sil open font license(?: version 1 1)?", "ofl 1 1", "scripts sil org ofl"),
    ("odbl-1.0", "open database license(?: v1 0)?", "odbl 1 0", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "open data commons attribution license", "odc by 1 0", "opendatacommons org licenses by"),
    ("wtfpl", "(?:the )?wtfpl(?: license)?", "wtfpl", "wtfpl net"),
    ("ms-pl", "microsoft public license", "ms pl", "opensource org licenses? ms pl"),
    ("ms-rl", "microsoft reciprocal license", "ms rl", "opensource org licenses? ms rl"),
    ("afl-3.0", "academic free license(?: version| v)?(?: ?3 0)?", "afl 3 0", "opensource org licenses? afl 3 0"),
    ("osl-3.0", "open software license(?: version| v)?(?: ?3 0)?", "osl 3 0", "opensource org licenses? osl 3 0"),
    ("upl-1.0", "universal permissive license(?: v?(?:ersion )?1 0)?", "upl 1 0", "oss oracle com licenses upl"),
    ("ncsa", "(?:university of illinois )?ncsa open source license", "ncsa", "opensource org licenses? ncsa"),
    ("proprietary", "all rights reserved", "licenseref proprietary", "proprietary license agreement"),
)
# Sentences of the license texts themselves, which often stand without the license's name: label and expression.
SENTENCES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-3-clause", "nor the names of (?:its |any )?contributors may be used to endorse or promote products derived from this software"),
    ("isc", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it"),
    ("lgpl", "this library is free software you can redistribute it and or modify it"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed"),
)
#: Priorities of the kinds of rules, surest first, and the score each gives.
SCORES = {1: 1.0, 2: 0.95, 3: 0.9}
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def fixed_parts(pattern: str) -> list[list[str]]:
    """For each alternative of ``pattern``, the parts that every match of it contains.

    Expressions may hold groups ``(?:a|b)``, optional groups and characters, sets, and gaps like ``.{0,9}``.
    """
    pattern = re.sub(r"\.\{\d+,\d+\}|\[[^]]*\]\??|[^()]\?", "\0", pattern)
    before = None
    while before != pattern:
        before, pattern = pattern, re.sub(r"\(\?:[^()]*\)\?", "\0", pattern)
    choices = [p.split("|") for p in re.split(r"\(\?:([^()]*)\)", pattern)]
    return [[part for part in "".join(parts).split("\0") if part] for parts in product(*choices)]


def rules() -> list[tuple[int, str, list[str], str]]:
    """Priority, label, keywords and expression of every rule; a match contains one of the keywords at least.

    Each license has one for an SPDX tag, one for a statement that something is under it, one for the address
    of its text, and one for its bare name. Some have more for sentences of their text, as sure as a statement.
    """
    found = [(2, label, sorted({max(parts, key=len) for parts in fixed_parts(f" {x}")}), f" {x}(?= )") for label, x in SENTENCES]
    for label, name, spdx, address in LICENSES:
        under = " (?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?"
        for priority, start, what in ((1, " spdx license identifier ", spdx), (1, under, name), (2, " ", address), (3, " ", name)):
            keywords = fixed_parts((" " if start == under else start) + what)
            found.append((priority, label, sorted({max(parts, key=len) for parts in keywords}), f"{start}{what}(?= )"))
    return found


def _notice() -> str:
    """An expression that finds something in every text, as it was written, in which a rule or phrase matches."""
    expressions = [f" {x}" for x in (*PHRASES, *(x for _, x in SENTENCES))] + [f" {x}" for _, name, _, address in LICENSES for x in (name, address)]
    parts = {max(p, key=len) for x in expressions for p in fixed_parts(x) if not any("licen" in part for part in p)}
    least = sorted(p for p in parts if not any(q != p and q in p for q in parts))
    inner, starting = ("|".join(p.strip().replace(" ", "[^0-9a-z]+") for p in least if p.startswith(" ") == word) for word in (False, True))
    firsts = "".join(sorted({p[1] for p in least if p.startswith(" ")}))
    return f"(?i)licen|{inner}|(?<![0-9a-z])(?=[{firsts}])(?:{starting})"  # the alternatives are only tried where a word starts


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(folded: Column, rule: Column) -> Column:
    """Detections of ``rule`` in ``folded``: first and last word (counted negatively, to sort long ones first)."""
    between = F.split(folded, rule["pattern"], -1)
    hits = F.regexp_extract_all(folded, rule["pattern"], F.lit(0))
    steps = F.arrays_zip(F.transform(between, _spaces).alias("skip"), F.transform(hits, _spaces).alias("take"))
    none = F.array().cast("array<struct<first: int, minus_last: int, priority: int, label: string>>")
    return F.aggregate(
        F.filter(steps, lambda s: s["take"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda a, s: F.struct(
            (a["at"] + s["skip"] + s["take"]).alias("at"),
            F.array_append(
                a["found"],
                F.struct(
                    (a["at"] + s["skip"]).alias("first"),
                    (1 - a["at"] - s["skip"] - s["take"]).alias("minus_last"),
                    rule["priority"].alias("priority"),
                    rule["label"].alias("label"),
                ),
            ).alias("found"),
        ),
        lambda a: a["found"],
    )


def _resolved(found: Column) -> Column:
    """``found`` without the detections inside another of the same or a higher priority.

    Sorted by start, longest first, a detection can only lie inside an earlier one; so it is enough to know
    how far the earlier ones of each priority reach.
    """
    none = F.array().cast("array<struct<first: int, minus_last: int, priority: int, label: string>>")
    reach = [F.lit(-1).alias(f"to{p}") for p in SCORES]

    def step(a: Column, d: Column) -> Column:
        last = -d["minus_last"]
        covered = F.greatest(*(F.when(d["priority"] >= p, a[f"to{p}"]).otherwise(-1) for p in SCORES)) >= last
        further = [F.when(d["priority"] == p, F.greatest(a[f"to{p}"], last)).otherwise(a[f"to{p}"]).alias(f"to{p}") for p in SCORES]
        return F.struct(F.when(covered, a["kept"]).otherwise(F.array_append(a["kept"], d)).alias("kept"), *further)

    return F.aggregate(F.array_sort(found), F.struct(none.alias("kept"), *reach), step, lambda a: a["kept"])


def with_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``licenses``: a struct of what each ``text`` says about licenses.

    ``n_words`` counts the words; ``phrases`` holds the first word and label of every place of a phrase in
    ``PHRASES``; ``detections`` holds first and last word, priority and label of what the rules found after
    resolving overlaps. Words count from 0. A null or empty text has no words and nothing found. A column
    ``licenses`` is replaced, all others pass through.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    spaced = F.trim(F.regexp_replace(text, _BETWEEN_WORDS, " "))
    notice = text.rlike(_notice())
    book = F.array(
        *(
            F.struct(F.lit(p).alias("priority"), F.lit(label).alias("label"), F.lit(k).alias("keyword"), F.lit(x).alias("pattern"))
            for p, label, keywords, x in rules()
            for k in keywords  # a match found by two keywords counts once, as overlaps are resolved
        )
    )
    one = F.filter(F.array(F.concat(F.lit(" "), F.translate(spaced, upper, lower), F.lit(" "))), lambda t: F.length(t) > 2)

    def phrases(t: Column) -> Column:
        places = [
            F.transform(
                _matches(t, F.struct(F.lit(0).alias("priority"), F.lit(label).alias("label"), F.lit(f" {phrase}(?= )").alias("pattern"))),
                lambda m: F.struct(m["first"].alias("first"), m["label"].alias("label")),
            )
            for phrase, label in PHRASES.items()
        ]
        return F.array_sort(F.concat(*places))

    def detections(t: Column) -> Column:
        fitting = F.filter(book, lambda r: F.contains(t, r["keyword"]))
        found = _resolved(F.flatten(F.transform(fitting, lambda r: _matches(t, r))))
        return F.transform(
            found,
            lambda d: F.struct(d["first"].alias("first"), (-d["minus_last"]).alias("last"), d["priority"].alias("priority"), d["label"].alias("label")),
        )

    return docs.withColumn(
        "licenses",
        F.struct(
            F.when(spaced == "", 0).otherwise(_spaces(spaced) + 1).cast("long").alias("n_words"),
            F.coalesce(F.when(notice, F.flatten(F.transform(one, phrases))), F.array()).alias("phrases"),
            F.coalesce(F.when(notice, F.flatten(F.transform(one, detections))), F.array()).alias("detections"),
        ),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license phrases and detected licenses of every document, with the surest detection's score."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_licenses(docs).select("doc_id", "licenses.*")
    labels = F.transform("phrases", lambda p: p["label"])
    more = F.transform("detections", lambda d: d["label"])

    def joined(x: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(x)), ",")

    surest = F.array_min(F.transform("detections", lambda d: d["priority"]))
    score = F.coalesce(*(F.when(surest == p, F.lit(s)) for p, s in SCORES.items()), F.lit(0.0))
    places = F.transform("phrases", lambda p: p["first"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, more)).alias("labels"),
        score.alias("score"),
    )
