"""Find licence statements with ordered signature rules.

Each licence name is combined with the ways it is stated ("SPDX identifier",
"licensed under", "released under", a bare mention), which gives a few hundred
regular expressions. Further rules know licences by their short names after "licensed
under" and the like, by their web addresses and by sentences of their texts. A rule runs only on texts that hold its keyword. Of
overlapping detections, one that lies inside another is dropped; for the same
span the rule that comes first wins.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import let

# Label, keyword that must occur, SPDX stem, and the licence's name as a pattern (all lower case).
LICENSES = [
    ("agpl", "affero", "agpl", r"(?:gnu )?affero general public licen[sc]e"),
    ("lgpl", "lesser", "lgpl", r"(?:gnu )?lesser general public licen[sc]e"),
    ("gfdl", "documentation", "gfdl", r"gnu free documentation licen[sc]e"),
    ("gpl", "general", "gpl", r"(?:gnu )?general public licen[sc]e"),
    ("apache", "apache", "apache", r"apache(?: software)? licen[sc]e"),
    ("mit", "mit", "mit", r"mit licen[sc]e"),
    ("bsd", "bsd", "bsd", r"(?:[234]-clause |modified |simplified |new )?bsd licen[sc]e"),
    ("isc", "isc", "isc", r"isc licen[sc]e"),
    ("mpl", "mozilla", "mpl", r"mozilla public licen[sc]e"),
    ("epl", "eclipse", "epl", r"eclipse public licen[sc]e"),
    ("cddl", "distribution", "cddl", r"common development and distribution licen[sc]e"),
    ("eupl", "european", "eupl", r"european union public licen[sc]e"),
    ("artistic", "artistic", "artistic", r"artistic licen[sc]e"),
    ("boost", "boost", "bsl", r"boost software licen[sc]e"),
    ("zlib", "zlib", "zlib", r"zlib(?:/libpng)? licen[sc]e"),
    ("unlicense", "unlicense", "unlicense", r"(?:the )?unlicense\b"),
    ("wtfpl", "wtfpl", "wtfpl", r"wtfpl"),
    ("psf", "python", "psf", r"python software foundation licen[sc]e"),
    ("php", "php", "php", r"php licen[sc]e"),
    ("postgresql", "postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("openssl", "openssl", "openssl", r"openssl licen[sc]e"),
    ("ofl", "font", "ofl", r"(?:sil )?open font licen[sc]e"),
    ("odbl", "database", "odbl", r"open (?:data commons )?(?:open )?database licen[sc]e"),
    ("odc-by", "commons", "odc-by", r"open data commons attribution licen[sc]e"),
    ("ogl", "government", "ogl", r"open government licen[sc]e"),
    ("cc0", "cc0", "cc0", r"cc0\b"),
    ("cc-by-nc-nd", "-nd", "cc-by-nc-nd", r"cc[ -]by-nc-nd\b"),
    ("cc-by-nc-sa", "-sa", "cc-by-nc-sa", r"cc[ -]by-nc-sa\b"),
    ("cc-by-nc", "by-nc", "cc-by-nc", r"cc[ -]by-nc\b"),
    ("cc-by-nd", "by-nd", "cc-by-nd", r"cc[ -]by-nd\b"),
    ("cc-by-sa", "by-sa", "cc-by-sa", r"cc[ -]by-sa\b"),
    ("cc-by", "cc", "cc-by", r"cc[ -]by\b"),
    ("cc-by-nc-nd", "noderiv", "cc-by-nc-nd", r"creative commons attribution[ -]noncommercial[ -]noderiv\w*"),
    ("cc-by-nc-sa", "sharealike", "cc-by-nc-sa", r"creative commons attribution[ -]noncommercial[ -]sharealike"),
    ("cc-by-nc", "noncommercial", "cc-by-nc", r"creative commons attribution[ -]noncommercial"),
    ("cc-by-nd", "noderiv", "cc-by-nd", r"creative commons attribution[ -]noderiv\w*"),
    ("cc-by-sa", "sharealike", "cc-by-sa", r"creative commons attribution[ -]sharealike"),
    ("cc-by", "creative", "cc-by", r"creative commons attribution"),
    ("public-domain", "domain", "public-domain", r"public domain"),
    ("all-rights-reserved", "reserved", "proprietary", r"all rights reserved"),
]
VERSION = r"(?:,? (?:version |v\.? ?)?\d(?:\.\d)*(?: or (?:any )?later)?)?"
# Ways to state a licence, strongest first: (name, certainty, pattern around the name).
FORMS = [
    ("identifier", 1.0, r"spdx-licen[sc]e-identifier:\s*{spdx}[\w.+-]*"),
    ("licensed", 0.95, r"(?:dual[ -])?licen[sc]ed under (?:the )?(?:terms of (?:the )?)?{name}{version}"),
    ("released", 0.9, r"(?:released|published|distributed|available|provided) under (?:the )?(?:terms of (?:the )?)?{name}{version}"),
    ("subject", 0.85, r"(?:subject to|governed by|covered by) (?:the )?(?:terms of (?:the )?)?{name}{version}"),
    ("file", 0.8, r"see (?:the )?{name}{version} for (?:more )?details"),
    ("mention", 0.5, r"{name}{version}"),
]
# Short names, which mean a licence only after words such as "licensed under": label, keyword, pattern.
SHORT_NAMES = [
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gfdl", "fdl", r"(?:gnu )?g?fdl"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("apache", "apache", r"apache"),
    ("apache", "asl", r"asl"),
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("mit", "x11", r"(?:mit/)?x11"),
    ("bsd", "bsd", r"(?:(?:[0234]|two|three|four)[ -]clause |modified |simplified |new |revised )?bsd(?:[ -][0234][ -]clause)?"),
    ("isc", "isc", r"isc"),
    ("mpl", "mpl", r"mpl"),
    ("mpl", "mozilla", r"mozilla public"),
    ("epl", "epl", r"epl"),
    ("cddl", "cddl", r"cddl"),
    ("eupl", "eupl", r"eupl"),
    ("artistic", "artistic", r"(?:perl )?artistic"),
    ("boost", "bsl", r"bsl-1\.0"),
    ("boost", "boost", r"boost"),
    ("zlib", "zlib", r"zlib(?:/libpng)?"),
    ("psf", "psf", r"psf"),
    ("ofl", "ofl", r"(?:sil )?ofl"),
    ("odbl", "odbl", r"odbl"),
    ("odc-by", "odc-by", r"odc-by"),
    ("ogl", "ogl", r"ogl"),
    ("cc0", "commons", r"creative commons (?:zero|0)"),
]
UNDER = r"(?:licen[sc]ed|released|published|distributed|available|provided) under (?:the |an? )?(?:terms of (?:the )?)?"
SHORT_VERSION = r"(?:[\s-]?(?:version |v\.?\s*)?\d(?:\.\d)*\+?)?(?:-only|-or-later)?(?![\w-])"
# Web addresses of licences: label, keyword, pattern.
ADDRESSES = [
    ("agpl", "gnu.org", r"gnu\.org/licen[sc]es/(?:old-licenses/)?agpl[\w.-]*"),
    ("lgpl", "gnu.org", r"gnu\.org/(?:licen[sc]es/(?:old-licenses/)?|copyleft/)lgpl[\w.-]*"),
    ("gfdl", "gnu.org", r"gnu\.org/(?:licen[sc]es/(?:old-licenses/)?|copyleft/)fdl[\w.-]*"),
    ("gpl", "gnu.org", r"gnu\.org/(?:licen[sc]es/(?:old-licenses/)?|copyleft/)gpl[\w.-]*"),
    ("apache", "apache.org", r"apache\.org/licen[sc]es(?:/licen[sc]e[\w.-]*)?"),
    ("mpl", "mozilla.org", r"mozilla\.org/(?:en-us/)?mpl(?:/[\w.-]*)?"),
    ("epl", "eclipse.org", r"eclipse\.org/(?:legal|org/documents)/epl[\w./-]*"),
    ("boost", "boost.org", r"boost\.org/licen[sc]e[\w.]*"),
    ("unlicense", "unlicense.org", r"unlicense\.org"),
    ("wtfpl", "wtfpl.net", r"wtfpl\.net"),
    ("php", "php.net", r"php\.net/licen[sc]e[\w./]*"),
    ("postgresql", "postgresql.org", r"postgresql\.org/about/licen[sc]e"),
    ("openssl", "openssl.org", r"openssl\.org/source/licen[sc]e[\w.]*"),
    ("psf", "python.org", r"docs\.python\.org/(?:\d/)?licen[sc]e[\w.]*"),
    ("zlib", "zlib", r"zlib\.net/zlib_licen[sc]e[\w.]*"),
    ("ofl", "sil.org", r"scripts\.sil\.org/ofl"),
    ("ofl", "openfontlicense", r"openfontlicense\.org"),
    ("odbl", "opendatacommons", r"opendatacommons\.org/licen[sc]es/odbl"),
    ("odc-by", "opendatacommons", r"opendatacommons\.org/licen[sc]es/by"),
    ("ogl", "nationalarchives", r"nationalarchives\.gov\.uk/doc/open-government-licen[sc]e"),
    ("cc0", "creativecommons", r"creativecommons\.org/publicdomain/zero[\w./]*"),
    ("public-domain", "creativecommons", r"creativecommons\.org/publicdomain/mark[\w./]*"),
    *[(f"cc-{kind}", "creativecommons", rf"creativecommons\.org/licen[sc]es/{kind}(?![\w-])[\w./]*") for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")],
    *[
        (label, "/licen", rf"(?:opensource|spdx|choosealicense)\.(?:org|com)/licen[sc]es?/{name}(?![a-z])[\w.-]*")
        for label, name in [
            ("agpl", "agpl"), ("lgpl", "lgpl"), ("gpl", "gpl"), ("gfdl", "gfdl"), ("apache", "apache"), ("mit", "mit"), ("isc", "isc"), ("mpl", "mpl"),
            ("bsd", "(?:bsd|0bsd)"), ("epl", "epl"), ("cddl", "cddl"), ("eupl", "eupl"), ("artistic", "artistic"), ("boost", "bsl"), ("zlib", "zlib"),
            ("unlicense", "unlicense"), ("wtfpl", "wtfpl"), ("psf", "(?:python|psf)"), ("php", "php"), ("postgresql", "postgresql"), ("ofl", "ofl"), ("cc0", "cc0"),
        ]
    ],
]
# Sentences that stand in one licence's text only: label, keyword, pattern.
SENTENCES = [
    ("mit", "hereby granted", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"),
    ("mit", "hereby granted", r"permission is hereby granted, free of charge(?!, to any person (?:or organization )?obtaining a copy of the (?:font|software and accompanying))"),
    ("boost", "hereby granted", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl", "hereby granted", r"permission is hereby granted, free of charge, to any person obtaining a copy of the font software"),
    ("isc", "distribute this software", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "written agreement", r"permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "redistributions", r"redistributions (?:of source code|in binary form) must (?:retain|reproduce) the above copyright notice"),
    ("zlib", "freely", r"permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("gpl", "free software", r"is free software(?:;|:|,) you can redistribute it and/or modify it under the terms of the gnu general public licen[sc]e"),
    ("lgpl", "free software", r"is free software(?:;|:|,) you can redistribute it and/or modify it under the terms of the gnu (?:lesser|library) general public licen[sc]e"),
    ("agpl", "free software", r"is free software(?:;|:|,) you can redistribute it and/or modify it under the terms of the gnu affero general public licen[sc]e"),
    ("gfdl", "documentation", r"permission is granted to copy, distribute and/or modify this document under the terms of the gnu free documentation"),
    ("apache", "in compliance with the", r"you may not use this file except in compliance with the licen[sc]e"),
    ("mpl", "source code form", r"this source code form is subject to the terms of the mozilla public licen[sc]e"),
    ("epl", "accompanying materials", r"this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e"),
    ("wtfpl", "what the fuck", r"do what the fuck you want to public licen[sc]e"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("openssl", "openssl toolkit", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("ogl", "public sector", r"contains public sector information licen[sc]ed under"),
]
# Phrases that always count, as consecutive words, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# A space in a pattern, outside a set of characters, stands for any white space.
SPACE = re.compile(r" (?![^\[\]]*\])")
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GATE = r"(?i)licen[sc]e|unlicense|wtfpl|creative\s+commons|public\s+domain|all\s+rights\s+reserved|(?<![0-9a-z])cc(?:0|[^0-9a-z]+by)"
GATE += r"|(?:released|published|distributed|available|provided)\s+under|permission\s+(?:is|to)\s|redistributions?\s|openssl\s+toolkit"
GATE += r"|creativecommons\.org|mozilla\.org|eclipse\.org|sil\.org/ofl"
SPANS = "struct<pos:int,spans:array<struct<start:int,end:int>>>"


def signature_rules() -> list[tuple[int, str, str, str, float, str]]:
    """(priority, label, form, keyword, certainty, pattern) of every rule, in order."""
    rules = [
        (label, form, "spdx" if form == "identifier" else keyword, sure, SPACE.sub(r"\\s+", pattern.format(spdx=spdx, name=name, version=VERSION)))
        for form, sure, pattern in FORMS
        for label, keyword, spdx, name in LICENSES
    ]
    rules += [(label, "short name", keyword, 0.9, SPACE.sub(r"\\s+", UNDER + f"(?:{name})" + SHORT_VERSION)) for label, keyword, name in SHORT_NAMES]
    rules += [(label, "address", keyword, 0.8, pattern) for label, keyword, pattern in ADDRESSES]
    # The keyword of a sentence may be broken over lines, so its first word decides.
    rules += [(label, "text", keyword.split()[0], 0.95, SPACE.sub(r"\\s+", pattern)) for label, keyword, pattern in SENTENCES]
    return [(k, *rule) for k, rule in enumerate(rules)]


def _spans(text: Column, pattern: Column) -> Column:
    """(start, end) of every match, from the pieces between matches and the matches themselves."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))

    def place(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        steps = F.zip_with(gaps, matches, lambda g, m: F.struct(F.char_length(g).alias("gap"), F.char_length(m).alias("size")))
        start = F.from_json(F.lit('{"pos":0,"spans":[]}'), SPANS)

        def step(acc: Column, x: Column) -> Column:
            at = acc["pos"] + x["gap"]
            span = F.struct(at.alias("start"), (at + x["size"]).alias("end"))
            return F.struct((at + x["size"]).alias("pos"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        return F.aggregate(steps, start, step)["spans"]

    return let(found, place)


def detections(text: Column) -> Column:
    """The surviving detections of a lower-case text: (start, until, priority, label, form, certainty)."""
    rules = F.array(
        *[
            F.struct(*[F.lit(v).alias(n) for n, v in zip(("priority", "label", "form", "keyword", "certainty", "pattern"), rule)])
            for rule in signature_rules()
        ]
    )

    def apply(rule: Column) -> Column:
        return F.transform(
            _spans(text, rule["pattern"]),
            lambda s: F.struct(
                s["start"].alias("start"), (-s["end"]).alias("until"), rule["priority"].alias("priority"),
                rule["label"].alias("label"), rule["form"].alias("form"), rule["certainty"].alias("certainty"),
            ),
        )

    matching = F.filter(rules, lambda r: F.contains(text, r["keyword"]))
    # Sorted by start, then longest, then priority: whatever ends within an earlier one lies inside it.
    ordered = F.sort_array(F.flatten(F.transform(matching, apply)))

    def outermost(found: Column) -> Column:
        reach = F.aggregate(
            found,
            F.from_json(F.lit('{"reach":0,"ends":[]}'), "struct<reach:int,ends:array<int>>"),
            lambda acc, d: F.struct(F.greatest(acc["reach"], -d["until"]).alias("reach"), F.concat(acc["ends"], F.array(acc["reach"])).alias("ends")),
        )["ends"]
        return let(reach, lambda before: F.filter(found, lambda d, i: -d["until"] > F.get(before, i)))

    return let(ordered, outermost)


def phrase_places(text: Column) -> Column:
    """(word index, label) of every place where the words of a phrase stand consecutively."""

    def search(words: Column) -> Column:
        def at(word: Column, i: Column) -> Column:
            cases = [
                (reduce(lambda a, b: a & b, [word == first, *[F.get(words, i + k + 1) == w for k, w in enumerate(rest)]]), label)
                for (first, *rest), label in ((p.split(" "), label) for p, label in PHRASES.items())
            ]
            return reduce(
                lambda chain, case: chain.when(case[0], F.struct(i.alias("word"), F.lit(case[1]).alias("label"))),
                cases[1:],
                F.when(cases[0][0], F.struct(i.alias("word"), F.lit(cases[0][1]).alias("label"))),
            )

        return F.filter(F.transform(words, at), lambda x: x.isNotNull())

    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), search)


def license_scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scan every whole text for licence statements.

    Returns ``id_column``, ``n_words``, ``places`` (word index and label of each
    phrase), ``detections`` (spans of the rules that survive), ``labels``
    (distinct and sorted, of both) and ``score``: the certainty of the strongest
    statement, 0 without one. Null and empty texts have no words; repeated
    rows give repeated results; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    hit = text.rlike(GATE)
    none = "array<struct<word:int,label:string>>"
    rows = docs.select(
        F.col(id_column),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("n_words"),
        F.when(
            hit,
            let(F.lower(text), lambda t: F.struct(phrase_places(t).alias("places"), detections(t).alias("detections"))),
        ).alias("found"),
    )
    places = F.coalesce(F.col("found.places"), F.from_json(F.lit("[]"), none))
    labels = F.concat(
        F.transform(places, lambda p: p["label"]), F.coalesce(F.transform("found.detections", lambda d: d["label"]), F.array().cast("array<string>"))
    )
    score = F.greatest(
        F.coalesce(F.array_max(F.transform("found.detections", lambda d: d["certainty"])), F.lit(0.0)),
        F.when(F.size(places) > 0, 0.5).otherwise(0.0),
    )
    return rows.select(
        id_column, "n_words", places.alias("places"), F.col("found.detections").alias("detections"), F.array_sort(F.array_distinct(labels)).alias("labels"), score.alias("score")
    )
