"""Document operators against brute force on small made-up rows."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from creditlens.llm import decontaminate, host_rules, importance, licenses, simhash
from creditlens.llm.components import connected_components


def docs(spark, values, sources=None):
    sources = sources or ["s"] * len(values)
    return spark.createDataFrame([(i, t, s, -1) for i, (t, s) in enumerate(zip(values, sources))], "doc_id bigint, text string, source string, n_words int")


QUESTION = "If Maria drives 60 miles in 2 hours and then stops for lunch near the river, how far is she from home by then?"
CHANGED = "If Pedro drives 90 miles in 3 hours and then stops for lunch near the river, how far is she from home by then?"
CLASHING = "If Pedro drives 90 miles in 90 hours and then stops for lunch near the river, how far is she from home by then?"


def test_reparameterised_questions_are_found(spark):
    values = [f"before it. {QUESTION} And after.", f"Once more: {CHANGED}", "nothing to see here at all, really nothing of note", None, "", QUESTION]
    asked = spark.createDataFrame([(5, QUESTION), (6, None), (7, "too short"), (8, "")], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["reparameterised"] for r in decontaminate.contaminated(docs(spark, values), asked).collect()}
    assert got == {(0, 5): False, (1, 5): True, (5, 5): False}
    # The question has two different numbers; a text with one number for both did not come from it.
    coverage = [r["coverage"] for r in decontaminate.contaminated(docs(spark, [CLASHING]), asked, min_coverage=0.0).collect()]
    assert all(c < 1 for c in coverage)
    assert decontaminate.contaminated(docs(spark, values).limit(0), asked).count() == 0
    assert decontaminate.contaminated(docs(spark, values), asked.limit(0)).count() == 0


def test_questions_of_one_template_are_one_class(spark):
    question = "A baker sells {} loaves in the morning and {} loaves after lunch, so how many loaves were sold on that day?"
    asked = [question.format(k, k + 50) for k in range(2, 42)] + [question.format(7, 7), "How many legs do seven spiders have in all?"]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id bigint, text string")
    values = [f"Task: {q} Think first." for q in asked] + [question.format(900, 901), question.format(900, 900), "A baker sells loaves after lunch."]
    classes = {r["item_id"]: r["class_id"] for r in decontaminate.template_classes(items).collect()}
    assert classes == {i: min(i, 0) if i < 40 else i for i in range(42)}
    got = decontaminate.contaminated(docs(spark, values), items).collect()
    # One row per document; only the values that no question has count as changed.
    want = {i: (classes[i], False) for i in range(42)} | {42: (0, True), 43: (40, True)}
    assert len(got) == len(want) and {r["doc_id"]: (r["item_id"], r["reparameterised"]) for r in got} == want


def test_a_word_has_the_same_hash_in_every_text():
    words = [f"word{i}" for i in range(2000)]  # more than the table of facts holds at first
    canonical = decontaminate.Canonical()
    alone = [int(canonical.template(w)[1][0]) for w in words]
    assert alone == decontaminate.Canonical().template(" ".join(words))[1].tolist() and len(set(alone)) == len(words)


def test_copies_of_short_and_slot_heavy_questions_are_found(spark):
    asked = ["How many legs do seven spiders have?", "Sort 3, 9, 12, 4, 7 and 5 ascending", "What is 17 * 23?", "Name 12 34"]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id bigint, text string")
    values = [f"Some text first. Question: {q} Answer: see below" for q in asked] + ["Question: What is 17 + 23? Sort 3, 9, 12, 4, 8 and 5 ascending"]
    got = {(r["doc_id"], r["item_id"], r["reparameterised"]) for r in decontaminate.contaminated(docs(spark, values), items).collect()}
    assert got == {(i, i, False) for i in range(4)}


def test_long_quotations_from_a_longer_passage_are_found(spark):
    passage = [f"term{i}" for i in range(500)]
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id bigint, text string")
    values = ["He wrote: " + " ".join(passage[150:350]) + " and so on", "only " + " ".join(passage[20:32]) + " here"]
    got = decontaminate.contaminated(docs(spark, values), items).collect()
    assert [r["doc_id"] for r in got] == [0] and 0.3 < got[0]["coverage"] < 0.5


def measured(text: str) -> tuple:
    words, seen, covered, lines, repeated = re.findall(r"[^\x20\x09-\x0D]+", text), {}, set(), set(), 0
    for k in range(len(words) - 7):
        seen.setdefault(tuple(words[k : k + 8]), []).append(k)
    for places in seen.values():
        for k in places if len(places) > 1 else []:
            covered.update(range(k, k + 8))
    for line in text.split("\n"):
        if line.strip(" \t\n\v\f\r"):
            repeated += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_quality_measures_match_a_plain_count(spark):
    draw = random.Random(2)
    values = [None, "", " \n ", "a b c", *[" ".join(draw.choice(["a", "b", "é#", "c\n", "\n", "|x|"]) for _ in range(draw.randint(1, 60))) for _ in range(60)], "one two " * 4000]
    got = {r["doc_id"]: r for r in host_rules.quality_verdicts(docs(spark, values)).collect()}
    for i, text in enumerate(values):
        want = measured(text or "")
        assert tuple(got[i][m] for m in host_rules.MEASURES) == want, text
        assert got[i]["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
    assert host_rules.quality_verdicts(docs(spark, values).limit(0)).count() == 0


def test_hosts_are_judged_by_shrunk_rates(spark):
    # 40 usual hosts with few failures, one that nearly always fails, and one with a single failed page.
    rows = [(f"h{h}", i == 0) for h in range(40) for i in range(30)] + [("bad", i > 2) for i in range(100)] + [("tiny", True), (None, True)]
    got = {r["host"]: r for r in host_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert got["bad"]["rejected"] and not got["tiny"]["rejected"] and not got["h0"]["rejected"]
    assert 0.9 < got["bad"]["failure_rate"] < 0.97 and got["tiny"]["failure_rate"] < 0.7
    good = " ".join(f"w{i}" for i in range(40))
    verdicts = host_rules.quality_verdicts(docs(spark, [good] + ["x"] * 60 + [good] * 61, ["bad"] * 61 + ["ok"] * 60 + [None]), max_host_rate=0.7).collect()
    assert {r["doc_id"] for r in verdicts if r["kept"]} == set(range(61, 122))


def test_license_statements(spark):
    values = [
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: Apache-2.0\nsee the Apache\tLicense for details",
        "Licensed under CC BY-NC 4.0.",
        "gnu general public licenses; gnu-general\npublic..LICENSE and a mit license, mit license",
        "plain words only",
        None,
    ]
    got = {r["doc_id"]: r for r in licenses.license_scan(docs(spark, values)).collect()}
    assert [got[i]["labels"] for i in range(6)] == [["gpl"], ["apache"], ["cc-by", "cc-by-nc"], ["gpl", "mit"], [], []]
    assert [(p["word"], p["label"]) for p in got[3]["places"]] == [(4, "gpl"), (10, "mit"), (12, "mit")]
    assert [d["form"] for d in got[1]["detections"]] == ["identifier", "file"]  # the mentions inside them are suppressed
    assert got[1]["score"] == 1.0 and got[4]["score"] == 0.0 and got[4]["n_words"] == 3 and got[5]["n_words"] == 0
    assert len(licenses.signature_rules()) > 200


def test_licenses_are_known_by_short_name_address_and_text(spark):
    want = {
        "licensed under GPLv3": "gpl", "Released under Apache 2.0.": "apache", "code is licensed under MIT": "mit", "available under the 3-clause BSD": "bsd",
        "distributed under the terms of the LGPL-2.1+": "lgpl", "see https://www.gnu.org/licenses/agpl-3.0.html": "agpl",
        "http://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa", "https://opensource.org/licenses/MIT": "mit", "https://mozilla.org/MPL/2.0/": "mpl",
        "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this software": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "ofl",
        "Redistribution and use in source and binary forms, with or\nwithout modification, are permitted": "bsd",
        "submitted under mitigating circumstances, published under boosters": "",
    }
    got = {r["doc_id"]: ",".join(r["labels"]) for r in licenses.license_scan(docs(spark, list(want))).collect()}
    assert [got[i] for i in range(len(want))] == list(want.values())


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(n: int, linked) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_simhash_groups_equal_brute_force(spark):
    draw = random.Random(3)
    base = [" ".join(draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(80)) for _ in range(4)]
    values = [None, "", "two words", "\t", *base, *base, *[f"{t} tail{k}" for t in base for k in range(6)], "É A b"]
    prints = [plain_fingerprint(t or "") for t in values]
    near = lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs(spark, values)).collect()}
    assert [got[i]["fp"] % (1 << 64) for i in range(len(values))] == prints
    assert [got[i]["component_id"] for i in range(len(values))] == components(len(values), near)
    assert simhash.near_duplicate_groups(docs(spark, values).limit(0)).count() == 0


def test_one_row_of_every_group_of_copies_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = spark.createDataFrame([(5, a), (3, a), (3, a), (None, a), (None, b), (None, b), (7, c), (7, c)], "doc_id bigint, text string")
    kept = corpus_pipeline.near_duplicates(spark, rows, "")
    assert kept.columns == rows.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(3, a), (None, b), (7, c)]


def test_bit_sliced_links_equal_brute_force():
    draw = np.random.default_rng(4)
    bits = [*range(8), *range(40, 48)]
    value = np.unique(sum((draw.integers(0, 2, 300, dtype=np.uint64) & (draw.random(300) < 0.3)) << np.uint64(b) for b in bits)).astype(np.uint64)
    members = value.view(np.int64)
    for radius in (1, 2, 3):
        smallest = {int(m): int(m) for m in members}
        smallest.update(simhash.linked_stars(members, bits, radius))
        order = np.sort(members).tolist()
        want = components(len(order), lambda a, b: (order[a] ^ order[b]).bit_count() <= radius) if len(order) < 90 else None
        if want:
            assert [smallest[m] for m in order] == [order[w] for w in want]
        else:
            for a in order[:40]:
                for b in order:
                    assert (a ^ b).bit_count() > radius or smallest[a] == smallest[b]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200), (200, 201)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def test_importance_resampling_separates_held_out_texts(spark):
    draw = random.Random(6)
    usual = [f"word{i}" for i in range(200)]
    # Made-up texts: the unwanted ones use a few words of their own.
    make = lambda bad: " ".join(draw.choice(usual + ["vile", "awful"] * 15 * bad) for _ in range(60))
    flags = [i % 4 != 0 for i in range(600)]
    rows = spark.createDataFrame([(i, make(not good), good) for i, good in enumerate(flags)], "doc_id bigint, text string, good boolean")
    model = importance.fit_importance(rows, rows.where("doc_id < 400").select("doc_id", "good"))
    drawn = {r["doc_id"]: r["selected"] for r in importance.resample(rows.where("doc_id >= 400"), model).collect()}
    assert len(drawn) == 200
    assert np.mean([drawn[i] == flags[i] for i in drawn]) > 0.95
    k = importance.resample(rows, model, k=50).where("selected").count()
    assert k == 50
    kept = importance.select_documents(rows.where("doc_id >= 400"), model)
    assert kept.columns == rows.columns and {r["doc_id"] for r in kept.collect()} == {i for i in drawn if drawn[i]}
    none = importance.fit_importance(rows, rows.limit(0).select("doc_id", "good"))
    assert importance.resample(docs(spark, [None, "", "x"]), none).where("selected").count() == 3
    assert importance.resample(rows.limit(0), model).count() == 0


def test_unlabelled_documents_count_as_raw_text(spark):
    draw = random.Random(8)
    usual = [f"word{i}" for i in range(200)]
    # Made-up texts: the last third holds junk words that no labelled document has.
    texts = [" ".join(draw.choice(usual + ["junkone", "junktwo"] * 40 * (i >= 400)) for _ in range(60)) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(200)], "doc_id bigint, good boolean")
    for most in (200_000, 150):
        model = importance.fit_importance(docs(spark, texts), labels, max_rows=most)
        assert all(model.log_ratio[importance.ngram_buckets(w)[-1]] < 0 for w in ("junkone", "junktwo"))
        kept = {r["doc_id"] for r in importance.resample(docs(spark, texts), model).where("selected").collect()}
        assert sum(i >= 400 for i in kept) < 10 and sum(i < 400 for i in kept) > 360


def test_kth_largest_counts_ties(spark):
    values = [5, -3, 9, 9, 9, 100_000_000, 0, 5]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    assert [importance.kth_largest(df, "v", k) for k in range(1, 9)] == sorted(values, reverse=True)
    assert df.select(F.max("v")).first()[0] == 100_000_000
