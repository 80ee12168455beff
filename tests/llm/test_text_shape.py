"""Repeated runs, fill-in-the-middle texts and toxicity on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm import infill, periodic, toxicity

SCHEMA = "doc_id bigint, text string, id string, n int, output string"


def docs(spark, values):
    return spark.createDataFrame([(i, t, "x", 5, "y") for i, t in enumerate(values)], SCHEMA)


def plain_runs(words: list[str], min_length: int) -> list[tuple[int, int, int]]:
    """Runs by comparing the text with itself at every distance."""
    out = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            n = j + q - i
            smaller = any(all(words[k] == words[k + r] for k in range(i, i + n - r)) for r in range(1, q))
            if n >= max(min_length, 2 * q) and not smaller:
                out.append((i, n, q))
            i = j + 1
    return sorted(out)


def test_runs_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(1500):
        words = [draw.choice("abcd"[: draw.randint(1, 4)]) for _ in range(draw.randint(0, 30))]
        words = words[:10] + (words[:5] or ["a"]) * draw.randint(0, 5) + words[10:]
        for least in (2, 5, 12):
            assert periodic.text_runs(words, least) == plain_runs(words, least)


def test_runs_and_collapsed_texts_of_documents(spark):
    chorus = "la la li lu " * 5
    values = [None, "", " \n", "one two three", f"Start {chorus}end", f"Start {chorus}end", "again " * 50_000, "no break " * 12]
    got = {r["doc_id"]: r for r in periodic.periodic_runs(docs(spark, values)).collect()}
    assert [got[i]["collapsed"] for i in range(4)] == ["", "", "", "one two three"]
    assert got[4]["collapsed"] == got[5]["collapsed"] == "Start la la li lu end"
    assert [tuple(r) for r in got[4]["runs"]] == [(1, 20, 4)]
    assert [tuple(r) for r in got[6]["runs"]] == [(0, 50_000, 1)] and got[6]["collapsed"] == "again"
    assert got[7]["collapsed"] == "no break"
    digests = {r["doc_id"]: r for r in periodic.run_digests(periodic.periodic_runs(docs(spark, values))).collect()}
    assert tuple(digests[4])[1:6] == (1, 1, 20, 4, 5000) and digests[4]["runs_sha256"] == hashlib.sha256(b"1,20,4\n").hexdigest()
    assert tuple(digests[0])[1:7] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest())
    assert periodic.periodic_runs(docs(spark, values).limit(0)).count() == 0


def arranged(doc_id, text: str) -> tuple:
    """The expected row by a plain reading of the rules."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), out


def test_fill_in_middle_follows_the_rules_and_can_be_undone(spark):
    draw = random.Random(5)
    parts = ["word", " ", "\n", "é", "日本", "😀", "<", "P>", "<S", ">", "M", "\x00", "12", "\r\n"]
    values = [None, "", "a", "<P>", "x" * 100_000, *["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(300)]]
    made = infill.fill_in_middle(docs(spark, values))
    got = {r["doc_id"]: r for r in made.withColumn("back", infill.original_text(F.col("output"), F.col("form"))).collect()}
    for i, text in enumerate(values):
        assert tuple(got[i])[1:6] == arranged(i, text or "") and got[i]["back"] == (text or "")
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs(spark, values).limit(0)).count() == 0
    assert [r["output"] for r in infill.fill_in_middle(docs(spark, [None, ""])).collect()] == ["", ""]


@pytest.fixture(scope="module")
def talk():
    """Made-up texts; the toxic ones hold one sentence with an insult, whose ending varies."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("aeioustrnl") for _ in range(draw.randint(2, 6)))
    sentence = lambda extra: " ".join([*[word() for _ in range(6)], *extra, word()]).capitalize() + "."
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        text = [sentence([]) for _ in range(draw.randint(1, 6))]
        at = draw.randint(0, len(text))
        if toxic:
            text.insert(at, sentence(["Grünzlbock" + word()]))
        rows.append((i, " ".join(text), toxic, at))
    return rows


def test_toxic_sentences_are_learned_from_labels_of_whole_texts(spark, talk):
    frame = spark.createDataFrame([(i, t, 1.0) for i, t, _, _ in talk], "doc_id bigint, text string, target double")
    labels = spark.createDataFrame([(i, bad) for i, _, bad, _ in talk if i % 3], "doc_id bigint, toxic boolean")
    model = toxicity.fit_toxicity(frame, labels.union(spark.createDataFrame([(None, True), (1, None)], labels.schema)))
    got = {r["doc_id"]: r for r in toxicity.toxicity(frame, model).collect()}
    held_out = [(i, text, bad, at) for i, text, bad, at in talk if i % 3 == 0]
    right = sum((got[i]["score"] >= 0.3) == bad for i, _, bad, _ in held_out)
    assert right >= 0.97 * len(held_out)
    found = [got[i]["sentences"] for i, _, bad, _ in held_out if bad]
    texts = [text for _, text, bad, _ in held_out if bad]
    shown = [text[s["start"] : s["start"] + s["length"]] for text, spans in zip(texts, found) for s in spans]
    assert len(shown) >= 0.9 * len(texts) and all("grünzlbock" in s.lower() for s in shown)


def test_toxicity_of_odd_rows(spark, talk):
    frame = docs(spark, [None, "", "...", "a\n" * 200_000, "same", "same"])
    nothing = spark.createDataFrame([], "doc_id bigint, toxic boolean")
    for labels in (nothing, spark.createDataFrame([(1, True), (3, False)], nothing.schema)):
        scores = [r["score"] for r in toxicity.toxicity(frame, toxicity.fit_toxicity(frame, labels)).orderBy("doc_id").collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[4] == scores[5]
    model = toxicity.fit_toxicity(frame.limit(0), nothing)
    assert toxicity.toxicity(frame.limit(0), model).count() == 0


def test_noisy_or_puts_the_blame_on_the_telling_feature():
    # Feature 0 occurs in toxic texts only, feature 1 in all; every text has two sentences.
    target = np.array([True, False] * 20)
    text = np.repeat(np.arange(40), 2)
    sentence = np.concatenate([np.arange(80), np.arange(0, 80, 4)])
    feature = np.concatenate([np.ones(80, dtype=int), np.zeros(20, dtype=int)])
    weights, bias = toxicity.train(target, text, sentence, feature, 2, penalty=0.1, steps=300)
    assert bias + weights[1] < -2 and bias + weights.sum() > 1
