"""Token counts and packing against the tokenizer library on small made-up texts."""

import random
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditlens.llm import packing, token_counts
from creditlens.llm.bpe import default_tokenizer, encoder, prefix_counter

PARTS = ["a", "b", " ", "  ", "\n", "'", "re", "'ll", "<|endoftext|>", "<|endof", "12", "é", "ß", "!!", "the", "ing", "\t", "\r\n", "日", "😀", " x", "|>", "zzzz"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def texts(n: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 14))) for _ in range(n)]


def test_every_prefix_has_the_count_of_the_library(library):
    path = default_tokenizer()
    for text in texts(300):
        want = [len(library.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        table = token_counts.prefix_table(text, path)
        assert prefix_counter(path).prefixes(text).tolist() == want
        assert [token_counts.count_prefix(text, table, i + 1, path) for i in range(len(text))] == want
        for budget in (0, 1, 3, 50):
            fits = max((i + 1 for i, n in enumerate(want) if n <= budget), default=0)
            assert token_counts.longest_prefix(text, table, budget, path) == fits


def rows(spark, values):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(values)], "doc_id bigint, text string, n_tokens int")


def test_token_counts_of_whole_texts(spark, library):
    values = [None, "", *texts(40), "word " * 3000, "word " * 3000]
    got = {r["doc_id"]: r for r in token_counts.token_counts(rows(spark, values), with_table=True).collect()}
    for i, text in enumerate(values):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_bytes"], got[i]["n_tokens"], got[i]["over_limit"]) == (len((text or "").encode()), n, n > 1024)
        assert len(got[i]["token_ends"]) == n
    assert token_counts.token_counts(rows(spark, values).limit(0)).count() == 0


def test_packing_places_every_id_once(spark, library):
    values = [None, "", *texts(60), "A sentence here. " * 900, "x" * 5000]
    docs = rows(spark, values)
    pieces = packing.pack_documents(docs, length=128, step=32, stream_tokens=700).orderBy("sequence_id", "offset").collect()
    whole = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4").tobytes() for i, t in enumerate(values)}
    for i, ids in whole.items():
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert b"".join(bytes(p["token_ids"]) for p in own) == ids
        assert [p["start"] for p in own] == np.cumsum([0, *[p["length"] for p in own[:-1]]]).tolist()
        assert {p["doc_tokens"] for p in own} == {len(ids) // 4}
    filled: dict[int, int] = {}
    for p in pieces:
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 128
    partitions = docs.rdd.getNumPartitions()
    assert sum(filled.values()) >= 0.9 * 128 * (len(filled) - partitions)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_cuts_are_the_cheapest():
    draw = random.Random(5)
    for _ in range(200):
        length = 8
        positions = [0]
        while len(positions) < 9:
            positions.append(positions[-1] + draw.randint(1, length))
        penalties = [0, *[draw.randint(0, 6) for _ in positions[1:]]]

        def cost(cuts):
            at = {p: c for p, c in zip(positions, penalties)}
            return sum(length - (b - a) + at[b] for a, b in zip(cuts, cuts[1:]))

        inner = positions[1:-1]
        tried = [[0, *some, positions[-1]] for n in range(len(inner) + 1) for some in combinations(inner, n)]
        tried = [cuts for cuts in tried if all(b - a <= length for a, b in zip(cuts, cuts[1:]))]
        assert cost(packing.best_cuts(positions, penalties, length)) == min(map(cost, tried))


def test_the_encoder_knows_sentence_ends():
    enc = encoder(default_tokenizer())
    assert enc.ends_sentence[enc.ids("one two. three")].tolist().count(True) == 1


def test_very_long_white_space_is_encoded_as_the_library_does(spark, library):
    long = ["x" + " " * 1_200_000 + "y", "\n" * 1_000_001, "\n" * 150_000 + "<|endoftext|>" + " \t" * 100_000 + "\n12", "\u00a0" * 120_000 + "  end  "]
    for text in long:
        assert encoder(default_tokenizer()).ids(text).tolist() == library.encode(text, add_special_tokens=False).ids
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(rows(spark, long[:2])).collect()}
    assert got == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(long[:2])}
