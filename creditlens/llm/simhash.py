"""SimHash near-duplicates: fingerprints, bit-sliced comparison and connected groups.

Two fingerprints that differ in at most ``d`` of 64 bits agree on all but ``d``
of ``d + 6`` equal blocks. Fingerprints are therefore grouped once for every
choice of ``d`` blocks to ignore. Inside a group only the ignored bits can
differ, so a group never holds more than two to the power of those bits
distinct fingerprints (65,536 for two bits of distance), whatever the number
of documents: copies count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import prepare, slices
from .components import connected_components
from .tables import stored

SEED = 42


def fingerprint(text: str, words_per_shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    k = min(words_per_shingle, len(words))
    starts = [0, *ends[: len(words) - k].tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[k - 1 :].tolist())], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65_536):
        votes += np.unpackbits(hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``id_column``, ``fp``): the fingerprint of every whole text as a signed 64-bit integer."""
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([fingerprint(t or "", words_per_shingle) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "fp": pa.array(found.view(np.int64))})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fp bigint").withColumnRenamed("id", id_column)


def near(planes: np.ndarray, queries: np.ndarray, radius: int, ignored: np.ndarray) -> np.ndarray:
    """Which members lie within ``radius`` bits of each query, as bit masks (query, word).

    ``planes[b]`` holds bit ``b`` of all members, 64 members to a word, and
    ``queries[b]`` is all ones where a query has that bit. The differing bits
    are summed for all members at once in vertical counters: a carry-save step
    adds one plane, and a count that passes the radius is latched in ``over``.
    Members set in ``ignored`` count as over from the start, and a block of
    queries is abandoned as soon as every member is over.
    """
    width = (radius + 1).bit_length()
    shape = (queries.shape[1], planes.shape[1])
    counter = [np.zeros(shape, dtype=np.uint64) for _ in range(width)]
    over = np.broadcast_to(ignored, shape).copy()
    for b in range(planes.shape[0]):
        carry = planes[b][None, :] ^ queries[b][:, None]
        for c in counter:
            carry, c[...] = c & carry, c ^ carry
        over |= carry
        above, equal = np.zeros(shape, dtype=np.uint64), ~np.zeros(shape, dtype=np.uint64)
        if b >= radius:
            for i in reversed(range(width)):  # counter > radius, from the highest bit down
                if radius >> i & 1:
                    equal &= counter[i]
                else:
                    above |= equal & counter[i]
                    equal &= ~counter[i]
            over |= above
            if b % 4 == 3 and (~over == 0).all():
                break
    return ~over


def linked_stars(members: np.ndarray, bits: list[int], radius: int) -> list[tuple[int, int]]:
    """(member, smallest member of its linked set) for all members that link within ``radius``.

    ``members`` are distinct signed fingerprints that differ only in ``bits``.
    Every member is compared with all others once, in breadth-first order, so
    large sets cost one pass per member and give one row per member.
    """
    members = np.sort(members)
    n, words = len(members), (len(members) + 63) // 64
    value = members.view(np.uint64)
    planes = np.zeros((len(bits), words * 64), dtype=np.uint8)
    for row, bit in enumerate(bits):
        planes[row, :n] = (value >> np.uint64(bit)) & np.uint64(1)
    masks = np.where(planes[:, :n] == 1, ~np.uint64(0), np.uint64(0))
    planes = np.packbits(planes, axis=1, bitorder="little").view("<u8")
    open_ = np.zeros(words * 64, dtype=np.uint8)
    open_[:n] = 1
    stars = []
    block = max(1, 2_000_000 // (words * 64))
    for seed in range(n):
        if not open_[seed]:
            continue
        open_[seed] = 0
        frontier = [seed]
        while frontier:
            batch, frontier = frontier[:block], frontier[block:]
            closed = ~np.packbits(open_, bitorder="little").view("<u8")
            reached = np.bitwise_or.reduce(near(planes, masks[:, batch], radius, closed), axis=0)
            new = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little"))
            open_[new] = 0
            stars += [(int(members[i]), int(members[seed])) for i in new]
            frontier += new.tolist()
    return stars


def near_duplicate_groups(
    docs: DataFrame,
    words_per_shingle: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Give every document its fingerprint and the group of near-duplicates it belongs to.

    Returns ``id_column``, ``fp`` (signed 64-bit) and ``component_id``: the
    smallest id that can be reached over fingerprints at most ``max_distance``
    bits apart, the document itself included. Null and blank texts all have
    fingerprint 0 and are linked like any other; repeated rows give repeated
    results; other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    prepare(spark)
    prints = stored(fingerprints(docs, words_per_shingle, id_column, text_column), "simhash_fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min(id_column).alias("first_id"), F.count(F.lit(1)).alias("n")), "simhash_distinct")

    blocks = max_distance + 6
    edges = [64 * k // blocks for k in range(blocks + 1)]
    choices = list(combinations(range(blocks), max_distance))
    free_bits = [[b for k in choice for b in range(edges[k], edges[k + 1])] for choice in choices]

    def signed(bits: list[int]) -> int:
        kept = (1 << 64) - 1 - sum(1 << b for b in bits)
        return kept - (1 << 64) if kept >> 63 else kept

    keys = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fp").bitwiseAND(F.lit(signed(bits))).alias("kept")) for k, bits in enumerate(free_bits)])
    groups = (
        distinct.select("fp", F.explode(keys).alias("key"))
        .groupBy("key.choice", "key.kept")
        .agg(F.collect_list("fp").alias("members"))
        .where(F.size("members") > 1)
        .select("choice", "members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stars: list[tuple[int, int]] = []
            for choice, members in zip(batch.column("choice").to_pylist(), batch.column("members")):
                stars += linked_stars(members.values.to_numpy().copy(), free_bits[choice], max_distance)
            if stars:
                a, b = zip(*stars)
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    component = connected_components(groups.mapInArrow(run, "a bigint, b bigint"))
    # One row per fingerprint that has copies or links: the smallest id of its component.
    placed = distinct.join(component, distinct["fp"] == component["node"], "left").select(
        distinct["fp"].alias("member"), "first_id", "n", F.coalesce("component", distinct["fp"]).alias("root"), F.col("node").isNotNull().alias("linked")
    )
    smallest = placed.where("linked").groupBy("root").agg(F.min("first_id").alias("smallest"))
    classes = stored(
        placed.join(smallest, "root", "left")
        .where((F.col("n") > 1) | F.col("linked"))
        .select("member", F.coalesce("smallest", "first_id").alias("class_id")),
        "simhash_classes",
    )
    return prints.join(classes, prints["fp"] == classes["member"], "left").select(
        id_column, "fp", F.coalesce("class_id", id_column).alias("component_id")
    )
