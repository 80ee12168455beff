"""Find stretches of text that repeat themselves, and collapse them to one period.

A *run* is a stretch of words with smallest period ``q`` that is at least two
periods long and cannot be extended. All runs of a text are found with a suffix
automaton: its states are the text's different stretches, its links form a tree,
and the stretches that end at one word are the path from that word's state to the
root. Words are read in order, and each recolours its path with its own number.
Where the old colour on a part of the path is ``e``, the longest stretch of that
part also ended at word ``e``. If the distance to ``e`` is no longer than the
stretch, the two copies touch: a square, whose start and period name its run. The
run lasts as long as following words report it.

As in a link-cut tree, an access replaces few colours on average. The tree is
complete before the first access, so its paths lie in stacks along heavy paths
and need no rotations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import prepare, slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUN = "struct<start:bigint,length:bigint,period:bigint>"
MIXER = np.uint64(0x9E3779B97F4A7C15)


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(link, length, end) of the suffix automaton: each state's link and longest stretch, and the state of each prefix."""
    follow: list[dict[int, int]] = [{}]
    link, length, end = [-1], [0], []
    last = 0
    for w in words:
        new = len(link)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and w not in follow[p]:
            follow[p][w] = new
            p = link[p]
        if p >= 0:
            q = follow[p][w]
            if length[q] > length[p] + 1:  # only some of q's stretches also end here: split them off
                part = len(link)
                follow.append(follow[q].copy())
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = part
                while p >= 0 and follow[p].get(w) == q:
                    follow[p][w] = part
                    p = link[p]
                q = part
            link[new] = q
        last = new
        end.append(new)
    return link, length, end


def heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The uppermost state of each state's heavy path (the path goes on to the child with most states below)."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy = [1] * len(link), [-1] * len(link)
    for v in reversed(order[1:]):
        up = link[v]
        size[up] += size[v]
        if heavy[up] < 0 or size[v] > size[heavy[up]]:
            heavy[up] = v
    top = list(range(len(link)))
    for v in order[1:]:
        if heavy[link[v]] == v:
            top[v] = top[link[v]]
    return top


def runs_of(words: list[int], min_length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``min_length`` words."""
    link, length, end = suffix_links(words)
    top = heavy_paths(link, length)
    # Per heavy path, its coloured parts from the lowest to the uppermost: (longest stretch, last word it ended at).
    parts: dict[int, list[tuple[int, int]]] = {}
    last_word: dict[tuple[int, int], int] = {}
    for i, state in enumerate(end):
        colour = -1
        while state > 0:
            head, reach = top[state], length[state]
            stack = parts.setdefault(head, [])
            # From the path's upper end down to this state; the lowest part of a colour has the longest stretch.
            found, covered = [], 0
            while stack and covered < reach:
                low, e = stack[-1]
                found.append((min(low, reach), e))
                covered = low
                if low > reach:
                    break
                stack.pop()
            stack.append((reach, i))
            for size, e in reversed(found):
                if e != colour:
                    colour = e
                    if i - e <= size:
                        last_word[e - size + 1, i - e] = i
            state = link[head]
    return sorted((s, i - s + 1, q) for (s, q), i in last_word.items() if i - s + 1 >= max(min_length, 2 * q))


def repeated_stretches(words: np.ndarray, window: int) -> list[tuple[int, int]]:
    """The stretches (start, stop) in which every word lies in a window of ``window`` words that occurs twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return []
    mixed = (words.astype(np.uint64) + np.uint64(1)) * MIXER
    mixed ^= mixed >> np.uint64(29)
    prints = np.zeros(n, dtype=np.uint64)
    for k in range(window):
        prints = prints * MIXER + mixed[k : k + n]
    order = np.argsort(prints, kind="stable")
    equal = prints[order[1:]] == prints[order[:-1]]
    if not equal.any():
        return []
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    steps[starts] += 1
    steps[starts + window] -= 1
    inside = np.concatenate([[False], np.cumsum(steps[:-1]) > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def text_runs(words: list[str], min_length: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a text, by start and period.

    A run of ``min_length`` words or more consists of windows of half that
    length that occur again one period away, so the automaton is built only for
    stretches made of repeated windows. They hold every such run whole.
    """
    number: dict[str, int] = {}
    ids = [number.setdefault(w, len(number)) for w in words]
    if len(number) == len(ids):
        return []
    out = []
    for a, b in repeated_stretches(np.array(ids), max(1, (min_length + 1) // 2)):
        if b - a >= min_length:
            out += [(a + s, n, q) for s, n, q in runs_of(ids[a:b], min_length)]
    return out


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words that no run repeats, joined by one space: each run keeps its first period."""
    if not runs:
        return " ".join(words)
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()])


def periodic_runs(docs: DataFrame, min_length: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All runs of repeated words in every whole text, and the text without the repetitions.

    Returns ``id_column``, ``runs`` (an array of start, length and period in
    words, sorted) and ``collapsed`` (the remaining words, joined by one space).
    Words are separated by ASCII white space. A null or blank text has no runs
    and collapses to an empty one; repeated rows give repeated results; other
    columns are ignored; an empty table gives no rows. Memory follows the
    longest single text: about a kilobyte for each of its repeated words.
    """
    if min_length < 2:
        raise ValueError("a run has two words at least")
    prepare(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in slices(batches, "text", 2_000_000):
            found, texts = [], []
            for text in batch.column("text").to_pylist():
                words = WORD.findall(text or "")
                runs = text_runs(words, min_length)
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                texts.append(collapse(words, runs))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "runs": pa.array(found, pa.list_(run_type)), "collapsed": pa.array(texts, pa.string())})

    return rows.mapInArrow(run, f"id {kind}, runs array<{RUN}>, collapsed string").withColumnRenamed("id", id_column)


def run_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per text of ``periodic_runs``: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Among equally long runs the first counts, then that with the smaller
    period. Without runs its columns are null.
    """
    rank = F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = found.withColumn("longest", F.array_min(rank))
    length = -F.col("longest.order")
    return longest.select(
        id_column,
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
