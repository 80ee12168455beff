"""Score texts for toxicity and find the sentences that cause it.

Labels say that a text is toxic, not where. This is multiple-instance learning:
every sentence has a probability of its own, a text is clean only if all of its
sentences are (noisy-or), and the sentence model is trained through that
combination from the labels of whole texts.

Sentences are described by their words, beginnings of words (inflected languages
vary the ends) and word pairs. Only features that are markedly more frequent in
toxic texts take part; a sentence without any cannot be offensive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import list_column, prepare, slices
from .tables import stored

BITS = 21
MIXER = np.uint64(0x9E3779B97F4A7C15)
OTHER = np.uint64(0xC2B2AE3D27D4EB4F)
BEGINNINGS = range(4, 9)  # bytes
MASK = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
IS_WORD = np.isin(BYTES, np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789'", dtype=np.uint8)) | (BYTES >= 128)
IS_END = np.isin(BYTES, np.frombuffer(b".!?\n", dtype=np.uint8))


@dataclass
class Sentences:
    """The words of several texts: feature buckets (feature, word), each word's sentence, and where sentences end."""

    buckets: np.ndarray
    sentence: np.ndarray
    ends: np.ndarray  # byte position behind which a new sentence starts
    text: np.ndarray  # the text of each sentence
    starts: np.ndarray  # the first byte of each text
    data: np.ndarray


def _bucket(prints: np.ndarray) -> np.ndarray:
    mixed = prints * MIXER
    return ((mixed ^ (mixed >> np.uint64(32))) * OTHER) >> np.uint64(64 - BITS)


def sentences(texts: pa.Array) -> Sentences:
    """Split and describe texts without nulls, all at once. Letters are lower-cased as far as Latin-1 goes."""
    joined = pc.binary_join_element_wise(texts.cast(pa.binary()), b"\n", b"")  # a text ends its last sentence
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int32, count=len(joined) + 1).astype(np.int64)
    data = LOWER[np.frombuffer(joined.buffers()[2], dtype=np.uint8, count=int(offsets[-1]))]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    accented = accented[(data[accented] <= 0x9E) & (data[accented] != 0x97)]
    data[accented] += 32
    inside = np.concatenate([[False], IS_WORD[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, stop = edges[::2], edges[1::2]
    ends = np.flatnonzero(IS_END[data])
    sentence = np.searchsorted(ends, start)

    padded = np.concatenate([np.zeros(8, dtype=np.uint8), data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray((len(data) + 8,), dtype="<u8", buffer=padded, strides=(1,))  # the eight bytes from every position
    size = stop - start
    head = eight[start + 8] & MASK[np.minimum(size, 8)]
    tail = np.where(size > 8, eight[stop], np.uint64(0))
    word = (head * MIXER) ^ (tail * OTHER) ^ size.astype(np.uint64)
    pair = np.zeros(len(word), dtype=np.uint64)
    pair[:-1] = np.where(sentence[:-1] == sentence[1:], word[:-1] * OTHER + word[1:], np.uint64(0))
    rows = [word, pair, *[np.where(size > k, (head & MASK[k]) + np.uint64(k), np.uint64(0)) for k in BEGINNINGS]]
    return Sentences(_bucket(np.stack(rows)).astype(np.int64), sentence, ends, np.searchsorted(offsets, ends, side="right") - 1, offsets[:-1], data)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature bucket (0: takes no part), the sentence bias, and the chance that a text is toxic for no visible reason."""

    weight: np.ndarray
    bias: float
    leak: float


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(z, -500.0)))


def train(target: np.ndarray, text: np.ndarray, sentence: np.ndarray, feature: np.ndarray, n_features: int, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """(weights, bias) by gradient descent on the noisy-or likelihood of the texts' labels.

    ``feature[i]`` occurs in ``sentence[i]``, and ``text[s]`` is the text of
    sentence ``s``. With z the score of a sentence, a text is clean with
    probability exp(-sum log(1 + exp z)).
    """
    theta = np.zeros(n_features + 1)
    theta[-1] = -1.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, theta[feature], minlength=len(text)) + theta[-1]
        burden = np.bincount(text, np.logaddexp(0, z), minlength=len(target)) + 1e-6
        # Derivative of the log likelihood by the burden: -1 for clean texts, 1 / (exp(burden) - 1) for toxic ones.
        slope = np.where(target, 1 / np.expm1(np.minimum(burden, 500.0)), -1.0)
        by_sentence = slope[text] * _chance(z)
        gradient = np.append(np.bincount(feature, by_sentence[sentence], minlength=n_features), by_sentence.sum())
        gradient[:-1] -= penalty * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 40_000,
    significance: float = 5.0,
    max_features: int = 20_000,
    penalty: float = 1.0,
    steps: int = 300,
) -> ToxicityModel:
    """Learn from the texts that ``labels`` (id, whether it is toxic) names.

    At most about ``max_rows`` labels are used, chosen by a hash of their id,
    and of their features the ``max_features`` whose frequency in toxic texts
    lies furthest from chance, at least ``significance`` standard deviations.
    That bounds what reaches the driver. Null ids and labels are ignored; of
    repeated labels one that says toxic wins. Without both kinds of labels the
    model gives every text their pooled rate.
    """
    prepare(docs.sparkSession)
    known = labels.toDF("labelled_id", "target").dropna().groupBy("labelled_id").agg(F.bool_or("target").alias("target"))
    total = known.count()
    if total > max_rows:
        known = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sample = stored(rows.join(F.broadcast(known), F.col("id") == F.col("labelled_id")).select("text", "target"), "toxicity_sample")
    n, toxic = sample.agg(F.count(F.lit(1)), F.count_if("target")).first()
    weight = np.zeros(1 << BITS, dtype=np.float32)
    share = toxic / n if n else 0.0
    if toxic in (0, n):
        return ToxicityModel(weight, 0.0, share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, bad = (np.zeros(1 << BITS, dtype=np.int64) for _ in range(2))
        for batch in slices(batches, "text", 1_000_000):
            s = sentences(batch.column("text"))
            target = batch.column("target").to_numpy(zero_copy_only=False)
            once = np.unique((s.text[s.sentence] << BITS) + s.buckets)  # a text counts a feature once
            found = once & ((1 << BITS) - 1)
            seen += np.bincount(found, minlength=1 << BITS)
            bad += np.bincount(found[target[once >> BITS]], minlength=1 << BITS)
        kept = np.flatnonzero(seen)
        for part in np.array_split(kept, max(1, len(kept) // 100_000)):
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(part), "seen": pa.array(seen[part]), "bad": pa.array(bad[part])})

    sums = sample.mapInArrow(count, "bucket bigint, seen bigint, bad bigint").groupBy("bucket").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
    beyond = (F.col("bad") - share * F.col("seen")) / F.sqrt(F.col("seen") * share * (1 - share))
    chosen = sums.where(F.col("bucket") != int(_bucket(np.zeros(1, dtype=np.uint64))[0])).withColumn("beyond", beyond)
    chosen = chosen.where(F.col("beyond") >= significance).orderBy(F.desc("beyond"), "bucket").limit(max_features).toArrow()
    buckets = np.sort(chosen.column("bucket").to_numpy())
    if not len(buckets):
        return ToxicityModel(weight, 0.0, share)
    place = np.full(1 << BITS, -1, dtype=np.int32)
    place[buckets] = np.arange(len(buckets))
    shared = docs.sparkSession.sparkContext.broadcast(place)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            s = sentences(batch.column("text"))
            feature = shared.value[s.buckets]
            at = np.broadcast_to(s.sentence, feature.shape)[feature >= 0]
            order = np.argsort(at, kind="stable")
            at, feature = at[order], feature[feature >= 0][order]
            cuts = np.searchsorted(s.text[at], np.arange(batch.num_rows + 1))
            pieces = list(zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_pydict(
                {
                    "target": batch.column("target"),
                    "sentence": list_column([at[a:b] for a, b in pieces], np.int32),
                    "feature": list_column([feature[a:b] for a, b in pieces], np.int32),
                }
            )

    described = sample.mapInArrow(describe, "target boolean, sentence array<int>, feature array<int>").toArrow().combine_chunks()
    target = described.column("target").to_numpy(zero_copy_only=False).astype(bool)
    parent = pc.list_parent_indices(described.column("sentence")).to_numpy().astype(np.int64)
    sentence = pc.list_flatten(described.column("sentence")).to_numpy().astype(np.int64)
    feature = pc.list_flatten(described.column("feature")).to_numpy().astype(np.int64)
    named, sentence = np.unique((parent << 32) + sentence, return_inverse=True)
    weights, bias = train(target, named >> 32, sentence, feature, len(buckets), penalty, steps)
    weight[buckets] = np.where(np.abs(weights) > 1e-6, weights, 1e-6)
    bare = np.bincount(parent, minlength=len(target)) == 0
    leak = (target[bare].sum() + share) / (bare.sum() + 1)
    return ToxicityModel(weight, bias, float(leak))


def toxicity(docs: DataFrame, model: ToxicityModel, min_sentence: float = 0.3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text and locate its offending sentences.

    Returns ``id_column``, ``score`` (0 to 1) and ``sentences``: start, length
    (in characters) and score of those that reach ``min_sentence`` by
    themselves. A null or empty text gets the score of a text without any
    telling feature; repeated rows give repeated results; other columns are
    ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, "text", 1_000_000):
            s = sentences(batch.column("text"))
            weights = known.weight[s.buckets]
            telling = np.unique(s.sentence[(weights != 0).any(axis=0)])
            z = np.bincount(s.sentence, weights.sum(axis=0, dtype=np.float64), minlength=len(s.ends))[telling] + known.bias
            clean = np.exp(-np.bincount(s.text[telling], np.logaddexp(0, z), minlength=batch.num_rows))
            alone = _chance(z)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for k, p in zip(telling[alone >= min_sentence].tolist(), alone[alone >= min_sentence].tolist()):
                text = int(s.text[k])
                first = int(s.starts[text])
                start = max(first, int(s.ends[k - 1]) + 1 if k else 0)
                chars = lambda a, b: int(np.count_nonzero((s.data[a:b] & 0xC0) != 0x80))
                found[text].append({"start": chars(first, start), "length": chars(start, int(s.ends[k])), "score": p})
            kinds = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())])
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "score": pa.array(1 - (1 - known.leak) * clean), "sentences": pa.array(found, pa.list_(kinds))})

    schema = f"id {kind}, score double, sentences array<struct<start:bigint,length:bigint,score:double>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
