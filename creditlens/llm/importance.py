"""Select documents that look like a target set by importance resampling.

Two generative models over hashed n-grams are fitted: one on the labelled target
(good) texts and one on all documents, the raw mix. A document's log importance
weight is the sum of the log ratios of its n-grams. Adding Gumbel noise to the
weights and keeping the largest k draws k documents without replacement, the likelier
the higher their weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import prepare, slices
from .tables import stored

BUCKETS = 1 << 20
MIXER = np.uint64(0x9E3779B97F4A7C15)
# Punctuation that belongs to the sentence, not to the word it touches.
LOOSE = bytes.maketrans(b".,;:()[]\"'", b" " * 10)


def ngram_buckets(text: str) -> np.ndarray:
    """The distinct hash buckets of a text's words, word pairs, symbol endings and stutters (a word three times in a row)."""
    words = text.encode().lower().translate(LOOSE).split()
    if not words:
        return np.zeros(1, dtype=np.int64)
    word = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    pair = (word[:-1] * MIXER + word[1:]) >> np.uint64(20)
    last = np.frombuffer(bytes([w[-1] for w in words]), dtype=np.uint8).astype(np.uint64)
    stutter = ((word[2:] == word[1:-1]) & (word[1:-1] == word[:-2])).any()
    marks = np.unique(last[last < 48]) + np.uint64(1_000_003)
    return np.unique(np.concatenate([word, pair, marks, np.full(int(stutter), 9, dtype=np.uint64)]) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw text per n-gram bucket, and the weight below which labelled target texts are rare."""

    log_ratio: np.ndarray
    cut: float


def fit_importance(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 200_000,
    smoothing: float = 3.0,
    significance: float = 4.0,
    keep: float = 0.99,
) -> ImportanceModel:
    """Fit the raw model on all ``docs`` and the target model on those that ``labels`` (id, whether it is a target) names as targets.

    At most about ``max_rows`` labels are used, chosen by a hash of their id.
    That bound also allows to send them to the documents, whose texts stay
    where they are; it does not limit the raw model. A bucket counts only when
    its number of target texts lies ``significance`` standard deviations from
    what its number of labelled documents lets expect, or from what its number
    of all documents does, if that is enough to tell (five or more). The
    model's cut leaves the share ``keep`` of the labelled target texts above it.
    Without targets, or with nothing else, all ratios are zero and nothing is cut.
    """
    prepare(docs.sparkSession)
    known = labels.toDF("labelled_id", "target").groupBy("labelled_id").agg(F.coalesce(F.bool_and("target"), F.lit(False)).alias("target"))
    total = known.count()
    if total > max_rows:
        known = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(known), F.col("id") == F.col("labelled_id"), "left").select(
        "text", F.col("labelled_id").isNotNull().alias("labelled"), F.coalesce("target", F.lit(False)).alias("target")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, labelled, target = (np.zeros(BUCKETS, dtype=np.int64) for _ in range(3))
        for batch in slices(batches, "text"):
            for text, named, good in zip(*(batch.column(c).to_pylist() for c in ("text", "labelled", "target"))):
                found = ngram_buckets(text)
                raw[found] += 1
                if named:
                    labelled[found] += 1
                if good:
                    target[found] += 1
        seen = np.flatnonzero(raw)
        for part in np.array_split(seen, max(1, len(seen) // 100_000)):
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(part), "raw": pa.array(raw[part]), "labelled": pa.array(labelled[part]), "target": pa.array(target[part])})

    # At most one row per bucket reaches the driver, whatever the number of documents.
    sums = [F.sum(c).alias(c) for c in ("raw", "labelled", "target")]
    counts = rows.mapInArrow(count, "bucket bigint, raw bigint, labelled bigint, target bigint").groupBy("bucket").agg(*sums).where("raw > 1").toArrow()
    n, named, good = rows.agg(F.count(F.lit(1)), F.count_if("labelled"), F.count_if("target")).first()
    log_ratio = np.zeros(BUCKETS, dtype=np.float32)
    if not good or good == n:
        return ImportanceModel(log_ratio, float("-inf"))
    bucket, raw, labelled, target = (counts.column(c).to_numpy() for c in ("bucket", "raw", "labelled", "target"))
    share = good / n
    ratio = np.log((target + smoothing * share) / (raw + smoothing) / share)

    def usual(seen: np.ndarray, share: float) -> np.ndarray:
        return np.abs(target - seen * share) <= significance * np.sqrt(seen * share * (1 - share))

    ratio[(usual(raw, share) | (raw * share < 5)) & usual(labelled, good / named)] = 0
    log_ratio[bucket] = ratio
    scores = rows.where("target").select(log_weight(docs.sparkSession, F.col("text"), ImportanceModel(log_ratio, 0.0)).alias("log_weight"))
    cut = scores.agg(F.percentile_approx("log_weight", 1 - keep, 10_000)).first()[0]
    return ImportanceModel(log_ratio, float(cut))


def log_weight(spark: SparkSession, text: Column, model: ImportanceModel) -> Column:
    """The log importance weight of every whole text (null: empty). Only texts go to Python, and only numbers come back."""
    prepare(spark)
    shared = spark.sparkContext.broadcast(model.log_ratio)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        ratio = shared.value
        return pa.array([float(ratio[ngram_buckets(t.as_py() or "")].sum()) for t in texts], pa.float64())

    return weigh(text)


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends only on ``key`` and ``seed``, so reruns draw the same."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> int:
    """The k-th largest value of a whole-number column, by counting ever finer value ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) // 4096 + 1
        counts = (
            values.where(F.col(column).between(low, high))
            .groupBy(F.expr(f"({column} - {low}) div {width}").alias("range"))
            .count()
            .orderBy(F.desc("range"))
            .collect()
        )
        for row in counts:
            if k <= row["count"]:
                low, high = low + row["range"] * width, min(high, low + (row["range"] + 1) * width - 1)
                break
            k -= row["count"]
    return low


def _draw(docs: DataFrame, model: ImportanceModel, temperature: float, seed: int, id_column: str, text_column: str) -> DataFrame:
    """``docs`` with ``log_weight`` and ``draw``: the noisy weight in millionths."""
    scored = docs.withColumn("log_weight", log_weight(docs.sparkSession, F.col(text_column), model))
    noise = F.lit(temperature) * gumbel(F.col(id_column), seed)
    return scored.withColumn("draw", F.round((F.col("log_weight") + noise) * 1_000_000).cast("bigint"))


def _scored(docs: DataFrame, model: ImportanceModel, temperature: float, seed: int, id_column: str, text_column: str) -> DataFrame:
    """(id, log_weight, draw) of every document, written down."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return stored(_draw(rows, model, temperature, seed, "id", "text").drop("text"), "importance")


def _least_draw(scored: DataFrame, model: ImportanceModel, k: int | None) -> int | None:
    """The smallest draw that is selected; None if nothing is."""
    if k is None:
        k = scored.where(F.col("log_weight") >= model.cut).count()
    n = scored.count()
    return kth_largest(scored, "draw", min(k, n)) if min(k, n) > 0 else None


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    temperature: float = 0.25,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw ``k`` documents without replacement, the likelier the higher their importance weight.

    At ``temperature`` 1 the draw is in proportion to the weights. The lower it
    is, the more the highest weights are preferred: the draw then follows the
    weights to the power of ``1 / temperature``.

    Returns ``id_column``, ``log_weight``, ``draw`` (weight plus noise, the
    quantity ranked) and ``selected`` for every document. By default ``k`` is
    the number of documents whose weight reaches the model's cut. Rows with
    equal draws are selected together; null and empty texts have weight zero;
    repeated rows share their draw; an empty table gives no rows.
    """
    scored = _scored(docs, model, temperature, seed, id_column, text_column)
    least = _least_draw(scored, model, k)
    selected = F.lit(False) if least is None else F.col("draw") >= least
    return scored.select(F.col("id").alias(id_column), "log_weight", (F.col("draw") / 1_000_000).alias("draw"), selected.alias("selected"))


def select_documents(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    temperature: float = 0.25,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that ``resample`` selects, with their columns.

    Texts are weighed a second time instead of being joined to their verdict,
    which would send the whole corpus over the network.
    """
    scored = _scored(docs, model, temperature, seed, id_column, text_column)
    least = _least_draw(scored, model, k)
    if least is None:
        return docs.limit(0)
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])  # free of clashes with the names added here
    new = dict(zip(docs.columns, plain.columns))
    drawn = _draw(plain, model, temperature, seed, new[id_column], new[text_column])
    return drawn.where(F.col("draw") >= least).select(plain.columns).toDF(*docs.columns)
