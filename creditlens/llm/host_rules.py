"""Quality rules for documents, and for the hosts they come from.

Every document is measured and checked. Failures are then counted per host. A
host's observed failure rate is shrunk towards the rate that is usual among
hosts, with a beta prior estimated from all of them, so a few bad pages do not
condemn a small host. Hosts whose shrunk rate is too high are rejected, and
their verdict is joined back to their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import let, stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeat_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur at least twice."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(h: Column) -> Column:
        # Sorting (hash, place) brings equal windows together.
        order = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            def twice(x: Column, i: Column) -> Column:
                return F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"])

            return F.sort_array(F.transform(F.filter(s, twice), lambda x: x["i"]))

        def total(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, x: a + x)

        return let(let(order, starts), total)

    def some(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(covered(h))

    return F.when(F.size(words) < WINDOW, F.lit(0).cast("bigint")).otherwise(let(hashes, some))


def document_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with one struct column ``measures`` holding the quality counts of each whole text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measure(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
        )

    return docs.withColumn("measures", let(F.array_remove(F.split(text, SPACES), ""), measure))


def base_failed(min_words: int = 20, max_repeat: int = 30) -> Column:
    """Whether a document is too short or repeats too many of its words."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat * F.col("n_words"))


def host_verdicts(checked: DataFrame, max_rate: float = 0.7) -> DataFrame:
    """(host, n, failures, failure_rate, rejected) from rows with ``host`` and boolean ``failed``.

    The prior is Beta(m s, (1 - m) s): ``m`` is the pooled failure rate and the
    strength ``s`` follows from how far hosts spread beyond chance.
    """
    hosts = stored(
        checked.where(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("failures")), "hosts"
    )
    total = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n"), F.sum("failures").alias("failures"), F.sum(F.col("n") * F.col("n")).cast("double").alias("squares")).first()
    mean = (total["failures"] or 0) / max(1, total["n"] or 0)
    spread = hosts.agg(F.sum(F.col("n") * F.pow(F.col("failures") / F.col("n") - mean, 2))).first()[0] or 0.0
    # Weighted moments: what remains after chance is the variance between hosts.
    chance = mean * (1 - mean)
    room = (total["n"] or 0) - (total["squares"] or 0.0) / max(1, total["n"] or 0)
    between = (spread - (total["hosts"] - 1) * chance) / room if room > 0 else 0.0
    strength = min(1e6, max(1.0, chance / between - 1)) if between > 0 else 1e6 if chance > 0 else 1.0
    rate = (F.col("failures") + mean * strength) / (F.col("n") + strength)
    return hosts.withColumn("failure_rate", rate).withColumn("rejected", F.col("failure_rate") > max_rate)


def quality_verdicts(
    docs: DataFrame,
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_host_rate: float = 0.7,
) -> DataFrame:
    """Measure every document, check it, and apply its host's verdict.

    Returns ``id_column``, the counts in ``MEASURES``, ``base_failed``,
    ``host_failure_rate`` and ``kept``. A null text counts as empty and fails;
    a document without a host is judged by itself; repeated rows are judged
    alike; other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(host_column).cast("string").alias("host"), F.col(text_column).alias("text"))
    measured = document_measures(rows).select("id", "host", *[F.col("measures")[m].alias(m) for m in MEASURES])
    checked = stored(measured.withColumn("failed", base_failed()), "quality_measures")
    verdicts = host_verdicts(checked, max_host_rate).select(F.col("host").alias("judged"), "failure_rate", "rejected")
    return checked.join(verdicts, checked["host"] == verdicts["judged"], "left").select(
        F.col("id").alias(id_column),
        *MEASURES,
        F.col("failed").alias("base_failed"),
        F.col("failure_rate").alias("host_failure_rate"),
        (~F.col("failed") & ~F.coalesce("rejected", F.lit(False))).alias("kept"),
    )
