"""Learn what fraud looks like and rank newer transactions by suspicion."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators.rfm import fit_partitions
from creditlens.plans.features import between, clean_transactions
from creditlens.plans.labeling import SEED
from creditlens.session import job, run_dir

TRAIN_UNTIL = "2024-10-01T00:00:00Z"
CODES = ["ChannelId", "ProductCategory", "ProviderId", "ProductId", "PricingStrategy"]
MAX_CODES = 1000


def code_rates(train: DataFrame, column: str, base: float, strength: float = 200.0) -> DataFrame:
    """(code, rate): fraud rate of a column's ``MAX_CODES`` most frequent codes, drawn towards the overall rate where rows are few."""
    counts = train.groupBy(_code(column).alias("code")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("FraudResult") == 1).alias("frauds"))
    rate = (F.col("frauds") + base * strength) / (F.col("n") + strength)
    return counts.where("code is not null").orderBy(F.desc("n"), "code").limit(MAX_CODES).select("code", rate.alias("rate"))


def _code(column: str):
    return F.lower(F.trim(F.col(column).cast("string")))


def fraud_inputs(rows: DataFrame, rates: dict[str, DataFrame], base: float) -> tuple[DataFrame, list[str]]:
    """``rows`` with the model's inputs: size and sign of the amount, fee, hour, weekday and the fraud rate of each code.

    They come from the row itself and from ``rates``. Missing amounts have an
    input of their own; codes that ``rates`` lacks count as average.
    """
    size = lambda c: F.log1p(F.abs(F.coalesce(F.col(c), F.lit(0.0))))
    inputs = {
        "in_amount": size("Amount"),
        "in_value": size("Value"),
        "in_credit": F.coalesce((F.col("Amount") < 0).cast("double"), F.lit(0.5)),
        "in_fee": F.coalesce(F.col("Value") - F.abs("Amount"), F.lit(0.0)),
        "in_missing": (F.col("Amount").isNull() | F.col("Value").isNull()).cast("double"),
        "in_hour": F.hour("event_time").cast("double"),
        "in_weekday": F.dayofweek("event_time").cast("double"),
    }
    out = rows.withColumns(inputs)
    for column, table in rates.items():  # at most MAX_CODES rows each
        known = F.broadcast(table.select(F.col("code").alias(f"code_{column}"), F.col("rate").alias(f"rate_{column}")))
        out = out.join(known, _code(column) == F.col(f"code_{column}"), "left").withColumn(f"in_{column}", F.coalesce(f"rate_{column}", F.lit(base)))
    return out, [*inputs, *[f"in_{c}" for c in rates]]


def ranked(rows: DataFrame, order: list, path: str) -> DataFrame:
    """``rows`` with ``fraud_rank``, counted from 1 in the given total order, and written to ``path``.

    Rows are range-partitioned by the whole order, so equal scores spread over
    tasks; a rank is a row's place in its part plus the sizes of the parts before.
    """
    parts = fit_partitions(rows.count())
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1
    dealt = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    dealt.withColumns({"part": F.spark_partition_id(), "place": place}).write.parquet(path)
    dealt = rows.sparkSession.read.parquet(path)
    before = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    sizes = dealt.groupBy(F.col("part").alias("p")).agg(F.max("place").alias("size")).select("p", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    joined = dealt.join(F.broadcast(sizes), F.col("part") == F.col("p"))
    return joined.withColumn("fraud_rank", F.col("before") + F.col("place")).drop("part", "p", "before", "place")


@job
def flag_fraud(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_until: str = TRAIN_UNTIL,
    n_trees: int = 60,
    max_depth: int = 7,
) -> DataFrame:
    """Train on the transactions before ``train_until`` and rank all others, most suspicious first.

    Only training rows' fraud marks are used. A scored row is judged by its own
    fields and by how often its codes meant fraud before. The forest and the
    code rates are saved in ``out_dir``. Without a fraud to learn from every
    score is 0.
    """
    out = out_dir or run_dir(spark, "fraud")
    clean = clean_transactions(spark, data_dir, ["TransactionId", *CODES, "Amount", "Value", "TransactionStartTime", "FraudResult"])
    clean.write.parquet(f"{out}/rows")
    clean = spark.read.parquet(f"{out}/rows")
    train, newer = between(clean, None, train_until), between(clean, train_until, None)
    n, frauds = train.agg(F.count(F.lit(1)), F.count_if(F.col("FraudResult") == 1)).first()
    columns = ["TransactionId", "event_time", "FraudResult"]
    if 0 < frauds < n:
        base = frauds / n
        for c in CODES:
            code_rates(train, c, base).write.parquet(f"{out}/rates/{c}")
        rates = {c: spark.read.parquet(f"{out}/rates/{c}") for c in CODES}
        rows, inputs = fraud_inputs(train, rates, base)
        # Both classes weigh the same in total.
        label = (F.col("FraudResult") == 1).cast("double")
        weight = F.when(label == 1, n / (2 * frauds)).otherwise(n / (2 * (n - frauds)))
        assemble = VectorAssembler(inputCols=inputs, outputCol="features")
        matrix = assemble.transform(rows).select("TransactionId", "features", label.alias("label"), weight.alias("weight"))
        matrix = matrix.repartition(fit_partitions(n), "TransactionId").sortWithinPartitions("TransactionId")
        # Fitting reads the matrix several times; on disk it leaves the memory to the forest's own copy.
        matrix = matrix.persist(StorageLevel.DISK_ONLY)
        try:
            forest = RandomForestClassifier(
                weightCol="weight", numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=max(2, int(math.sqrt(frauds) / 2)), seed=SEED
            ).fit(matrix)
        finally:
            matrix.unpersist()
        forest.write().save(f"{out}/forest")
        scored = forest.transform(assemble.transform(fraud_inputs(newer, rates, base)[0]))
        scored = scored.select(*columns, vector_to_array("probability")[1].alias("fraud_score"))
    else:
        scored = newer.select(*columns, F.lit(0.0).alias("fraud_score"))
    scored.write.parquet(f"{out}/scores")
    return ranked(spark.read.parquet(f"{out}/scores"), [F.desc("fraud_score"), F.asc("TransactionId")], f"{out}/ranked").select(*columns, "fraud_score", "fraud_rank")
