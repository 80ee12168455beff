"""Turn probabilities and contributions into decisions, outcomes and reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.schemas import MODEL_FEATURES


def decide(probability: Column, threshold: Column) -> Column:
    """1 when the unrounded probability reaches the row's threshold (equality is high risk)."""
    return (probability >= threshold).cast("int")


def explanation_map(rounded: bool = True, features: list[str] = MODEL_FEATURES) -> Column:
    """feature -> contribution, rounded to 4 places (halves away from zero)."""
    parts = []
    for f in features:
        value = F.col(f"phi_{f}")
        parts += [F.lit(f), F.round(value, 4) if rounded else value]
    return F.create_map(*parts)


def loan_outcome(is_high_risk: Column) -> Column:
    return F.when(is_high_risk == 1, F.lit("LOAN DENIED")).otherwise(F.lit("LOAN GRANTED"))


def factor_ranking(responses: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request and feature, by rounded contribution ascending (ties by name)."""
    entries = F.transform(
        F.map_entries("explanation"), lambda e: F.struct(e["value"].alias("influence"), e["key"].alias("feature"))
    )
    ranked = responses.select(key, F.posexplode(F.array_sort(entries)).alias("pos", "e"))
    return ranked.select(
        key,
        (F.col("pos") + 1).alias("rank"),
        F.col("e.feature").alias("feature"),
        F.col("e.influence").alias("influence"),
        F.when(F.col("e.influence") > 0, F.lit("raises risk")).otherwise(F.lit("lowers risk")).alias("direction"),
    )


def reason_codes(responses: DataFrame, key: str = "request_id", features: list[str] = MODEL_FEATURES) -> DataFrame:
    """The feature with the largest |contribution| (ties: first in model order), as readable text."""
    return responses.select(key, *reason_columns(features))


def reason_columns(features: list[str] = MODEL_FEATURES, explanation: str = "explanation") -> list[Column]:
    """top_feature, contribution and reason from a feature -> contribution map column."""
    candidates = F.array(
        *[
            F.struct(
                F.abs(F.col(explanation)[f]).alias("size"),
                F.lit(-i).alias("order"),
                F.lit(f).alias("feature"),
                F.col(explanation)[f].alias("contribution"),
            )
            for i, f in enumerate(features)
        ]
    )
    top = F.array_max(candidates)
    verb = F.when(top["contribution"] > 0, F.lit("raised")).otherwise(F.lit("lowered"))
    return [
        top["feature"].alias("top_feature"),
        top["contribution"].alias("contribution"),
        F.format_string("%s %s risk by %.4f", top["feature"], verb, F.abs(top["contribution"])).alias("reason"),
    ]
