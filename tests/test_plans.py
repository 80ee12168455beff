"""Plan shape: row-level pipelines never funnel rows into one task or through row-at-a-time Python."""

import contextlib
import io

import pytest

from pyspark.sql import functions as F

from creditlens.operators import ingest
from creditlens.operators.history import account_history
from creditlens.plans import features, history, labeling, models
from creditlens.sources.tables import log_partitions, read_transactions


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [features.transaction_features, features.account_features, features.customer_summary],
    ids=lambda j: j.__name__,
)
def test_feature_pipelines_stay_distributed_and_jvm_side(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    assert "PushedFilters" in plan and "ReadSchema" in plan


def test_account_pipeline_reads_only_the_columns_it_needs(spark, small_dir):
    plan = physical_plan(features.account_features(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all("BatchId" not in s and "Value" not in s for s in schemas)


@pytest.mark.parametrize("job", [labeling.stratified_split, models.forest_probability], ids=lambda j: j.__name__)
def test_labels_splits_and_scores_avoid_single_task_steps(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan


def test_ingest_deals_rows_out_before_it_looks_for_copies(spark, small_dir):
    assert log_partitions(spark.range(1001), rows_per_task=100) == 11
    raw = read_transactions(spark, small_dir)
    tree = physical_plan(ingest.staged_transactions(raw, partitions=log_partitions(raw))).split("\n\n")[0]
    assert "Aggregate" in tree and "Aggregate" not in tree[tree.index("Exchange") :]


def test_the_number_of_tasks_of_past_windows_follows_the_log(spark, small_dir, monkeypatch):
    monkeypatch.setattr(history, "log_partitions", lambda raw: 13)
    plan = physical_plan(history.risk_history(spark, small_dir))
    assert plan.count(", 13), REPARTITION_BY_NUM") >= 2
    dealt, default = (features.transaction_feature_rows(spark, small_dir, exact=True, partitions=n) for n in (13, None))
    assert dealt.count() == default.count() and dealt.exceptAll(default).isEmpty()


def test_account_sums_are_carried_forward_without_another_shuffle(spark, small_dir):
    instants = F.sequence(F.lit("2023-08-01").cast("timestamp"), F.lit("2025-01-01").cast("timestamp"), F.expr("interval 1 month"))
    tree = physical_plan(account_history(features.transaction_feature_rows(spark, small_dir, exact=True), instants)).split("\n\n")[0]
    assert "Exchange" not in tree[: tree.index("Generate")]
