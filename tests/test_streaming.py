import os
import shutil
import time

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from creditlens.plans import features, scoring
from creditlens.streaming.features import stream_account_features
from creditlens.streaming.ingest import stream_ingest_transactions, streamed_quarantine
from creditlens.streaming.scoring import score_requests_stream


def _arrival_files(table, folder, parts):
    """Write ``table`` as ``parts`` files in arrival order; later files repeat some earlier rows."""
    data = pq.read_table(table)
    n = data.num_rows
    os.makedirs(folder, exist_ok=True)
    for k in range(parts):
        piece = data.slice(n * k // parts, n * (k + 1) // parts - n * k // parts)
        if k > 0:
            piece = pa.concat_tables([piece, data.slice(0, 50)])
        pq.write_table(piece, f"{folder}/part-{k:03d}.parquet")
        time.sleep(1.1)


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[df.columns.index(key)])


def test_stream_ingest_equals_batch_and_survives_restart(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    _arrival_files(f"{small_dir}/transactions.parquet", src, 3)
    out = str(tmp_path / "out")
    first_two = str(tmp_path / "first")
    os.makedirs(first_two)
    for name in sorted(os.listdir(src))[:2]:
        shutil.copy(f"{src}/{name}", f"{first_two}/{name}")
    # First run sees two files; the restart sees all three and resumes from the checkpoint.
    stream_ingest_transactions(spark, small_dir, out_dir=out, source=first_two, max_files_per_trigger=1)
    last = sorted(os.listdir(src))[2]
    shutil.copy(f"{src}/{last}", f"{first_two}/{last}")
    got = stream_ingest_transactions(spark, small_dir, out_dir=out, source=first_two, max_files_per_trigger=1)
    want = features.ingest_transactions(spark, small_dir, out_dir=str(tmp_path / "batch"))
    assert got.count() == got.select("TransactionId").distinct().count()
    assert _rows(got.select(*want.columns), "TransactionId") == _rows(want, "TransactionId")
    q = streamed_quarantine(spark, out)
    assert q.count() == features.transaction_quarantine(spark, small_dir).count()


def test_stream_account_features_equal_batch_across_restart(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    _arrival_files(f"{small_dir}/transactions.parquet", src, 5)
    partial = str(tmp_path / "partial")
    os.makedirs(partial)
    names = sorted(os.listdir(src))
    for name in names[:2]:
        shutil.copy(f"{src}/{name}", f"{partial}/{name}")
    out = str(tmp_path / "out")
    stream_account_features(spark, small_dir, out_dir=out, source=partial, max_files_per_trigger=1)
    for name in names[2:]:
        shutil.copy(f"{src}/{name}", f"{partial}/{name}")
    got = stream_account_features(spark, small_dir, out_dir=out, source=partial, max_files_per_trigger=1)
    want = features.account_features(spark, small_dir)
    key = lambda r: r[0]
    g = sorted((tuple(r) for r in got.select(*want.columns).collect()), key=key)
    w = sorted((tuple(r) for r in want.collect()), key=key)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:3] == b[:3] and a[5:] == b[5:]
        assert all((x is None and y is None) or x == pytest.approx(y, rel=1e-12) for x, y in zip(a[3:5], b[3:5]))


def test_a_long_history_in_one_batch_writes_few_files(spark, tmp_path):
    days = spark.range(8000).select(
        F.concat(F.lit("T"), "id").alias("TransactionId"), F.concat(F.lit("A"), F.col("id") % 7).alias("AccountId"), F.lit(1.0).alias("Amount"),
        F.date_format(F.date_add(F.lit("2024-01-01"), (F.col("id") % 300).cast("int")), "yyyy-MM-dd'T'12:00:00'Z'").alias("TransactionStartTime"),
    )
    days.coalesce(1).write.parquet(str(tmp_path / "transactions.parquet"))
    got = stream_account_features(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert sum(r["txn_count"] for r in got.collect()) == 8000
    files = list((tmp_path / "out/transactions_clean").rglob("*.parquet"))
    # 300 days touch at most 11 stretches of 30 days, each written by at most 8 tasks.
    assert 0 < len(files) <= 11 * 8


def test_stream_scoring_equals_batch_and_is_exactly_once(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    _arrival_files(f"{small_dir}/score_requests.parquet", src, 3)
    out = str(tmp_path / "out")
    got = score_requests_stream(spark, small_dir, out_dir=out, source=src, max_files_per_trigger=1)
    again = score_requests_stream(spark, small_dir, out_dir=out, source=src, max_files_per_trigger=1)
    want = scoring.score_requests_batch(spark, small_dir, out_dir=str(tmp_path / "batch"), audit_path=str(tmp_path / "audit"))
    assert again.count() == got.count() == want.count()
    assert spark.read.parquet(f"{out}/audit_log").count() == want.count()
    norm = lambda df: sorted((r["request_id"], r["is_high_risk"], r["probability"], tuple(sorted(r["explanation"].items()))) for r in df.collect())
    assert norm(got) == norm(want)


def test_streams_equal_batch_on_odd_rows(spark, data_root, tmp_path):
    odd = f"{data_root}/odd"
    got = stream_ingest_transactions(spark, odd, out_dir=str(tmp_path / "ingest"))
    want = features.ingest_transactions(spark, odd, out_dir=str(tmp_path / "batch"))
    assert got.select(*want.columns).exceptAll(want).count() == 0 and want.exceptAll(got.select(*want.columns)).count() == 0
    scored = score_requests_stream(spark, odd, out_dir=str(tmp_path / "scoring"))
    batch = scoring.score_requests_batch(spark, odd, out_dir=str(tmp_path / "scored"), audit_path=str(tmp_path / "audit"))
    norm = lambda df: sorted((r["request_id"], r["is_high_risk"], r["probability"], tuple(sorted(r["explanation"].items()))) for r in df.collect())
    assert norm(scored) == norm(batch)


def test_seen_ids_are_kept_on_disk_and_a_very_late_copy_counts_once(spark, tmp_path):
    from creditlens.streaming.common import STATE, file_stream, run_until_caught_up

    src, n = str(tmp_path / "src"), 2000
    os.makedirs(src)
    batches = [range(k * n, (k + 1) * n) for k in range(12)] + [range(n)]  # the last file repeats the first
    for k, ids in enumerate(batches):
        pq.write_table(pa.table({"id": pa.array(ids, pa.int64())}), f"{src}/part-{k:03d}.parquet")
        os.utime(f"{src}/part-{k:03d}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    counts = {}
    schema = spark.createDataFrame([], "id bigint").schema
    stream = file_stream(spark, src, schema, 1).dropDuplicates(["id"])
    before = spark.conf.get(f"{STATE}.providerClass")
    query = run_until_caught_up(stream, lambda df, k: counts.update({k: df.count()}), str(tmp_path / "checkpoint"), "late_copy")
    assert spark.conf.get(f"{STATE}.providerClass") == before
    assert [counts[k] for k in sorted(counts)] == [n] * 12 + [0]
    states = [p["stateOperators"][0] for p in query.recentProgress if p["stateOperators"]]
    assert all("rocksdbBytesCopied" in s["customMetrics"] for s in states)
    # Ids grow twelvefold; memory does not follow them.
    assert states[-1]["numRowsTotal"] == 12 * n and states[-1]["memoryUsedBytes"] < 2 * states[1]["memoryUsedBytes"]
