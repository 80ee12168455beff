"""Trailing windows against a brute-force definition, on random small logs."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from creditlens.operators.rolling import trailing_window_features

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)
WINDOW = timedelta(days=30)


def brute(rows):
    out = {}
    for tid, acct, t, amt in rows:
        frame = [
            a
            for (i2, acct2, t2, a) in rows
            if acct2 == acct and t - WINDOW < t2 <= t and (t2 < t or i2 <= tid) and a is not None
        ]
        out[tid] = (sum(frame) if frame else None, float(len(frame)))
    return out


def random_log(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(rng.randint(5, 60)):
        acct = rng.choice("ABC")
        if rows and rng.random() < 0.3:
            # Same instant as an earlier row, or exactly one window later.
            t = rng.choice(rows)[2] + rng.choice([timedelta(0), WINDOW, -WINDOW, timedelta(microseconds=1)])
        else:
            t = BASE + timedelta(seconds=rng.randint(0, 200 * 86400))
        amt = None if rng.random() < 0.15 else round(rng.uniform(-500, 500), 2)
        rows.append((f"T{i:03d}", acct, t, amt))
    return rows


@pytest.mark.parametrize("seed", range(6))
def test_windows_match_brute_force(spark, seed):
    rows = random_log(seed)
    df = spark.createDataFrame(rows, "TransactionId string, AccountId string, event_time timestamp, Amount double")
    want = brute(rows)
    for chunks in (1, 6, 30):
        got = {
            r["TransactionId"]: (r["spending_momentum_30d"], r["txn_velocity_30d"])
            for r in trailing_window_features(df, chunks_per_window=chunks).collect()
        }
        assert got.keys() == want.keys()
        for k, (m, v) in want.items():
            assert got[k][1] == v
            assert (got[k][0] is None and m is None) or got[k][0] == pytest.approx(m, abs=1e-6)
