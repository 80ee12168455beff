"""Trailing per-account windows: spending momentum and transaction velocity.

For a row r of an account at time t, the frame is the account's rows with time
in (t - W, t] that come at or before r when rows are ordered by (time, id): a
row exactly W old is out, an earlier row at the same instant is in, a later one
is out. Momentum is the sum of non-null amounts in the frame (null when there
is none) and velocity their count.

Both are *running total minus expired total*: the account's total over
everything up to r in (time, id) order, minus its total over everything at or
before t - W. Summing as decimals keeps the subtraction exact, and the work is
linear in the rows, where a sliding frame re-aggregates every frame.

Layout, built for a log where one account may hold a third of all rows: each
account's timeline is cut into chunks of W / m. A chunk's task sees its own
rows plus a copy of the rows of the chunk exactly m steps earlier, shifted
forward by W; merged in time order, one window pass gives the running total of
the chunk's own rows and of the shifted copies (the expired rows). The totals
of all earlier chunks come from a one-row-per-chunk table, aggregated on the
map side from the same generated rows, and are joined back as offsets. When
asked to, repeated deliveries are removed first on an (account, chunk)
partitioning, where identical copies meet. No task holds more than two
chunks of one account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.timeparse import MICROS_PER_DAY

EXACT_AMOUNT = "decimal(38,6)"


def exact_amount(amount: str) -> F.Column:
    """The amount as an exact decimal; NaN and infinities count as missing."""
    return F.col(amount).try_cast(EXACT_AMOUNT)


def _floor_div(micros: F.Column, size: int) -> F.Column:
    """Exact floor division of a long by a positive long (negative times included)."""
    return ((micros - F.pmod(micros, F.lit(size))) / F.lit(size)).cast("bigint")


def chunk_size(window_days: float, chunks_per_window: int) -> int:
    """Length of one timeline chunk in microseconds."""
    width = int(round(window_days * MICROS_PER_DAY))
    if width % int(chunks_per_window):
        raise ValueError("the window must split into whole microseconds per chunk")
    return width // int(chunks_per_window)


def chunk_of(time: F.Column, window_days: float, chunks_per_window: int) -> F.Column:
    """The timeline chunk a time falls in, as used by :func:`trailing_window_features`."""
    return _floor_div(F.unix_micros(time), chunk_size(window_days, chunks_per_window))


def trailing_window_features(
    df: DataFrame,
    account: str = "AccountId",
    id_col: str = "TransactionId",
    time: str = "event_time",
    amount: str = "Amount",
    window_days: float = 30,
    momentum_col: str = "spending_momentum_30d",
    velocity_col: str = "txn_velocity_30d",
    exact_momentum_col: str | None = None,
    chunks_per_window: int = 30,
    dedupe: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add the momentum and velocity columns to every row of ``df``.

    ``time`` must be non-null, and rows with a null ``account`` should be
    removed first. ``id_col`` breaks ties between rows of the same instant.
    With ``dedupe``, identical rows (repeated deliveries) count once; the
    removal rides on the shuffle the totals need anyway.
    ``chunks_per_window`` only sets how finely each account's timeline is
    spread over tasks, never the result, and so does ``partitions``, the number
    of tasks (by default the session's).
    """
    m = int(chunks_per_window)
    width = int(round(window_days * MICROS_PER_DAY))
    if width % m:
        raise ValueError("the window must split into whole microseconds per chunk")
    chunk = width // m

    dealt = [partitions] if partitions else []
    stamped = df.withColumn("_t", F.unix_micros(F.col(time))).withColumn("_chunk", _floor_div(F.col("_t"), chunk))
    if dedupe:
        # Copies of a row share its account and chunk: partitioning by
        # (account, chunk) groups them for removal without a shuffle on every
        # column.
        stamped = stamped.repartition(*dealt, account, "_chunk").distinct()
    rows = stamped.withColumn("_amt", exact_amount(amount)).withColumn(
        "_n", F.when(F.col("_amt").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    )

    # Each row twice, from one pass: as itself in its own chunk, and as an
    # expired copy shifted forward by W into the chunk m steps later. Own rows
    # sort after expired copies of the same instant: a row exactly W old is
    # already expired when the current row is reached.
    copies = F.array(
        F.struct(F.lit(1).alias("own"), F.col("_chunk").alias("chunk"), F.col("_t").alias("key")),
        F.struct(
            F.lit(0).alias("own"),
            (F.col("_chunk") + F.lit(m)).alias("chunk"),
            (F.col("_t") + F.lit(width)).alias("key"),
        ),
    )
    merged = (
        rows.select("*", F.inline(copies))
        .drop("_chunk")
        .withColumnsRenamed({"own": "_own", "key": "_key", "chunk": "_chunk"})
    )
    w = (
        Window.partitionBy(account, "_chunk")
        .orderBy("_key", "_own", id_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_own = F.col("_own") == 1
    ran = (merged.repartition(partitions, account, "_chunk") if partitions else merged).select(
        "*",
        F.sum(F.when(is_own, F.col("_amt"))).over(w).alias("_own_s"),
        F.sum(F.when(is_own, F.col("_n"))).over(w).alias("_own_n"),
        F.sum(F.when(~is_own, F.col("_amt"))).over(w).alias("_exp_s"),
        F.sum(F.when(~is_own, F.col("_n"))).over(w).alias("_exp_n"),
    )

    # Chunk totals from the own copies: pre-aggregated on the map side, so
    # only one row per chunk and task is shuffled. Taking them from the same
    # generated rows as the window keeps both branches' plans identical below
    # the generator, so the planner can reuse one read and partitioning of the
    # log for both.
    totals = (
        merged.where(is_own)
        .groupBy(account, "_chunk")
        .agg(F.sum("_amt").alias("_tot_s"), F.sum("_n").alias("_tot_n"))
    )
    earlier = Window.partitionBy(account).orderBy("_chunk")
    before_own = earlier.rangeBetween(Window.unboundedPreceding, -1)
    before_expired = earlier.rangeBetween(Window.unboundedPreceding, -m - 1)
    offsets = totals.select(
        F.col(account),
        F.col("_chunk"),
        F.sum("_tot_s").over(before_own).alias("_off_own_s"),
        F.sum("_tot_n").over(before_own).alias("_off_own_n"),
        F.sum("_tot_s").over(before_expired).alias("_off_exp_s"),
        F.sum("_tot_n").over(before_expired).alias("_off_exp_n"),
    )
    out = ran.where(is_own).join(offsets, on=[account, "_chunk"], how="inner")

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0))

    count = (z("_off_own_n") + z("_own_n")) - (z("_off_exp_n") + z("_exp_n"))
    exact = F.when(count > 0, (z("_off_own_s") + z("_own_s")) - (z("_off_exp_s") + z("_exp_s")))
    out = out.withColumn(momentum_col, exact.cast("double")).withColumn(
        velocity_col, count.cast("double")
    )
    if exact_momentum_col:
        out = out.withColumn(exact_momentum_col, exact.cast(EXACT_AMOUNT))
    helper = [c for c in out.columns if c.startswith("_") and c != exact_momentum_col]
    return out.drop(*helper)
