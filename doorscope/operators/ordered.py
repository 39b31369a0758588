"""Ordered scans and cooldown folds that stay parallel on very long runs.

Most robot operators are sequential within a run: a running counter, the
previous reading, the newest pose known at a moment. A plain window over
``partitionBy("run_id")`` puts a whole run in one task, and one soak-test run
can hold a large share of all rows. ``scan`` instead computes every running
value as a two-level prefix:

1. rows are written once and then clustered by (key, bucket), where the bucket
   is a coarse slice of the run's order (a time or sequence range), and each
   bucket is scanned locally with a window; this is the scan's only shuffle of
   whole rows;
2. a per-bucket summary (totals and last values, one row per bucket, computed
   with partial aggregation) is scanned across the buckets of a key;
3. the carried summary is joined back and combined with the local values.

The result is exact and each task only holds one bucket.

``debounce`` implements a cooldown counted from the last *accepted* event,
which is neither a session window nor a lag. What is accepted in a bucket only
depends on the last event accepted before it, and few of the bucket's events can
be the first accepted one. So each bucket works out where each of these would
lead, a short summary per bucket is followed through a run, and then every
bucket knows its start. No more than one bucket's events ever meet in one place,
even in a run that never pauses.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

# Width of a time bucket for signal rows: ten minutes, about 6,000 IR polls.
TIME_BUCKET_S = 600
# Width of a sequence bucket for logged telemetry rows.
SEQ_BUCKET_ROWS = 8192


def time_bucket(ts: str | Column, seconds: int = TIME_BUCKET_S) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-wide slices of epoch time."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)).cast("long")


def seq_bucket(seq: str | Column, rows: int = SEQ_BUCKET_ROWS) -> Column:
    """Bucket number of a sequence number."""
    col = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(col / F.lit(rows)).cast("long")


def cluster(df: DataFrame, keys: Iterable[str], bucket: str = BUCKET) -> DataFrame:
    """Hash-partition rows on (keys, bucket), for several steps that need them so."""
    return df.repartition(*keys, bucket)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    A reliable checkpoint cuts the lineage: a lost executor re-reads the files
    instead of recomputing every earlier stage. Rows are written as they lie,
    since what is read back has to be shuffled for a window in any case.
    """
    from doorscope.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _ordered(cols: Iterable[Column | str], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last() if descending else col.asc_nulls_first())
    return out


def scan(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    *,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    exclusive: Iterable[str] = (),
    descending: bool = False,
    bucket: str = BUCKET,
) -> DataFrame:
    """Add running sums and carried last values along ``order`` within ``keys``.

    ``sums`` maps an output name to a numeric per-row contribution; the output
    is the running total. ``lasts`` maps an output name to a per-row value that
    is null where the row does not contribute; the output is the newest
    non-null value. Names listed in ``exclusive`` leave the current row out
    (strictly earlier rows); the others include it. With ``descending`` the
    scan runs backwards, so a last value becomes the next one at or after.

    ``bucket`` must be a column of ``df`` that never decreases along ``order``
    within a key. ``order`` must be a total order within a key.
    """
    sums = dict(sums or {})
    lasts = dict(lasts or {})
    exclusive = set(exclusive)
    unknown = exclusive - set(sums) - set(lasts)
    if unknown:
        raise ValueError(f"exclusive names not in sums or lasts: {sorted(unknown)}")

    staged = df
    for name, expr in sums.items():
        staged = staged.withColumn(f"_sv_{name}", expr)
    for name, expr in lasts.items():
        staged = staged.withColumn(f"_lv_{name}", expr)
    # The local scan and the bucket summary both read the clustered input. The
    # optimizer prunes the two branches differently, so without materializing
    # it every chained scan would recompute all earlier scans once per branch.
    staged = materialize(staged)

    local_w = Window.partitionBy(*keys, bucket).orderBy(*_ordered(order, descending))
    incl = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = local_w.rowsBetween(Window.unboundedPreceding, -1)

    local = staged
    for name in sums:
        frame = excl if name in exclusive else incl
        local = local.withColumn(f"_sl_{name}", F.sum(f"_sv_{name}").over(frame))
    for name in lasts:
        frame = excl if name in exclusive else incl
        local = local.withColumn(
            f"_ll_{name}", F.last(f"_lv_{name}", ignorenulls=True).over(frame)
        )

    # One summary row per (key, bucket): bucket totals and the bucket's last value.
    order_key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    pick = F.min_by if descending else F.max_by
    aggs = [F.sum(f"_sv_{name}").alias(f"_st_{name}") for name in sums]
    aggs += [
        pick(F.col(f"_lv_{name}"), F.when(F.col(f"_lv_{name}").isNotNull(), order_key)).alias(
            f"_lt_{name}"
        )
        for name in lasts
    ]
    if not aggs:
        return df
    summary = staged.groupBy(*keys, bucket).agg(*aggs)
    bucket_order = F.col(bucket).desc() if descending else F.col(bucket).asc()
    carry_w = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = summary.select(
        *keys,
        bucket,
        *[F.sum(f"_st_{name}").over(carry_w).alias(f"_sc_{name}") for name in sums],
        *[
            F.last(f"_lt_{name}", ignorenulls=True).over(carry_w).alias(f"_lc_{name}")
            for name in lasts
        ],
    )

    joined = local.join(carried, on=[*keys, bucket], how="left")
    for name in sums:
        joined = joined.withColumn(
            name,
            F.coalesce(F.col(f"_sl_{name}"), F.lit(0)) + F.coalesce(F.col(f"_sc_{name}"), F.lit(0)),
        )
    for name in lasts:
        joined = joined.withColumn(name, F.coalesce(F.col(f"_ll_{name}"), F.col(f"_lc_{name}")))
    helper = [c for c in joined.columns if c.startswith(("_sv_", "_lv_", "_sl_", "_ll_", "_sc_", "_lc_"))]
    return joined.drop(*helper)


def previous(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    values: Mapping[str, Column],
    bucket: str = BUCKET,
) -> DataFrame:
    """Add each expression's value on the previous row of the key (a bucketed lag).

    The first row of a key gets null.
    """
    # Wrapping each value in a struct makes a row with a null value still count.
    wrapped = {f"_pv_{name}": F.struct(expr.alias("v")) for name, expr in values.items()}
    out = scan(df, keys, order, lasts=wrapped, exclusive=list(wrapped), bucket=bucket)
    for name in values:
        out = out.withColumn(name, F.col(f"_pv_{name}")["v"])
    return out.drop(*wrapped)


def _exits(events: Column) -> Column:
    """For each event that can be a bucket's first accepted one: its time, and that of the last accepted after it.

    ``events`` are in order; ``next`` is the position of the first one beyond the
    event's cooldown. Following all links at once doubles their reach each time.
    """
    size = F.size(events)
    links = F.transform(events, lambda e, i: F.when(e["next"] < size, e["next"]).otherwise(i))
    ends = F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(size)).cast("int")),
        links,
        lambda reached, _: F.transform(reached, lambda i: F.get(reached, i)),
    )
    # An event before the bucket can hold back no more than the first one's cooldown would.
    n = F.get(events, F.lit(0))["next"] + 1
    firsts = F.arrays_zip(F.slice(events, 1, n).alias("event"), F.slice(ends, 1, n).alias("end"))
    return F.transform(
        firsts,
        lambda x: F.struct(x["event"]["t"].alias("t"), F.get(events, x["end"])["t"].alias("last")),
    )


def debounce(
    events: DataFrame,
    keys: list[str],
    t_us: str,
    order: str,
    cooldown_us: int,
    *,
    inclusive: bool = False,
    seed_us: str | None = None,
    bucket: str = BUCKET,
) -> DataFrame:
    """Flag events accepted by a cooldown counted from the last accepted event.

    An event is accepted when no event was accepted before it, or when its time
    is more than ``cooldown_us`` after the last accepted one (at least that far
    with ``inclusive``). Rejected events never restart the clock. With
    ``seed_us`` (a column of the events, the same throughout a key) the clock
    starts at that time as if an event had been accepted there; the seed itself
    is not an output row. Times must never decrease along ``order``.

    Returns the events with a boolean ``accepted`` and ``n_accepted``, the number
    of the key's events accepted so far, this one included.
    """
    held = cooldown_us - 1 if inclusive else cooldown_us
    seed = F.col(seed_us) if seed_us else F.lit(None)
    events = materialize(events)
    reach = Window.partitionBy(*keys, bucket).orderBy(t_us).rangeBetween(Window.unboundedPreceding, held)
    event = F.struct(
        F.col(order).alias("o"), F.col(t_us).alias("t"), F.count("*").over(reach).cast("int").alias("next")
    )
    slices = materialize(
        events.select(*keys, bucket, event.alias("_event"), seed.cast("long").alias("_seed"))
        .groupBy(*keys, bucket)
        .agg(F.array_sort(F.collect_list("_event")).alias("_events"), F.first("_seed").alias("_seed"))
        .withColumn("_exits", _exits(F.col("_events")))
    )

    def free(last: Column, e: Column) -> Column:
        return last.isNull() | (e["t"] - last > held)

    # The last time accepted before each bucket, from one short summary per bucket.
    def follow(state: Column, x: Column) -> Column:
        first = F.get(F.filter(x["_exits"], lambda e: free(state["last"], e)), F.lit(0))
        return F.struct(
            F.coalesce(first["last"], state["last"]).alias("last"),
            F.array_append(state["before"], state["last"]).alias("before"),
        )

    none = F.array().cast("array<bigint>")
    runs = slices.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(bucket).alias("b"), "_exits"))).alias("_all"),
        F.first("_seed").alias("_seed"),
    )
    start = F.struct(F.col("_seed").alias("last"), none.alias("before"))
    before = F.aggregate("_all", start, follow)["before"]
    starts = runs.select(
        *keys, F.explode(F.arrays_zip(F.col("_all")["b"].alias("b"), before.alias("last"))).alias("_at")
    ).select(*keys, F.col("_at.b").alias(bucket), F.col("_at.last").alias("_last"))

    def accept(state: Column, e: Column) -> Column:
        ok = free(state["last"], e)
        return F.struct(
            F.when(ok, e["t"]).otherwise(state["last"]).alias("last"),
            F.when(ok, F.array_append(state["found"], e["o"])).otherwise(state["found"]).alias("found"),
        )

    found = F.aggregate("_events", F.struct(F.col("_last").alias("last"), none.alias("found")), accept)["found"]
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    accepted = (
        slices.join(starts, [*keys, bucket])
        .select(*keys, bucket, found.alias("_found"))
        .withColumn("_earlier", F.coalesce(F.sum(F.size("_found")).over(earlier), F.lit(0)))
    )
    so_far = F.size(F.filter("_found", lambda o: o <= F.col(order)))
    return (
        events.join(accepted, [*keys, bucket])
        .withColumn("accepted", F.array_contains("_found", F.col(order)))
        .withColumn("n_accepted", F.col("_earlier") + so_far)
        .drop("_found", "_earlier")
    )
