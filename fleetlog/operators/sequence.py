"""Running computations over long, skewed per-vehicle histories.

A plain ``Window.partitionBy(vehicle)`` sends each vehicle's whole history to
one task. One shuttle unit can hold a large share of all service lines, so
these helpers split every group into time buckets (an order-preserving
coarsening of the first ordering column) and compute in two levels:

1. a window over ``(group, bucket)`` gives the value inside the bucket;
2. a small per-bucket aggregate, scanned over the buckets of each group,
   gives what earlier (or later) buckets carry in;

and joins the two back on ``(group, bucket)``. The fact rows are shuffled
once, by ``(group, bucket)``, so a hot group is spread over many tasks; only
the per-bucket summaries (one row per bucket) meet in one place.

Where the caller names the groups too large for one task (see :func:`hot_keys`),
only those are split, and all others take a plain window.

``order`` must start with the column the bucket is derived from and should
end with enough tie-breakers to make the order total.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

BUCKET = "_seq_bucket"

# Rows of a group that one task sorts on its own; larger groups are split.
HOT_ROWS = 1 << 20


@dataclass(frozen=True)
class Scan:
    """One running computation.

    kind:
      ``row_number``   1-based position in the group
      ``running_sum``  sum of ``col`` over rows up to and including this one
      ``last_before``  last non-null ``col`` strictly before this row
      ``last_upto``    last non-null ``col`` up to and including this row
      ``first_after``  first non-null ``col`` strictly after this row
      ``first_from``   first non-null ``col`` from this row on
      ``lag``          ``col`` of the previous row (null on the first row)
    """

    kind: str
    out: str
    col: str | None = None


def add_time_bucket(df: DataFrame, time_col: str, unit: str = "hour") -> DataFrame:
    """Bucket rows by truncating ``time_col``; the unit bounds the rows per task of a hot group."""
    return df.withColumn(BUCKET, F.date_trunc(unit, F.col(time_col).cast("timestamp")))


def _order_struct(order: list[Column | str]) -> Column:
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)])


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan],
                 bucket_col: str = BUCKET) -> DataFrame:
    """Add the running columns of ``scans`` to ``df`` (rows with null keys are not allowed).

    ``df`` must already carry ``bucket_col`` (see :func:`add_time_bucket`).
    """
    part = keys + [bucket_col]
    local = Window.partitionBy(*part).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    # Later rows are read backwards: a frame that ends with the group is computed anew for every row.
    backwards = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    after = backwards.rowsBetween(Window.unboundedPreceding, -1)
    from_here = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ostruct = _order_struct(order)

    need_rn = any(s.kind in ("row_number", "lag") for s in scans)
    local_cols: dict[str, Column] = {}
    bucket_aggs: list[Column] = []
    if need_rn:
        local_cols["_seq_lrn"] = F.row_number().over(local)
        bucket_aggs.append(F.count(F.lit(1)).alias("_seq_cnt"))
    for i, s in enumerate(scans):
        c = F.col(s.col) if s.col else None
        if s.kind == "row_number":
            continue
        if s.kind == "running_sum":
            local_cols[f"_seq_l{i}"] = F.sum(c).over(upto)
            bucket_aggs.append(F.sum(c).alias(f"_seq_b{i}"))
        elif s.kind in ("last_before", "last_upto"):
            local_cols[f"_seq_l{i}"] = F.last(c, ignorenulls=True).over(before if s.kind == "last_before" else upto)
            bucket_aggs.append(F.max_by(c, F.when(c.isNotNull(), ostruct)).alias(f"_seq_b{i}"))
        elif s.kind in ("first_after", "first_from"):
            local_cols[f"_seq_l{i}"] = F.last(c, ignorenulls=True).over(after if s.kind == "first_after" else from_here)
            bucket_aggs.append(F.min_by(c, F.when(c.isNotNull(), ostruct)).alias(f"_seq_b{i}"))
        elif s.kind == "lag":
            local_cols[f"_seq_l{i}"] = F.lag(c).over(local)
            bucket_aggs.append(F.max_by(c, ostruct).alias(f"_seq_b{i}"))
        else:
            raise ValueError(f"unknown scan kind {s.kind}")

    with_local = df.withColumns(local_cols) if local_cols else df

    # Summaries come from the windowed frame, which is already partitioned by
    # (group, bucket): the aggregate adds no shuffle and reuses the window's.
    buckets = with_local.groupBy(*part).agg(*bucket_aggs)
    bw = Window.partitionBy(*keys).orderBy(bucket_col)
    bw_before = bw.rowsBetween(Window.unboundedPreceding, -1)
    bw_after = Window.partitionBy(*keys).orderBy(F.col(bucket_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry: dict[str, Column] = {}
    if need_rn:
        carry["_seq_off"] = F.coalesce(F.sum("_seq_cnt").over(bw_before), F.lit(0))
    for i, s in enumerate(scans):
        b = F.col(f"_seq_b{i}")
        if s.kind == "running_sum":
            carry[f"_seq_c{i}"] = F.sum(b).over(bw_before)
        elif s.kind in ("last_before", "last_upto"):
            carry[f"_seq_c{i}"] = F.last(b, ignorenulls=True).over(bw_before)
        elif s.kind in ("first_after", "first_from"):
            carry[f"_seq_c{i}"] = F.last(b, ignorenulls=True).over(bw_after)
        elif s.kind == "lag":
            carry[f"_seq_c{i}"] = F.lag(b).over(bw)
    carried = buckets.select(*part, *[v.alias(k) for k, v in carry.items()])

    joined = with_local.join(carried, on=part, how="left")
    outs: dict[str, Column] = {}
    for i, s in enumerate(scans):
        if s.kind == "row_number":
            outs[s.out] = (F.col("_seq_off") + F.col("_seq_lrn")).cast("int")
        elif s.kind == "running_sum":
            l, c = F.col(f"_seq_l{i}"), F.col(f"_seq_c{i}")
            outs[s.out] = F.when(l.isNull(), c).when(c.isNull(), l).otherwise(l + c)
        elif s.kind == "lag":
            outs[s.out] = F.when(F.col("_seq_lrn") == 1, F.col(f"_seq_c{i}")).otherwise(F.col(f"_seq_l{i}"))
        else:
            outs[s.out] = F.coalesce(F.col(f"_seq_l{i}"), F.col(f"_seq_c{i}"))
    result = joined.withColumns(outs)
    drop = [c for c in result.columns if c.startswith("_seq_") and c != bucket_col]
    return result.drop(*drop)


def salt_invalid_groups(df: DataFrame, keys: list[str], time_col: str, unit: str = "hour") -> DataFrame:
    """Prepare a two-level scan: flag rows with null key or time and make each its own group.

    Adds ``_scan_valid``, ``_scan_salt`` (0 for valid rows, unique otherwise) and the time bucket.
    Scan over ``keys + ["_scan_salt"]`` and null the outputs of invalid rows.
    """
    valid = F.lit(True)
    for k in keys + [time_col]:
        valid = valid & F.col(k).isNotNull()
    salted = df.withColumn("_scan_valid", valid).withColumn(
        "_scan_salt", F.when(F.col("_scan_valid"), F.lit(0)).otherwise(F.monotonically_increasing_id() + 1))
    return add_time_bucket(salted, time_col, unit)


def hot_keys(rows: DataFrame, key: Column, size: Column | int = 1) -> list:
    """Values of ``key`` with more than ``HOT_ROWS`` rows (each counts as ``size``); there are at most one in so many rows."""
    sizes = rows.groupBy(key.alias("key")).agg(F.sum(F.lit(size)).alias("count"))
    return [r["key"] for r in sizes.filter(F.col("key").isNotNull() & (F.col("count") > HOT_ROWS)).select("key").collect()]


def split_hot(df: DataFrame, key: str, hot: list | None, plain: Callable[[DataFrame], DataFrame],
              split: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``split`` to rows whose ``key`` is in ``hot`` and ``plain`` to all others; without a list, ``split`` to all."""
    if hot is None:
        return split(df)
    if not hot:
        return plain(df)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    return plain(df.filter(~is_hot)).unionByName(split(df.filter(is_hot)))


def plain_scan(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan]) -> DataFrame:
    """:func:`ordered_scan` with one window per group."""
    by_order = Window.partitionBy(*keys).orderBy(*order)
    upto = by_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_order.rowsBetween(Window.unboundedPreceding, -1)
    # Later rows are read backwards: a frame that ends with the group is computed anew for every row.
    backwards = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    after = backwards.rowsBetween(Window.unboundedPreceding, -1)
    from_here = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kinds = {
        "row_number": lambda c: F.row_number().over(by_order),
        "running_sum": lambda c: F.sum(c).over(upto),
        "last_before": lambda c: F.last(c, ignorenulls=True).over(before),
        "last_upto": lambda c: F.last(c, ignorenulls=True).over(upto),
        "first_after": lambda c: F.last(c, ignorenulls=True).over(after),
        "first_from": lambda c: F.last(c, ignorenulls=True).over(from_here),
        "lag": lambda c: F.lag(c).over(by_order),
    }
    return df.withColumns({s.out: kinds[s.kind](s.col) for s in scans})


def ordered_scan_nullable(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan],
                          time_col: str, unit: str = "hour", hot: list | None = None) -> DataFrame:
    """:func:`ordered_scan` for tables where key or time may be null.

    Rows with a null key or null time get null scan outputs and never feed
    other rows. Each of them is made a group of its own with a unique salt,
    so they are neither gathered into one skewed group nor scanned twice.
    ``hot`` lists the values of the first key whose groups may be too large for one task.
    """
    salted = salt_invalid_groups(df, keys, time_col, unit)
    groups = keys + ["_scan_salt"]
    scanned = split_hot(salted, keys[0], hot, lambda d: plain_scan(d, groups, order, scans),
                        lambda d: ordered_scan(d, groups, order, scans))
    nulled = {s.out: F.when(F.col("_scan_valid"), F.col(s.out)) for s in scans}
    return scanned.withColumns(nulled).drop("_scan_valid", "_scan_salt", BUCKET)


def global_position(df: DataFrame, order: list[str | Column], out: str = "pos") -> DataFrame:
    """1-based position of each row in a total order over the whole table.

    Rows are sorted in ranges of the order and materialised once, so that their places
    inside a range are fixed; the number of rows in the ranges before is added. Only one
    count per range meets in one task. ``order`` should be total over the output columns.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    d = df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    d = cut_lineage(d.withColumn("_place", F.monotonically_increasing_id()))  # range number, then 33 bits of place
    d = d.withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = d.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    position = F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return d.join(F.broadcast(starts), "_range").withColumn(out, position).drop("_place", "_range", "_start")


def group_quantiles(df: DataFrame, group: str, value: str, tie: str, qs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles (place q·(n-1) of the sorted values) of each group, as columns ``q_<i>``.

    Values are placed by a range-partitioned sort, so that a group of any size is spread over
    tasks. ``group`` and ``value`` are not null; ``tie`` spreads equal values.
    """
    ranked = global_position(df.select(group, value, tie), [group, value, tie], "_pos")
    sizes = ranked.groupBy(group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    ranked = ranked.join(sizes, group).withColumn("_pos", F.col("_pos") - F.col("_first"))
    parts = []
    for i, q in enumerate(qs):
        place = F.lit(float(q)) * (F.col("_n") - 1)
        weight = F.greatest(F.lit(0.0), 1 - F.abs(F.col("_pos") - place))  # 0 but for the two values around the place
        parts.append(F.sum(F.when(weight > 0, weight * F.col(value))).alias(f"q_{i}"))
    return ranked.groupBy(group).agg(*parts)
