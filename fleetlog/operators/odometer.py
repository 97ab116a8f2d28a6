"""Per-vehicle odometer histories of form visits: zero estimates, anomaly flags, outliers, repair."""

from __future__ import annotations

import sys

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import fractional_days_between, whole_days_between
from .sequence import BUCKET, Scan, ordered_scan, ordered_scan_nullable

# Ship this module's task-side functions with the tasks themselves, so Python
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def estimate_zero_readings(df: DataFrame, vehicle: str, time: str, reading: str, out: str,
                           daily_km: int = 100, time_unit: str = "hour", hot: list | None = None) -> DataFrame:
    """A 0 becomes the vehicle's latest earlier positive reading plus ``daily_km`` per whole day since it.

    Estimates never feed later ones. Rows with null vehicle or time keep their reading.
    """
    d = df.withColumn("_pos", F.when(F.col(reading) > 0, F.struct(F.col(time).alias("t"), F.col(reading).alias("v"))))
    d = ordered_scan_nullable(d, [vehicle], [time, "source_row"], [Scan("last_before", "_last_pos", "_pos")],
                              time, time_unit, hot)
    est = F.col("_last_pos.v") + F.lit(daily_km) * whole_days_between(F.col("_last_pos.t"), F.col(time))
    return d.withColumn(out, F.when((F.col(reading) == 0) & F.col("_last_pos").isNotNull(), est)
                        .otherwise(F.col(reading)).cast("bigint")).drop("_pos", "_last_pos")


def flag_anomalies(df: DataFrame, vehicle: str, time: str, reading: str, max_km_per_day: float = 600.0,
                   time_unit: str = "hour", hot: list | None = None) -> DataFrame:
    """Day and km gaps to the vehicle's previous reading and the anomaly flags (rows need vehicle and time)."""
    d = ordered_scan_nullable(df, [vehicle], [time, "source_row"],
                              [Scan("lag", "_prev_t", time), Scan("lag", "_prev_r", reading)], time, time_unit, hot)
    first = F.col("_prev_t").isNull()
    dd = F.when(~first, fractional_days_between(F.col("_prev_t"), F.col(time)))
    do = F.when(~first, (F.col(reading) - F.col("_prev_r")).cast("double"))
    d = d.withColumns({"delta_days": dd, "delta_odo": do})
    kpd = F.when(F.col("delta_days").isNotNull() & F.col("delta_odo").isNotNull() & (F.col("delta_days") != 0),
                 F.col("delta_odo") / F.col("delta_days"))
    d = d.withColumn("km_per_day", kpd)
    anomaly = F.coalesce((F.col("delta_odo") < 0) | (F.col("km_per_day") > max_km_per_day)
                         | ((F.col("delta_days") == 0) & (F.col("delta_odo") > 0)), F.lit(False))
    d = d.withColumn("is_anomaly", F.when(first, F.lit(False)).otherwise(anomaly))
    impute = F.col("is_anomaly") | F.col(reading).isNull() | ((F.col(reading) == 0) & ~first)
    return d.withColumn("needs_impute", impute).drop("_prev_t", "_prev_r")


def exact_quantiles(df: DataFrame, key: str, value: str, qs: Sequence[float], bucket_width: int = 1000) -> DataFrame:
    """Linearly interpolated quantiles (position q·(n-1) of the sorted values) per key.

    Values are ranked with the two-level scan (buckets of ``bucket_width``), and
    only the two ranks around each position are kept, so no group's values are
    ever collected in one place. Returns key, n and one column ``q_<i>`` per quantile.
    """
    v = df.select(key, value, "source_row").filter(F.col(value).isNotNull() & F.col(key).isNotNull())
    n = v.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    ranked = ordered_scan(v.withColumn(BUCKET, F.floor(F.col(value) / bucket_width)), [key], [value, "source_row"],
                          [Scan("row_number", "_rk")]).drop(BUCKET)
    ranked = ranked.join(n, key)
    aggs = []
    for i, q in enumerate(qs):
        pos = F.lit(q) * (F.col("n") - 1)
        lo, hi = F.floor(pos) + 1, F.ceil(pos) + 1
        aggs += [F.max(F.when(F.col("_rk") == lo, F.col(value))).alias(f"_lo{i}"),
                 F.max(F.when(F.col("_rk") == hi, F.col(value))).alias(f"_hi{i}")]
    g = ranked.groupBy(key).agg(F.first("n").alias("n"), *aggs)
    outs = []
    for i, q in enumerate(qs):
        frac = F.lit(q) * (F.col("n") - 1) - F.floor(F.lit(q) * (F.col("n") - 1))
        outs.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).cast("double").alias(f"q_{i}"))
    return g.select(key, "n", *outs)


def flag_iqr(df: DataFrame, vehicle: str, reading: str, k: float = 3.0, min_readings: int = 4) -> DataFrame:
    """``is_outlier``: reading outside [p25 - k·IQR, p75 + k·IQR] of its vehicle (n >= min_readings, IQR > 0)."""
    q = exact_quantiles(df, vehicle, reading, [0.25, 0.75]).select(
        vehicle, "n", F.col("q_0").alias("_p25"), F.col("q_1").alias("_p75"))
    d = df.join(q, vehicle, "left")
    iqr = F.col("_p75") - F.col("_p25")
    out = ((F.col("n") >= min_readings) & (iqr > 0)
           & ((F.col(reading) < F.col("_p25") - k * iqr) | (F.col(reading) > F.col("_p75") + k * iqr)))
    return d.withColumn("is_outlier", F.coalesce(out, F.lit(False))).drop("n", "_p25", "_p75")


# ------------------------------------------------------------------ sequential repair

REPAIR_SCHEMA = "source_row bigint, vin string, odometer_clean bigint"


def _repair_rows(batches: Iterator[pd.DataFrame], assumed: float, min_rate: float, max_rate: float
                 ) -> Iterator[pd.DataFrame]:
    """Fold each vehicle's rows in order; the state is only the previous vehicle and repaired value."""
    prev_vin = None
    p = None
    for pdf in batches:
        out = []
        for vin, r, anomaly, age, d in zip(pdf["vin"], pdf["r"], pdf["is_anomaly"], pdf["age"], pdf["delta_days"]):
            r = None if pd.isna(r) else int(r)
            age = None if pd.isna(age) else int(age)
            if vin != prev_vin:
                prev_vin = vin
                if r is not None and r > 0:
                    v = r
                elif age is not None and age > 0:
                    v = int(round(assumed * age))
                else:
                    v = r
            elif p is None:
                v = r
            else:
                dd = float(d) if (d is not None and not pd.isna(d) and d > 0) else 0.01
                fast = r is not None and (r - p) / dd > max_rate
                trusted = False
                if age is not None and age > 0 and r is not None:
                    bench = assumed * age
                    trusted = abs(r - bench) < abs(p - bench) and r > min_rate * age
                if trusted and (r < p or fast):
                    v = r
                elif bool(anomaly) or r is None or r == 0 or r < p or fast:
                    step = min(max(assumed * dd, min_rate * dd), max_rate * dd)
                    v = int(round(p + step))
                else:
                    v = r
            p = v
            out.append(v)
        yield pd.DataFrame({"source_row": pdf["source_row"], "vin": pdf["vin"],
                            "odometer_clean": pd.array(out, dtype="Int64")})


def repair_sequence(df: DataFrame, assumed: float = 150.0, min_rate: float = 10.0, max_rate: float = 600.0,
                    partitions: int | None = None) -> DataFrame:
    """Step-by-step odometer repair per VIN (each step reads the previous repaired value).

    Expects columns source_row, vin, created_at, r, is_anomaly, age, delta_days.
    The recurrence is sequential within a vehicle, so rows are hash-partitioned by
    VIN, sorted, and folded by a streaming Arrow function that keeps O(1) state: a
    vehicle's history is never gathered into one array or one pandas frame.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    d = df.select("source_row", "vin", "created_at", "r", "is_anomaly", "age", "delta_days")
    d = d.repartition(n, "vin").sortWithinPartitions("vin", "created_at", "source_row")
    return d.mapInPandas(lambda it: _repair_rows(it, assumed, min_rate, max_rate), REPAIR_SCHEMA)


# ------------------------------------------------------------------ three-pass strict repair

STRICT_SCHEMA = "source_row bigint, vin string, odometer_strict bigint"


def _strict_vehicle(rows, assumed: float, min_rate: float, max_rate: float, rise_cap: float):
    """Three passes over one vehicle's rows (source_row, t, r, needs_impute, age, d, factor), streamed.

    Pass 1: cold start with a look-ahead of three rows and a benchmark trust test;
    pass 2: null or non-increasing values continue from the previous one; pass 3:
    rises above ``rise_cap`` km/day are capped at ``max_rate``. Apart from the
    first row's look-ahead every pass only looks backwards, so the passes run
    fused with bounded state: four buffered rows and the last three values.
    """
    def step(d, factor):
        return min(max(assumed * d * factor, min_rate * d), max_rate * d)

    head = list(islice(rows, 4))
    recent: deque = deque(maxlen=3)
    prev2 = prev3 = None
    first_raw = None
    for i, (sr, t, r, impute, age, d, factor) in enumerate(chain(head, rows)):
        d = d if (d is not None and d > 0) else 1.0
        if i == 0:
            nxt = [(x[1], x[2]) for x in head[1:4] if x[2] is not None and x[2] > 0]
            if r is not None and r > 0:
                v1 = r
                if len(nxt) >= 2:
                    vals = sorted(x[1] for x in nxt)
                    k = len(vals)
                    med = vals[k // 2] if k % 2 else (vals[k // 2 - 1] + vals[k // 2]) / 2
                    if r > 1.5 * med:
                        t1, r1 = nxt[0]
                        gap = max((t1 - t).total_seconds() / 86400.0, 1.0)
                        v1 = max(0, round(r1 - step(gap, factor)))
            elif age is not None and age > 0:
                v1 = round(assumed * age * factor)
            else:
                v1 = r
        else:
            prev = recent[-1][1]
            if prev is None:
                v1 = r
            else:
                if age is not None and age > 0:
                    bench = assumed * age
                elif first_raw is not None:
                    bench = first_raw[1] + assumed * (t - first_raw[0]).total_seconds() / 86400.0
                elif len(recent) == 3 and all(x[1] is not None for x in recent):
                    span = max((recent[-1][0] - recent[0][0]).total_seconds() / 86400.0, 1.0)
                    bench = prev + (recent[-1][1] - recent[0][1]) / span * d
                else:
                    bench = None
                trusted = (r is not None and bench is not None and abs(r - bench) < abs(prev - bench)
                           and r > bench / 2)
                fast = r is not None and (r - prev) / d > max_rate
                if trusted and (r < prev or fast):
                    v1 = r
                elif impute:
                    v1 = round(prev + step(d, factor))
                else:
                    v1 = r
        if first_raw is None and r is not None and r > 0:
            first_raw = (t, r)
        recent.append((t, v1))
        v2 = v1
        if i > 0 and prev2 is not None and (v1 is None or v1 <= prev2):
            v2 = round(prev2 + step(d, factor))
        v3 = v2
        if i > 0 and prev3 is not None and v2 is not None and (v2 - prev3) > rise_cap * d:
            v3 = round(prev3 + max_rate * d)
        prev2, prev3 = v2, v3
        yield sr, v3


def _strict_rows(batches, assumed, min_rate, max_rate, rise_cap, chunk: int = 10_000):
    """Stream sorted rows vehicle by vehicle, emitting results in chunks; nothing is held per vehicle."""
    def rows():
        for pdf in batches:
            for vin, sr, t, r, imp, age, d, fac in zip(pdf["vin"], pdf["source_row"], pdf["created_at"], pdf["r"],
                                                       pdf["needs_impute"], pdf["age"], pdf["delta_days"],
                                                       pdf["factor"]):
                yield vin, (sr, t.to_pydatetime() if hasattr(t, "to_pydatetime") else t,
                            None if pd.isna(r) else int(r), bool(imp), None if pd.isna(age) else int(age),
                            None if pd.isna(d) else float(d), float(fac))

    out_sr, out_vin, out_v = [], [], []
    for vin, group in groupby(rows(), key=lambda x: x[0]):
        for sr, v in _strict_vehicle((x[1] for x in group), assumed, min_rate, max_rate, rise_cap):
            out_sr.append(sr)
            out_vin.append(vin)
            out_v.append(v)
            if len(out_sr) >= chunk:
                yield pd.DataFrame({"source_row": out_sr, "vin": out_vin,
                                    "odometer_strict": pd.array(out_v, dtype="Int64")})
                out_sr, out_vin, out_v = [], [], []
    if out_sr:
        yield pd.DataFrame({"source_row": out_sr, "vin": out_vin, "odometer_strict": pd.array(out_v, dtype="Int64")})


def repair_sequence_strict(df: DataFrame, assumed: float = 150.0, min_rate: float = 10.0, max_rate: float = 600.0,
                           rise_cap: float = 450.0, partitions: int | None = None) -> DataFrame:
    """Three-pass repair per VIN; expects source_row, vin, created_at, r, needs_impute, age, delta_days, factor.

    Rows are hash-partitioned by VIN, sorted, and streamed with bounded state per
    vehicle (see :func:`_strict_vehicle`).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    d = df.select("source_row", "vin", "created_at", "r", "needs_impute", "age", "delta_days", "factor")
    d = d.repartition(n, "vin").sortWithinPartitions("vin", "created_at", "source_row")
    return d.mapInPandas(lambda it: _strict_rows(it, assumed, min_rate, max_rate, rise_cap), STRICT_SCHEMA)
