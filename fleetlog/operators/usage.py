"""Part-usage lines: standardising, units, vehicle age, counters, coverage, odometers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import whole_days_between
from ..functions.numbers import MONEY, parse_int_or_zero, parse_rupiah
from ..functions.text import compact_plate, empty_to_null, is_empty, strip_ws, upper_key
from .sequence import BUCKET, Scan, hot_keys, ordered_scan, plain_scan, salt_invalid_groups, split_hot

# ---------------------------------------------------------------- catalogue terms


def sku_terms(catalog: DataFrame) -> DataFrame:
    """Warranty terms and landed price per SKU, from the catalogue row with the lowest rule_order.

    Columns: sku, warranty_type, covered_for, limit_per_year, warranty_months, warranty_km, landed_price.
    """
    c = catalog.withColumn("sku_key", upper_key("sku")).filter(
        F.col("sku_key").isNotNull() & (F.col("sku_key") != ""))
    first = c.groupBy("sku_key").agg(F.min_by(F.struct(
        F.coalesce(F.upper(strip_ws("warranty_type")), F.lit("")).alias("warranty_type"),
        F.coalesce(strip_ws("covered_for"), F.lit("")).alias("covered_for"),
        parse_int_or_zero("limit_per_year").alias("limit_per_year"),
        parse_int_or_zero("warranty_months").alias("warranty_months"),
        parse_int_or_zero("warranty_km", "bigint").alias("warranty_km"),
        parse_rupiah("landed_price_text").alias("landed_price"),
    ), "rule_order").alias("t"))
    return first.select(F.col("sku_key").alias("sku"), "t.*")


# ---------------------------------------------------------------- standardised lines


def effective_quantity(df: DataFrame) -> Column:
    return F.coalesce(F.col("final_quantity"), F.col("quantity"))


def repaired_subtotal() -> Column:
    q = F.coalesce(F.col("final_quantity"), F.col("quantity"))
    fp = F.col("final_price")
    need = (F.col("subtotal_price").isNull() | (F.col("subtotal_price") == 0)) & (q > 0) & (fp > 0)
    return F.when(need, (q * fp).cast(MONEY)).otherwise(F.col("subtotal_price"))


def attach_assets(usage: DataFrame, assets_dim: DataFrame) -> DataFrame:
    """Left-join the asset (by compact plate) to each usage line; lines dealt by :func:`vehicle_home` stay in place."""
    if HOME in usage.columns:
        return usage.join(assets_dim, F.col(HOME) == F.col("plate_key"), "left")
    u = usage.withColumn("plate_key", compact_plate("vehicle_plate"))
    return u.join(assets_dim, on="plate_key", how="left")


def attach_terms(df: DataFrame, terms: DataFrame, sku_col: str = "sku_key") -> DataFrame:
    """Left-join SKU terms by trimmed upper SKU."""
    t = terms.select(F.col("sku").alias("_t_sku"), *[F.col(c).alias(f"term_{c}") for c in terms.columns if c != "sku"])
    return df.join(t, F.col(sku_col) == F.col("_t_sku"), "left").drop("_t_sku")


def standardize_part_usage(usage_with_assets: DataFrame) -> DataFrame:
    """Usage lines in part-log layout (expects :func:`attach_assets` and :func:`attach_terms`)."""
    return usage_with_assets.select(
        F.lit("PART_USAGE").alias("source_system"),
        "order_number", "created_at",
        upper_key("vehicle_plate").alias("vehicle_plate"),
        upper_key("sku").alias("sku"),
        "item_name",
        F.coalesce("final_quantity", "quantity").alias("quantity"),
        F.col("base_price").alias("unit_price"),
        "final_price",
        repaired_subtotal().alias("subtotal_price"),
        F.coalesce(F.col("term_landed_price"), F.lit(0).cast(MONEY)).alias("old_price"),
        F.col("asset_channel").alias("customer_type"),
        "service_location_name", "odometer", "status", "warranty",
    )


# ---------------------------------------------------------------- units and age


def explode_quantity(df: DataFrame) -> DataFrame:
    """One row per physical unit: n = max(1, truncated quantity) copies with unit_index 1..n.

    quantity becomes 1 and subtotal_price the line's final_price; the line's own values stay in
    line_quantity and line_subtotal_price. Null quantity counts as 1.
    """
    q = F.coalesce(F.col("final_quantity"), F.col("quantity"))
    n = F.greatest(F.lit(1), F.coalesce(F.floor(q).cast("int"), F.lit(1)))
    n = F.when(q < 0, F.lit(1)).otherwise(n)
    return (df.withColumns({"line_quantity": F.col("quantity"), "line_subtotal_price": F.col("subtotal_price")})
              .withColumn("unit_index", F.explode(F.sequence(F.lit(1), n)))
              .withColumn("quantity", F.lit(1).cast("decimal(10,2)"))
              .withColumn("subtotal_price", F.col("final_price")))


def with_vehicle_age(df: DataFrame, delivery_col: str = "age_delivery_date") -> DataFrame:
    """Add bulan_ke (calendar months), year_cycle and age_item (days / 30.44) from ``delivery_col``."""
    d = F.col(delivery_col)
    c = F.col("created_at")
    months = (12 * (F.year(c) - F.year(d)) + (F.month(c) - F.month(d))
              - F.when(F.dayofmonth(c) < F.dayofmonth(d), 1).otherwise(0))
    bulan = F.when(d.isNull(), F.lit(0)).otherwise(F.greatest(F.lit(0), months)).cast("int")
    days = F.datediff(F.to_date(c), d)
    age_item = F.when(d.isNull(), F.lit(6)).otherwise(
        F.greatest(F.lit(0), (days / F.lit(30.44)).cast("int"))).cast("int")
    return df.withColumns({"bulan_ke": bulan, "year_cycle": (bulan / 12).cast("int"), "age_item": age_item})


# ---------------------------------------------------------------- counters

# After created_at, order_number and unit_index every usage column breaks ties, so
# only exact repeats are interchangeable.
COUNTER_TIEBREAK = ("order_number", "unit_index", "vehicle_plate", "sku", "year_cycle", "uploaded_at",
                    "item_name", "erp_product_id", "item_type", "service_type", "service_location_name",
                    "price_finalized_by", "warranty", "status", "line_quantity", "final_quantity", "base_price",
                    "final_price", "line_subtotal_price", "odometer", "bike_type", "customer_type", "delivery_date")


def hot_vehicles(lines: DataFrame) -> list[str]:
    """Plates (trimmed, upper-cased) with too many lines for one task."""
    return hot_keys(lines, upper_key("vehicle_plate"))


# Key by which lines are dealt to tasks, so that assets, odometers and counters need no other exchange of the lines.
HOME = "_home"


def vehicle_home(hot: list[str] | None) -> Column:
    """The compact plate; a blank and the order number for lines without a plate or of ``hot`` vehicles (None: all)."""
    plate = F.lit(None).cast("string") if hot is None else compact_plate("vehicle_plate")
    if hot:
        plate = F.when(~upper_key("vehicle_plate").isin(hot), plate)
    return F.coalesce(plate, F.concat(F.lit(" "), F.coalesce("order_number", F.lit(""))))


# Lines that a task sorts in memory, with the units that they become.
TASK_LINES = 200_000


def deal(lines: DataFrame, count: int = 0) -> DataFrame:
    """Send lines to tasks by ``HOME``. Where there are many, Spark must not join small tasks, as they would no longer fit in memory."""
    if count <= 8 * TASK_LINES:
        return lines.repartition(HOME)
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // TASK_LINES))
    return lines.repartition(tasks, HOME)


def number_replacements(units: DataFrame, time_unit: str = "hour", hot: list[str] | None = None) -> DataFrame:
    """Chronological replacement counters per (plate, SKU) and per (plate, SKU, year_cycle).

    Groups use trimmed upper-cased plate and SKU; rows with either null get null counters.
    Needs ``year_cycle`` (see :func:`with_vehicle_age`). Only ``hot`` vehicles are split over tasks, or
    all of them if it isn't given.
    """
    u = units.withColumns({"_pk": upper_key("vehicle_plate"), "_sk": upper_key("sku")})
    order = ["created_at"] + [c for c in COUNTER_TIEBREAK if c in u.columns]
    u = salt_invalid_groups(u, ["_pk", "_sk"], "created_at", time_unit)
    keys = ["_pk", "_sk", "_scan_salt"] + [c for c in u.columns if c == HOME]

    def number(scan):
        def both(d: DataFrame) -> DataFrame:
            d = scan(d, keys, order, [Scan("row_number", "pergantian_ke_total")])
            # The yearly counter follows the overall order, so exact repeats pair their two numbers consistently.
            return scan(d, keys + ["year_cycle"], ["created_at", "pergantian_ke_total"],
                        [Scan("row_number", "pergantian_ke_yearly")])
        return both

    u = split_hot(u, "_pk", hot, number(plain_scan), number(ordered_scan))
    u = u.withColumns({c: F.when(F.col("_scan_valid"), F.col(c)) for c in ("pergantian_ke_total", "pergantian_ke_yearly")})
    return u.drop("_pk", "_sk", "_scan_valid", "_scan_salt", BUCKET)


# ---------------------------------------------------------------- coverage

PACKAGE = "PACKAGE_SERVICE"
INVALID_NO_DELIVERY = "INVALID_WARRANTY (NO_DELIVERY_DATE)"


def customer_category(channel: Column) -> Column:
    """PARTNER_USER for the partner channel GEL, OWN_USER for everything else."""
    return F.when(channel == "GEL", F.lit("PARTNER_USER")).otherwise(F.lit("OWN_USER"))


def warranty_coverage_expr(wtype: Column, covered_for: Column, limit: Column, months: Column, km: Column,
                           bulan_ke: Column, odometer: Column, yearly: Column, category: Column,
                           delivery: Column) -> Column:
    """Final coverage decision of a unit; the first matching rule wins."""
    covered = F.filter(F.transform(F.split(covered_for, ","), lambda x: F.upper(F.trim(x))), lambda x: x != "")
    code = F.when(category == "PARTNER_USER", F.lit("GEL")).otherwise(F.lit("EKB"))
    not_for_customer = (F.size(covered) > 0) & ~F.array_contains(covered, "BOTH") & ~F.array_contains(covered, code)
    within = ((months <= 0) | (bulan_ke <= months)) & ((km <= 0) | (F.coalesce(odometer, F.lit(0)) <= km))
    under_limit = (limit <= 0) | F.coalesce(yearly <= limit, F.lit(False))
    return (F.when(delivery.isNull(), F.lit(INVALID_NO_DELIVERY))
            .when(not_for_customer, F.lit("NOT_COVERED"))
            .when(wtype == PACKAGE, F.when(within & under_limit, F.lit(PACKAGE)).otherwise(F.lit("NOT_COVERED")))
            .when(wtype == "WARRANT", F.when(within, F.lit("WARRANT")).otherwise(F.lit("NOT_COVERED")))
            .when(wtype.rlike(r"^INSURANCE, ?WARRANT$"),
                  F.when(within, F.lit("WARRANT")).otherwise(F.lit("INSURANCE")))
            .when(wtype == "INSURANCE", F.lit("INSURANCE"))
            .when((wtype == "") | (wtype == "NOT_COVERED"), F.lit("NOT_COVERED"))
            .otherwise(wtype))


def with_coverage(df: DataFrame) -> DataFrame:
    """Add customer_category and warranty_coverage (needs terms, age, counters, channel)."""
    channel = F.coalesce(F.col("asset_channel"), F.upper(empty_to_null("customer_type")))
    cat = customer_category(channel)
    return df.withColumn("customer_category", cat).withColumn("warranty_coverage", warranty_coverage_expr(
        F.coalesce(F.col("term_warranty_type"), F.lit("")),
        F.coalesce(F.col("term_covered_for"), F.lit("")),
        F.coalesce(F.col("term_limit_per_year"), F.lit(0)),
        F.coalesce(F.col("term_warranty_months"), F.lit(0)),
        F.coalesce(F.col("term_warranty_km"), F.lit(0).cast("bigint")),
        F.col("bulan_ke"), F.col("odometer"), F.col("pergantian_ke_yearly"),
        F.col("customer_category"), F.col("age_delivery_date")))


# ---------------------------------------------------------------- order odometer


def normalize_order_odometer(df: DataFrame, daily_km: int = 100, time_unit: str = "hour",
                             hot: list[str] | None = None, count: int = 0) -> DataFrame:
    """Order-level odometer with chained estimates for zero readings; adds ``order_odometer``.

    Every line first takes the maximum non-null odometer of its order (0 if none).
    Per vehicle (trimmed upper plate), in order created_at, order_number, sku, a 0
    becomes the previous row's final value plus ``daily_km`` per whole elapsed day;
    a leading 0 starts from 0 km at the row's delivery_date. Lines take their
    order's maximum again at the end. Lines without a plate skip the estimate. Adds ``HOME`` too.

    The chain is a running sum: final = anchor + daily_km * (S_i - S_anchor), where S
    is the running sum of floored day steps and the anchor the last non-zero row.
    Only ``hot`` vehicles are split over tasks, or all of them if it isn't given. ``count`` is the number of lines, if known.
    """
    values = _order_odometers(df, daily_km, time_unit, hot).withColumn("_is_value", F.lit(True))
    # The values travel with the lines, which so are exchanged once, and by vehicle.
    d = deal(df.withColumn(HOME, vehicle_home(hot)).unionByName(values, allowMissingColumns=True), count)
    here = Window.partitionBy(HOME, "order_number")
    return d.withColumn("order_odometer", F.max("_value").over(here)).filter("_is_value is null").drop("_value", "_is_value")


def _order_odometers(df: DataFrame, daily_km: int, time_unit: str, hot: list[str] | None) -> DataFrame:
    """The odometer (``_value``) of each order, for every ``HOME`` that its lines have."""
    # Lines of one order, vehicle and time take the same value; the first of them settles the delivery date.
    d = df.withColumn("_vk", upper_key("vehicle_plate")).groupBy("order_number", "_vk", "created_at").agg(
        F.max("odometer").alias("_odo"), F.min_by("delivery_date", F.struct("sku", "delivery_date")).alias("delivery_date"))
    by_order = Window.partitionBy("order_number")
    d = d.withColumn("_odo1", F.coalesce(F.max("_odo").over(by_order), F.lit(0).cast("bigint")))
    d = salt_invalid_groups(d, ["_vk"], "created_at", time_unit)
    d = split_hot(d, "_vk", hot, lambda rows: _estimate(rows, daily_km), lambda rows: _estimate_in_buckets(rows, daily_km))
    d = d.withColumn("_odo2", F.when(~F.col("_scan_valid") | (F.col("_odo1") != 0), F.col("_odo1"))
                     .otherwise(F.col("_estimate")).cast("bigint"))
    d = d.withColumn("_value", F.max("_odo2").over(by_order)).withColumnRenamed("_vk", "vehicle_plate")
    return d.select(vehicle_home(hot).alias(HOME), "order_number", "_value").distinct()


_READING_ORDER = ["created_at", "order_number"]


def _chained(anchor: Column, steps: Column, daily_km: int) -> Column:
    """Kilometres after so many ``steps`` of a day, from the last reading before or from 0."""
    return F.when(anchor.isNull(), F.lit(daily_km) * steps).otherwise(anchor["v"] + F.lit(daily_km) * (steps - anchor["s"]))


def _estimate(d: DataFrame, daily_km: int) -> DataFrame:
    """Add ``_estimate`` with one window per vehicle."""
    by_time = Window.partitionBy("_vk", "_scan_salt").orderBy(*_READING_ORDER)
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = F.coalesce(F.lag("created_at").over(by_time), F.col("delivery_date").cast("timestamp_ntz"))
    d = d.withColumn("_step", F.coalesce(whole_days_between(since, F.col("created_at")), F.lit(0).cast("bigint")))
    d = d.withColumn("_steps", F.sum("_step").over(upto))
    anchor = F.last(F.when(F.col("_odo1") != 0, F.struct(F.col("_odo1").alias("v"), F.col("_steps").alias("s"))), ignorenulls=True)
    d = d.withColumn("_anchor", anchor.over(upto))
    return d.withColumn("_estimate", _chained(F.col("_anchor"), F.col("_steps"), daily_km)).drop("_step", "_steps", "_anchor")


def _estimate_in_buckets(d: DataFrame, daily_km: int) -> DataFrame:
    """Add ``_estimate`` in one two-level pass (see ``sequence``).

    Windows run inside each (vehicle, hour) bucket, then one summary row per bucket is scanned per vehicle.
    """
    keys = ["_vk", "_scan_salt"]
    part = keys + [BUCKET]
    order = _READING_ORDER
    lw = Window.partitionBy(*part).orderBy(*order)
    upto = lw.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_lstep", F.coalesce(whole_days_between(F.lag("created_at").over(lw), F.col("created_at")),
                                          F.lit(0).cast("bigint")))
    d = d.withColumn("_lS", F.sum("_lstep").over(upto))
    d = d.withColumn("_lanchor", F.last(F.when(F.col("_odo1") != 0, F.struct(
        F.col("_odo1").alias("v"), F.col("_lS").alias("s"))), ignorenulls=True).over(upto))

    ostruct = F.struct(*[F.col(c) for c in order])
    b = d.groupBy(*part).agg(
        F.min("created_at").alias("_b_first_t"), F.max("created_at").alias("_b_last_t"),
        F.min_by("delivery_date", ostruct).alias("_b_first_delivery"),
        F.sum("_lstep").alias("_b_internal"),
        F.max_by("_lanchor", ostruct).alias("_b_anchor"))
    bw = Window.partitionBy(*keys).orderBy(BUCKET)
    bw_before = bw.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_b_last_t").over(bw)
    first_step = whole_days_between(F.col("_b_first_delivery").cast("timestamp_ntz"), F.col("_b_first_t"))
    b = b.withColumn("_b_cross", F.when(prev_last.isNull(), F.coalesce(first_step, F.lit(0).cast("bigint")))
                     .otherwise(whole_days_between(prev_last, F.col("_b_first_t"))))
    b = b.withColumn("_b_before", F.coalesce(F.sum(F.col("_b_cross") + F.col("_b_internal")).over(bw_before),
                                             F.lit(0).cast("bigint")))
    b = b.withColumn("_b_carry", F.last(F.when(F.col("_b_anchor").isNotNull(), F.struct(
        F.col("_b_anchor.v").alias("v"),
        (F.col("_b_before") + F.col("_b_cross") + F.col("_b_anchor.s")).alias("s"))), ignorenulls=True)
        .over(bw_before))
    b = b.select(*part, "_b_cross", "_b_before", "_b_carry")

    d = d.join(b, on=part, how="left")
    offset = F.col("_b_before") + F.col("_b_cross")
    s_i = offset + F.col("_lS")
    anchor = F.when(F.col("_lanchor").isNotNull(), F.struct(
        F.col("_lanchor.v").alias("v"), (offset + F.col("_lanchor.s")).alias("s"))).otherwise(F.col("_b_carry"))
    return d.withColumn("_estimate", _chained(anchor, s_i, daily_km)).drop(
        "_lstep", "_lS", "_lanchor", "_b_cross", "_b_before", "_b_carry")
