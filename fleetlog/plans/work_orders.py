"""Work orders from the raw service forms: identity repair, cleaning, odometers, ids, exports.

``Visits`` assembles the shared intermediate frames for one data folder; each
job selects what its result needs. All frames are keyed by ``source_row``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_asset_date
from ..functions.labels import (DRIVER_CATEGORY_RULES, SERVICE_CLASSES, channel_flags, driver_category,
                                service_class, snake_code)
from ..functions.numbers import normalize_price, parse_odometer
from ..functions.plates import normalize_plate
from ..functions.text import computed_once, is_empty, strip_ws
from ..operators import forms as FM
from ..operators.assets import assets_by_normal_plate
from ..operators.odometer import estimate_zero_readings, flag_anomalies, flag_iqr, repair_sequence
from ..operators.rules import collect_rules, first_match, valid_pattern
from ..operators.sequence import Scan, hot_keys, ordered_scan_nullable
from ..operators.similarity import best_scores, best_similar
from ..session import cut_lineage
from ..sources.form_sheets import read_form_sheets
from ..sources.tables import Tables

FALLBACK_MECHANIC_ID = "MEC-0000"
PARTNER_MECHANIC = "Mechanic Workshop Partner"
# Default names for visits whose driver name is still blank, by rental channel.
DEFAULT_DRIVER_NAMES = (("GEL", "Driver GEL"), ("DAX", "Driver Grab"), ("GRAB", "Driver Grab"))
FALLBACK_DRIVER_NAME = "Fleet Driver"
ORDER_EPOCH = "2024-01-01 00:00:00"
LATE_SENTINEL = "9999-12-31 23:59:59"


class Visits:
    """Intermediate frames of the work-order job for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, completed_only: bool = False, staged: bool = True):
        """``completed_only`` drops unfinished request-form rows before anything else (as a run does).

        ``staged`` writes the few columns that many frames share to a checkpoint, which long jobs need.
        """
        self.staged = staged
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.completed_only = completed_only

    # -------------------------------------------------------------- base rows

    @cached_property
    def forms(self) -> DataFrame:
        f = self.t.service_forms
        return FM.completed_request_filter(f) if self.completed_only else f

    @cached_property
    def parsed_times(self) -> DataFrame:
        """source_row, form_code, created_at, completed_at."""
        stamps = self.forms.select("source_row", "form_code", "submitted_at", "service_date")
        if self.staged:
            d = FM.with_parsed_times(stamps, stage=lambda read: cut_lineage(read.drop("submitted_at", "service_date")))
        else:
            d = FM.with_parsed_times(stamps)
        return d.select("source_row", "form_code", "created_at", "completed_at")

    @cached_property
    def times(self) -> DataFrame:
        """:attr:`parsed_times` for frames that read them several times; with ``staged`` they are computed once."""
        return cut_lineage(self.parsed_times) if self.staged else self.parsed_times

    @cached_property
    def plates(self) -> DataFrame:
        """source_row, plate (normal form of plate_text, else plate_alt_text)."""
        return self.forms.select("source_row", normalize_plate(F.coalesce("plate_text", "plate_alt_text")).alias("plate"))

    @cached_property
    def conformed(self) -> DataFrame:
        return FM.conform_forms(self.forms)

    @cached_property
    def assets_norm(self) -> DataFrame:
        return assets_by_normal_plate(self.t.fleet_assets, highest_wins=True)

    @cached_property
    def enriched(self) -> DataFrame:
        """source_row, plate, vin, engine_no, color, model, customer_type, matched (asset by normal plate)."""
        a = self.assets_norm.select(F.col("norm_plate").alias("plate"), "vin", "engine_no", "color", "model",
                                    F.col("channel_text").alias("customer_type"),
                                    F.lit(True).alias("matched"))
        j = self.plates.join(a, "plate", "left")
        j = j.select("source_row", "plate", "vin", "engine_no", "color", "model", "customer_type",
                     F.coalesce("matched", F.lit(False)).alias("matched"))
        return cut_lineage(j) if self.staged else j

    @cached_property
    def fuzzy(self) -> DataFrame:
        """plate, repaired_plate, vin, score for unmatched visit plates of at least 4 characters."""
        cands = (self.enriched.filter(~F.col("matched") & (F.length("plate") >= 4))
                 .select(F.col("plate").alias("cand")).distinct())
        a = self.t.fleet_assets.withColumn("norm_plate", normalize_plate("plate_text")).filter(
            F.col("norm_plate").isNotNull())
        targets = a.groupBy("norm_plate").agg(F.min_by(F.struct("source_row", "vin"), "source_row").alias("a"))
        targets = targets.select(F.col("norm_plate").alias("target"), F.col("a.source_row").alias("target_rank"),
                                 F.col("a.vin").alias("payload"))
        best = best_similar(cands, targets, 0.85)
        return best.select(F.col("cand").alias("plate"), F.col("target").alias("repaired_plate"),
                           F.col("payload").alias("vin"), "score")

    @cached_property
    def categories(self) -> DataFrame:
        """source_row, driver (trimmed name or null), driver_category (classified)."""
        name = strip_ws("driver_name")
        return self.forms.select("source_row", F.when(name != "", name).alias("driver"),
                                 driver_category("driver_category_text").alias("driver_category"))

    @cached_property
    def identity(self) -> DataFrame:
        """Per visit: resolved plate, VIN and attributes, and the recovered driver category.

        Columns: source_row, plate, resolved (bool), res_plate, vin, engine_no, color, model,
        customer_type, driver, own_category, recovered_plate, recovered_vin, driver_category.
        """
        e = self.enriched.join(self.fuzzy.select("plate", "repaired_plate", F.col("vin").alias("fuzzy_vin")),
                               "plate", "left")
        e = e.join(self.categories, "source_row")
        resolved = F.col("matched") | F.col("repaired_plate").isNotNull()
        e = e.withColumns({"resolved": resolved,
                           "res_plate": F.when(F.col("matched"), F.col("plate")).otherwise(F.col("repaired_plate"))})
        r = e.filter(F.col("resolved") & F.col("driver").isNotNull())
        fav_plate = (r.groupBy("driver", "res_plate").agg(F.count(F.lit(1)).alias("c"))
                     .groupBy("driver").agg(F.min_by("res_plate", F.struct(-F.col("c"), F.col("res_plate")))
                                            .alias("recovered_plate")))
        fav_cat = (r.filter(F.col("driver_category").isNotNull()).groupBy("driver", "driver_category")
                   .agg(F.count(F.lit(1)).alias("c"))
                   .groupBy("driver").agg(F.min_by("driver_category",
                                                   F.struct(-F.col("c"), F.col("driver_category"))).alias("fav_cat")))
        a = self.assets_norm.select(F.col("norm_plate").alias("recovered_plate"), F.col("vin").alias("recovered_vin"),
                                    F.col("engine_no").alias("r_engine"), F.col("color").alias("r_color"),
                                    F.col("model").alias("r_model"), F.col("channel_text").alias("r_channel"))
        fav = fav_plate.join(fav_cat, "driver", "full").join(a, "recovered_plate", "left")
        e = e.join(fav, "driver", "left")
        unresolved = ~F.col("resolved") & F.col("driver").isNotNull()
        fuzzy_assets = self.assets_norm.select(F.col("norm_plate").alias("repaired_plate"),
                                               F.col("engine_no").alias("f_engine"), F.col("color").alias("f_color"),
                                               F.col("model").alias("f_model"), F.col("channel_text").alias("f_channel"))
        e = e.join(fuzzy_assets, "repaired_plate", "left")
        use_rec = unresolved & F.col("recovered_plate").isNotNull()
        return cut_lineage(e.select(
            "source_row", "plate", "resolved",
            F.when(F.col("matched"), F.col("plate")).when(F.col("repaired_plate").isNotNull(), F.col("repaired_plate"))
             .when(use_rec, F.col("recovered_plate")).alias("final_plate"),
            F.when(F.col("matched"), F.col("vin")).when(F.col("repaired_plate").isNotNull(), F.col("fuzzy_vin"))
             .when(use_rec, F.col("recovered_vin")).alias("final_vin"),
            F.when(F.col("matched"), F.col("engine_no")).when(F.col("repaired_plate").isNotNull(), F.col("f_engine"))
             .when(use_rec, F.col("r_engine")).alias("final_engine"),
            F.when(F.col("matched"), F.col("color")).when(F.col("repaired_plate").isNotNull(), F.col("f_color"))
             .when(use_rec, F.col("r_color")).alias("final_color"),
            F.when(F.col("matched"), F.col("model")).when(F.col("repaired_plate").isNotNull(), F.col("f_model"))
             .when(use_rec, F.col("r_model")).alias("final_model"),
            F.when(F.col("matched"), F.col("customer_type")).when(F.col("repaired_plate").isNotNull(),
                                                                  F.col("f_channel"))
             .when(use_rec, F.col("r_channel")).alias("final_channel"),
            "driver", F.col("driver_category").alias("own_category"),
            F.when(unresolved, F.col("recovered_plate")).alias("recovered_plate"),
            F.when(unresolved, F.col("recovered_vin")).alias("recovered_vin"),
            F.when(unresolved, F.coalesce(F.col("driver_category"), F.col("fav_cat")))
             .otherwise(F.col("driver_category")).alias("category_after_recovery"),
        ))

    @cached_property
    def vehicle_days(self) -> DataFrame:
        """source_row, vin, model and day of every kept visit of a known vehicle."""
        kept = self.quarantine.filter(F.col("reject_reason").isNull()).select("source_row")
        known = self.identity.filter(F.col("final_vin").isNotNull()).select(
            "source_row", F.col("final_vin").alias("vin"), F.col("final_model").alias("model"))
        days = self.times.select("source_row", F.to_date("created_at").alias("day"))
        return kept.join(known, "source_row").join(days, "source_row")

    @cached_property
    def quarantine(self) -> DataFrame:
        """source_row, reject_reason (null for kept visits)."""
        return self.judged.select("source_row", "reject_reason")

    @cached_property
    def judged(self) -> DataFrame:
        """The columns of :attr:`times` and :attr:`identity`, and reject_reason."""
        j = self.times.join(self.identity, "source_row")
        no_vin = F.col("final_vin").isNull()
        b2c = F.coalesce(F.upper(F.col("category_after_recovery")).contains("B2C"), F.lit(False))
        reason = (F.when(F.col("created_at").isNull(), F.lit("Missing Timestamp"))
                  .when(no_vin & ~b2c, F.lit("Invalid/Unknown License Plate")))
        return j.withColumn("reject_reason", reason)

    def hot(self, key: str) -> list | None:
        """Plates or VINs with too many visits for one task; None (any may be) where :attr:`enriched` isn't written."""
        return hot_keys(self.enriched, F.col(key)) if self.staged else None

    # -------------------------------------------------------------- odometers

    @cached_property
    def readings(self) -> DataFrame:
        """source_row, plate, vin, created_at, odometer_raw, odometer_stage1."""
        d = (self.forms.select("source_row", parse_odometer("odometer_text").alias("odometer_raw"))
             .join(self.enriched.select("source_row", "plate", "vin"), "source_row")
             .join(self.times.select("source_row", "created_at"), "source_row"))
        d = estimate_zero_readings(d, "plate", "created_at", "odometer_raw", "odometer_stage1", hot=self.hot("plate"))
        return cut_lineage(d) if self.staged else d

    @cached_property
    def anomalies(self) -> DataFrame:
        """Rows with VIN and created_at: gaps, rate and flags."""
        d = self.readings.filter(F.col("vin").isNotNull() & F.col("created_at").isNotNull())
        return flag_anomalies(d, "vin", "created_at", "odometer_stage1", hot=self.hot("vin"))

    @cached_property
    def vin_delivery(self) -> DataFrame:
        """vin, delivery_date: of the lowest-source_row asset of the VIN with a readable date."""
        a = self.t.fleet_assets.withColumn("d", parse_asset_date("delivery_date_text")).filter(
            F.col("vin").isNotNull() & F.col("d").isNotNull())
        return a.groupBy("vin").agg(F.min_by("d", "source_row").alias("delivery_date"))

    @cached_property
    def repaired(self) -> DataFrame:
        """source_row, vin, odometer_clean, delivery_date_internal."""
        d = self.anomalies.join(self.vin_delivery, "vin", "left")
        d = d.withColumns({"r": F.col("odometer_stage1"),
                           "age": F.datediff(F.to_date("created_at"), F.col("delivery_date"))})
        delivered = self.vin_delivery.withColumnRenamed("delivery_date", "delivery_date_internal")
        return cut_lineage(repair_sequence(d).join(delivered, "vin", "left"))

    # -------------------------------------------------------------- people and places

    def mechanics(self, fallback_id: str = FALLBACK_MECHANIC_ID) -> DataFrame:
        return self.with_mechanic(self.conformed, fallback_id).select("source_row", "mechanic_name", "mechanic_id")

    def with_mechanic(self, visits: DataFrame, fallback_id: str = FALLBACK_MECHANIC_ID) -> DataFrame:
        """Visits in the one layout with ``mechanic_name`` and ``mechanic_id``."""
        rules = collect_rules(self.t.mechanic_rules, ["rule_order"])
        valid = [(r["name_pattern"], F.struct(F.lit(r["mechanic_name"]).alias("n"), F.lit(r["mechanic_id"]).alias("i")))
                 for r in rules if valid_pattern(self.spark, r["name_pattern"])]
        text = strip_ws("completed_by")
        d = visits.withColumn("_hit", first_match(text, valid))
        hit = F.col("_hit")
        partner = service_class("service_type") == "Official Partner Service"
        short = text.isNull() | (F.length(text) < 3)
        name = (F.when(partner, F.lit(PARTNER_MECHANIC))
                .when(short, F.when(text != "", text))
                .otherwise(F.coalesce(hit["n"], text)))
        mid = (F.when(partner | short, F.lit(fallback_id)).otherwise(F.coalesce(hit["i"], F.lit(fallback_id))))
        return d.withColumns({"mechanic_name": name, "mechanic_id": mid}).drop("_hit")

    def locations(self) -> DataFrame:
        """source_row, site_name, site_id, location_is_null, status."""
        return self.with_site(self.conformed).select("source_row", "site.*")

    def with_site(self, visits: DataFrame) -> DataFrame:
        """Visits in the one layout with their ``site`` (see :func:`match_site`)."""
        return visits.withColumn("site", match_site(
            strip_ws("location"), self.t.workshop_sites, F.concat(F.lit("EMPTY:"), F.col("data_source"))))

    def customer_names(self, defaults: Sequence[tuple[str, str]] = DEFAULT_DRIVER_NAMES,
                       fallback: str = FALLBACK_DRIVER_NAME) -> DataFrame:
        d = (self.forms.select("source_row", "driver_name")
             .join(self.enriched.select("source_row", "plate", "customer_type"), "source_row")
             .join(self.times.select("source_row", "created_at"), "source_row"))
        d = d.withColumns({
            "_have": F.when(~is_empty("driver_name"), F.col("driver_name")),
            "_t": F.coalesce(F.col("created_at"), F.lit(LATE_SENTINEL).cast("timestamp_ntz")),
        })
        d = ordered_scan_nullable(d, ["plate"], ["_t", "source_row"],
                                  [Scan("last_upto", "_prev", "_have"), Scan("first_from", "_next", "_have")], "_t",
                                  hot=self.hot("plate"))
        ch = F.upper(F.col("customer_type"))
        default = None
        for needle, name in defaults:
            cond = F.coalesce(ch.contains(needle), F.lit(False))
            default = F.when(cond, F.lit(name)) if default is None else default.when(cond, F.lit(name))
        default = default.otherwise(F.lit(fallback))
        name = F.coalesce(F.col("_have"), F.col("_prev"), F.col("_next"), default)
        return d.select("source_row", name.alias("customer_name"))

    def order_ids(self, epoch: str = ORDER_EPOCH, stored_ids: DataFrame | None = None,
                  visits: DataFrame | None = None) -> DataFrame:
        """source_row, order_id for kept visits, or those of them in ``visits`` (see :func:`assign_ids`)."""
        kept = self.quarantine.filter(F.col("reject_reason").isNull()).select("source_row")
        if visits is not None:
            kept = kept.join(visits, "source_row", "left_semi")
        d = (kept.join(self.times.select("source_row", "created_at"), "source_row")
             .join(self.enriched.select("source_row", "vin"), "source_row"))
        return assign_ids(d, epoch, stored_ids)


# ------------------------------------------------------------------ service sites


def match_site(text: Column, site_list: DataFrame, empty_status: Column, last_of_equal_names: bool = False) -> Column:
    """struct(site_name, site_id, location_is_null, status) for a trimmed location text.

    A site's own name counts first, whatever its case, then the sites' patterns in the order of their ids.
    Of sites with equal names the first one counts, or the last one on request.
    """
    sites = collect_rules(site_list, ["site_id"])
    entry = lambda s: F.struct(F.lit(s["site_name"]).alias("n"), F.lit(s["site_id"]).cast("bigint").alias("i"))
    by_name = {s["site_name"].lower(): s for s in (sites if last_of_equal_names else reversed(sites))}
    exact = F.create_map(*[x for name, s in by_name.items() for x in (F.lit(name), entry(s))])
    patterns = [(s["name_pattern"], entry(s)) for s in sites if valid_pattern(site_list.sparkSession, s["name_pattern"])]
    blank = text.isNull() | (text == "")

    def result(found: Column) -> Column:
        named, site = found["named"], found["site"]
        status = (F.when(blank, empty_status).when(named, F.lit("EXACT_MATCH"))
                  .when(site.isNotNull(), F.lit("PATTERN_MATCH")).otherwise(F.concat(F.lit("NOT_IN_MASTER:"), text)))
        return F.struct(F.when(~blank, F.coalesce(site["n"], text)).alias("site_name"), F.when(~blank, site["i"]).alias("site_id"),
                        (blank | site.isNull()).alias("location_is_null"), status.alias("status"))

    named = F.try_element_at(exact, F.lower(text))
    return computed_once(F.struct(named.isNotNull().alias("named"), F.coalesce(named, first_match(text, patterns)).alias("site")), result)


def with_refreshed_locations(orders: DataFrame, site_list: DataFrame) -> DataFrame:
    """Stored orders with their location looked up again from its stored name; all other columns stay.

    Adds location_is_null and location_resolve_status. Names that are null, blank or ``nan`` are EMPTY_FROM_SOURCE.
    """
    text = strip_ws("service_location_name")
    site = match_site(F.when(F.lower(text) != "nan", text), site_list, F.lit("EMPTY_FROM_SOURCE"), last_of_equal_names=True)
    return orders.withColumn("_site", site).withColumns({
        "service_location_name": F.col("_site.site_name"), "service_location_id": F.col("_site.site_id"),
        "location_is_null": F.col("_site.location_is_null"), "location_resolve_status": F.col("_site.status")}).drop("_site")


def status_shares(locations: DataFrame, status: str = "status") -> DataFrame:
    """Count and share in percent of each resolution status, its text left out (status_value, row_count, share)."""
    total = locations.agg(F.count(F.lit(1))).scalar()
    counts = locations.groupBy(F.split(F.col(status), ":", 2)[0].alias("status_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("status_value", "row_count", (F.col("row_count") / total * 100).alias("share"))


# ------------------------------------------------------------------ order ids

DATACENTER_ID = 1
WORKER_ID = 1
SEQUENCE_BITS = 12


def assign_ids(visits: DataFrame, epoch: str = ORDER_EPOCH, stored_ids: DataFrame | None = None) -> DataFrame:
    """Time-ordered ids ``WO-<m·2^22 + 1·2^17 + 1·2^12 + seq>`` that never repeat a stored id.

    m is milliseconds since ``epoch`` (at least 0). Within one m, visits are
    ranked by VIN (nulls first) then source_row; the rank takes the free
    sequence numbers of that millisecond in order. A millisecond holds at most
    4096 ids, so each window partition is bounded; beyond that the job fails.
    """
    from pyspark.sql import Window

    m = F.greatest(F.lit(0), F.timestamp_diff("MILLISECOND", F.lit(epoch).cast("timestamp_ntz"), F.col("created_at")))
    d = visits.withColumn("m", m.cast("bigint"))
    d = d.withColumn("k", F.row_number().over(
        Window.partitionBy("m").orderBy(F.col("vin").asc_nulls_first(), F.col("source_row"))) - 1)
    if stored_ids is not None:
        n = F.regexp_extract(F.col("order_id"), r"^WO-(\d+)$", 1).cast("bigint")
        # Only the milliseconds of these visits matter; each has at most 4096 stored numbers.
        taken = (stored_ids.select(F.shiftright(n, 22).alias("m"), n.bitwiseAND(F.lit(4095)).alias("seq"))
                 .join(d.select("m").distinct(), "m", "left_semi").groupBy("m").agg(F.collect_set("seq").alias("taken")))
        free = F.array_except(F.sequence(F.lit(0), F.lit(4095)).cast("array<bigint>"), F.col("taken"))
        d = d.join(taken, "m", "left").withColumn(
            "seq", F.when(F.col("taken").isNull(), F.col("k")).otherwise(F.try_element_at(free, F.col("k") + 1)))
    else:
        d = d.withColumn("seq", F.col("k"))
    seq = F.when(F.col("seq").isNull() | (F.col("seq") > 4095),
                 F.raise_error(F.lit("more than 4096 work orders in one millisecond"))).otherwise(F.col("seq"))
    value = (F.col("m") * F.lit(1 << 22) + F.lit(DATACENTER_ID << 17) + F.lit(WORKER_ID << SEQUENCE_BITS)
             + seq.cast("bigint"))
    return d.select("source_row", F.concat(F.lit("WO-"), value.cast("string")).alias("order_id"))


# ================================================================== jobs


def visits_from_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the form sheets in ``folder`` in the one visit layout, with the parts named on each form as a comma list."""
    visits = FM.conform_forms(read_form_sheets(spark, folder)[0])
    return visits.withColumn("part_list", FM.combined_part_list(F.col("part_cells"))).drop("part_cells")


def conform_service_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight forms mapped to one visit layout."""
    return Visits(spark, data_dir, staged=False).conformed


def filter_completed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form rows kept by the request-form rule: S4 only when completed at a named workshop."""
    return FM.completed_request_filter(Tables(spark, data_dir).service_forms).select("source_row", "form_code")


def processing_window(spark: SparkSession, data_dir: str, as_of: str | dt.datetime | None = None,
                      lookback_days: int = 2, start: str | dt.date | None = None,
                      end: str | dt.date | None = None) -> DataFrame:
    """Rows to process: a lookback before ``as_of`` (default: latest processing time) or whole days."""
    if start is not None and end is not None and str(start) > str(end):
        raise ValueError("start date is after end date")
    v = Visits(spark, data_dir, staged=False)
    t = v.times
    pt = F.when((F.col("form_code") == FM.REQUEST_FORM) & F.col("completed_at").isNotNull(),
                F.col("completed_at")).otherwise(F.col("created_at"))
    d = t.select("source_row", pt.alias("processing_time")).filter(F.col("processing_time").isNotNull())
    if start is None and end is None:
        top = (F.lit(str(as_of)).cast("timestamp_ntz") if as_of is not None
               else d.agg(F.max("processing_time")).scalar())
        low = F.timestamp_add("DAY", F.lit(-lookback_days), top)
        return d.filter((F.col("processing_time") >= low) & (F.col("processing_time") <= top))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("processing_time") >= F.lit(str(start)).cast("date").cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("processing_time") < F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz"))
    return d.filter(cond)


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form timestamps and service dates parsed per form's writing habit."""
    return Visits(spark, data_dir, staged=False).times.select("source_row", "created_at", "completed_at")


def shift_to_work_hours(spark: SparkSession, data_dir: str, mode: str = FM.EARLY) -> DataFrame:
    """Early-morning (or midnight) form times moved into working hours, deterministically per row."""
    t = Visits(spark, data_dir, staged=False).times
    ts, hit = FM.shift_to_work_hours(F.col("created_at"), F.col("source_row"), mode)
    return t.select("source_row", ts.alias("created_at"), hit.alias("shifted"))


def fill_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created, updated, completed and finalised stamps of each visit, completed from an anchor."""
    t = Visits(spark, data_dir, staged=False).times
    ts, _ = FM.shift_to_work_hours(F.col("created_at"), F.col("source_row"), FM.EARLY)
    d = t.withColumn("created_at", ts)
    d = FM.fill_timeline(d, F.col("source_row"))
    return d.select("source_row", "created_at", "updated_at", "completed_at", "prize_finalized_at")


def parse_odometers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed odometer text as kilometres (digits only)."""
    f = Tables(spark, data_dir).service_forms
    return f.select("source_row", parse_odometer("odometer_text").alias("odometer"))


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed repair prices in rupiah."""
    f = Tables(spark, data_dir).service_forms
    return f.select("source_row", normalize_price("price_text").alias("total_price"))


def combine_part_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each form row's part cells merged into one comma list without repeats."""
    f = Tables(spark, data_dir).service_forms
    return f.select("source_row", FM.combined_part_list(F.col("part_cells")).alias("part_list"))


def item_rows(forms: DataFrame) -> DataFrame:
    items = FM.split_items(FM.combined_part_list(F.col("part_cells")))
    return forms.select("source_row", F.posexplode(items).alias("item_pos", "item_text")).withColumn(
        "item_pos", F.col("item_pos").cast("int"))


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per part mentioned on a visit, split from the combined part list."""
    return item_rows(Tables(spark, data_dir).service_forms)


def normalize_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal plate spelling of every form row and every asset row."""
    t = Tables(spark, data_dir)
    forms = t.service_forms.select(F.lit("service_forms").alias("side"), "source_row",
                                   normalize_plate(F.coalesce("plate_text", "plate_alt_text")).alias("plate"))
    assets = t.fleet_assets.select(F.lit("fleet_assets").alias("side"), "source_row",
                                   normalize_plate("plate_text").alias("plate"))
    return forms.unionByName(assets)


def map_service_types(spark: SparkSession, data_dir: str, mapping: Mapping[str, str] = SERVICE_CLASSES) -> DataFrame:
    """Service class of each form row."""
    c = Visits(spark, data_dir, staged=False).conformed
    return c.select("source_row", service_class("service_type", mapping).alias("service_class"))


def classify_driver_category(spark: SparkSession, data_dir: str,
                             rules: Sequence[tuple[str, str]] = DRIVER_CATEGORY_RULES) -> DataFrame:
    """Standard driver category of each form row."""
    f = Tables(spark, data_dir).service_forms
    return f.select("source_row", driver_category("driver_category_text", rules).alias("driver_category"))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service classes as snake-case codes."""
    return map_service_types(spark, data_dir).select("source_row",
                                                     snake_code("service_class").alias("service_code"))


def format_iso_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit created and completed times as ISO text with the fixed local offset."""
    t = Visits(spark, data_dir, staged=False).times
    return t.select("source_row", FM.iso_text(F.col("created_at")).alias("created_text"),
                    FM.iso_text(F.col("completed_at")).alias("completed_text"))


def derive_customer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel flags of each asset row."""
    a = Tables(spark, data_dir).fleet_assets
    return a.select("source_row", *[v.alias(k) for k, v in channel_flags("rental_channel").items()])


def enrich_by_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIN, engine, colour, model and channel of each visit's asset by normal plate."""
    return Visits(spark, data_dir, staged=False).enriched


def fuzzy_repair_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest asset plate for each unmatched visit plate when the similarity reaches 0.85, and the best score in any case."""
    v = Visits(spark, data_dir, staged=False)
    repaired = cut_lineage(v.fuzzy)
    others = repaired.filter("repaired_plate is null").select(F.col("plate").alias("cand"))
    scores = best_scores(others, v.assets_norm.select(F.col("norm_plate").alias("target")))
    rest = others.join(scores, "cand", "left").select(F.col("cand").alias("plate"), F.lit(None).cast("string").alias("repaired_plate"),
                                                      F.lit(None).cast("string").alias("vin"), "score")
    return repaired.filter("repaired_plate is not null").unionByName(rest)


def recover_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For visits still without a vehicle: the driver's usual plate and, if missing, usual category."""
    i = Visits(spark, data_dir).identity
    return i.filter(~F.col("resolved") & F.col("driver").isNotNull()).select(
        "source_row", "recovered_plate", F.col("recovered_vin").alias("vin"),
        F.col("category_after_recovery").alias("driver_category"))


def quarantine_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject reason of each form row (null when kept)."""
    return Visits(spark, data_dir).quarantine


def fill_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver names filled within the vehicle, then by channel default."""
    return Visits(spark, data_dir, staged=False).customer_names()


def estimate_zero_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odometer readings with zeros estimated from the vehicle's last positive reading."""
    return Visits(spark, data_dir, staged=False).readings.select("source_row", F.col("odometer_stage1").alias("odometer"))


def flag_odometer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-VIN gaps and implausible-reading flags."""
    return Visits(spark, data_dir).anomalies.select("source_row", "vin", "delta_days", "delta_odo", "km_per_day",
                                                    "is_anomaly", "needs_impute")


def flag_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far outside their vehicle's interquartile range."""
    r = Visits(spark, data_dir).readings.filter(F.col("vin").isNotNull())
    return flag_iqr(r, "vin", "odometer_stage1").select("source_row", "vin", "is_outlier")


def repair_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-by-step repaired odometer of every VIN-matched, timed visit."""
    return Visits(spark, data_dir).repaired.select("source_row", "vin", "odometer_clean")


def resolve_mechanics(spark: SparkSession, data_dir: str, fallback_id: str = FALLBACK_MECHANIC_ID) -> DataFrame:
    """Master mechanic name and id of each form row."""
    return Visits(spark, data_dir, staged=False).mechanics(fallback_id)


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master site, id and resolution status of each form row's location."""
    return Visits(spark, data_dir, staged=False).locations()


def location_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares per resolution status class, and the unresolved texts."""
    loc = Visits(spark, data_dir, staged=False).locations()
    st = status_shares(loc).select(F.lit("status").alias("kind"), "status_value", "row_count", "share")
    un = loc.filter(F.col("status").startswith("NOT_IN_MASTER:")).select(
        F.substr(F.col("status"), F.lit(len("NOT_IN_MASTER:") + 1)).alias("status_value"))
    un_total = un.agg(F.count(F.lit(1))).scalar()
    un = un.groupBy("status_value").agg(F.count(F.lit(1)).alias("row_count"))
    un = un.select(F.lit("unresolved").alias("kind"), "status_value", "row_count",
                   (F.col("row_count") / un_total * 100).alias("share"))
    return st.unionByName(un)


def assign_order_ids(spark: SparkSession, data_dir: str, epoch: str = ORDER_EPOCH,
                     stored_ids: DataFrame | None = None) -> DataFrame:
    """Time-ordered work-order id of each kept visit."""
    return Visits(spark, data_dir).order_ids(epoch, stored_ids)


def clean_odometer() -> Column:
    """The repaired reading, or that with estimated zeros for visits without a known vehicle."""
    return F.when(F.col("vin").isNull(), F.col("odometer_stage1")).otherwise(F.col("odometer_clean"))


def technical_log_frame(v: Visits, order_ids: DataFrame) -> DataFrame:
    kept = v.quarantine.filter(F.col("reject_reason").isNull()).select("source_row")
    an = v.anomalies.select("source_row", "delta_days", "delta_odo", "km_per_day", "is_anomaly", "needs_impute")
    rep = v.repaired.select("source_row", "odometer_clean", "delivery_date_internal")
    loc = v.locations().select("source_row", "location_is_null", F.col("status").alias("location_resolve_status"))
    d = (kept.join(order_ids, "source_row").join(v.times.select("source_row", "created_at"), "source_row")
         .join(v.readings.select("source_row", "vin", "plate", "odometer_raw", "odometer_stage1"), "source_row")
         .join(an, "source_row", "left").join(rep, "source_row", "left").join(loc, "source_row", "left"))
    finite = lambda c: F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    text = lambda c: F.when(c != "", c)
    return d.select(
        "order_id", "created_at", text(F.col("vin")).alias("vin"), text(F.col("plate")).alias("plate"),
        "odometer_raw", "odometer_stage1",
        clean_odometer().alias("odometer_clean"),
        finite(F.col("delta_days")).alias("delta_days"), finite(F.col("delta_odo")).alias("delta_odo"),
        finite(F.col("km_per_day")).alias("km_per_day"), "is_anomaly", "needs_impute", "delivery_date_internal",
        "location_is_null", text(F.col("location_resolve_status")).alias("location_resolve_status"))


def technical_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odometer and location diagnostics of every kept visit, keyed by work-order id."""
    v = Visits(spark, data_dir)
    return technical_log_frame(v, v.order_ids())


# ================================================================== business orders

ORDER_COLUMNS = [
    "order_id", "source_row", "data_source", "created_at", "completed_at", "vehicle_license_plate", "vehicle_vin",
    "vehicle_engine", "color", "bike_type", "customer_type", "customer_name", "driver_category", "service_type",
    "service_type_code", "completed_by", "operator_id", "service_location_name", "service_location_id", "odometer",
    "total_price", "part_list", "convert_customer_type", "partner_name", "order_status",
]


def business_orders(v: Visits, order_ids: DataFrame | None = None, time_unit: str = "hour") -> DataFrame:
    """One clean work order per kept visit (the business table of a run)."""
    kept = v.judged.filter(F.col("reject_reason").isNull())
    ids = order_ids if order_ids is not None else v.order_ids()
    shifted, _ = FM.shift_to_work_hours(F.col("created_at"), F.col("source_row"), FM.EARLY)
    # Driver category: classified, recovered, then filled within the plate in time order.
    d = kept.select("source_row", "form_code", "created_at", "completed_at", shifted.alias("shifted_created_at"), "final_plate",
                    "final_vin", "final_engine", "final_color", "final_model", "final_channel",
                    F.col("category_after_recovery").alias("_cat"))
    d = ordered_scan_nullable(d, ["final_plate"], ["created_at", "source_row"],
                              [Scan("last_upto", "_cat_prev", "_cat"), Scan("first_from", "_cat_next", "_cat")],
                              "created_at", time_unit, hot_keys(v.identity, F.col("final_plate")))
    said = v.with_site(v.with_mechanic(v.conformed)).select(
        "source_row", "mechanic_name", "mechanic_id", F.col("site.site_name").alias("service_location_name"),
        F.col("site.site_id").alias("service_location_id"), service_class("service_type").alias("service_class"),
        normalize_price("price_text").alias("total_price"), FM.combined_part_list(F.col("part_cells")).alias("part_list"))
    odo = v.readings.select("source_row", "vin", "odometer_stage1").join(
        v.repaired.select("source_row", "odometer_clean"), "source_row", "left").select("source_row", clean_odometer().alias("odometer"))
    # Ids may cover new visits only; the fill above has seen the whole history.
    d = d.join(ids, "source_row").join(said, "source_row").join(v.customer_names(), "source_row").join(odo, "source_row")
    flags = channel_flags(F.col("final_channel"))
    return d.select(
        "order_id", "source_row", F.col("form_code").alias("data_source"),
        F.col("shifted_created_at").alias("created_at"), "completed_at",
        F.col("final_plate").alias("vehicle_license_plate"), F.col("final_vin").alias("vehicle_vin"),
        F.col("final_engine").alias("vehicle_engine"), F.col("final_color").alias("color"),
        F.col("final_model").alias("bike_type"), F.col("final_channel").alias("customer_type"), "customer_name",
        F.coalesce("_cat", "_cat_prev", "_cat_next").alias("driver_category"),
        F.col("service_class").alias("service_type"), snake_code("service_class").alias("service_type_code"),
        F.col("mechanic_name").alias("completed_by"), F.col("mechanic_id").alias("operator_id"),
        "service_location_name", "service_location_id", "odometer", "total_price", "part_list",
        flags["convert_customer_type"].alias("convert_customer_type"), flags["partner_name"].alias("partner_name"),
        F.lit("COMPLETED").alias("order_status"))


def work_orders_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business work orders of a full run over all forms (unfinished requests dropped first)."""
    return business_orders(Visits(spark, data_dir, completed_only=True))


def work_orders_incremental_run(spark: SparkSession, data_dir: str, as_of: str | dt.datetime | None = None,
                                lookback_days: int = 2, start: str | dt.date | None = None,
                                end: str | dt.date | None = None, stored_orders: DataFrame | None = None
                                ) -> DataFrame:
    """Orders of the processing window, cleaned on full history, that are not stored yet.

    ``stored_orders`` (order_id, source_row) are skipped by source_row, and new ids
    never repeat a stored id.
    """
    v = Visits(spark, data_dir, completed_only=True)
    window = processing_window(spark, data_dir, as_of, lookback_days, start, end).select("source_row")
    if stored_orders is None:
        return business_orders(v).join(window, "source_row", "left_semi").select(*ORDER_COLUMNS)
    new = window.join(stored_orders.select("source_row"), "source_row", "left_anti")
    ids = v.order_ids(stored_ids=stored_orders.select("order_id"), visits=new)
    return business_orders(v, ids).select(*ORDER_COLUMNS)


def json_metadata(orders: DataFrame, delivery: DataFrame, complaints: DataFrame) -> DataFrame:
    """Asset, telemetry and customer metadata and the cleaned complaint list as JSON text (nulls kept)."""
    opts = {"ignoreNullFields": "false"}
    d = orders.join(delivery, orders["vehicle_vin"] == delivery["vin"], "left").join(complaints, "source_row", "left")
    phrases = F.coalesce(F.col("phrases"), F.array().cast("array<string>"))
    return d.select(
        "order_id", "source_row",
        F.to_json(F.struct(F.col("vehicle_vin").alias("vin"), F.col("vehicle_engine").alias("engine"), "color",
                           F.col("bike_type").alias("model"),
                           F.date_format("delivery_date", "yyyy-MM-dd").alias("delivery_date")), opts)
         .alias("asset_metadata"),
        F.to_json(F.struct(F.array().cast("array<string>").alias("batteries"), "odometer"), opts)
         .alias("asset_telemetry"),
        F.to_json(F.struct(F.col("customer_name").alias("name"), F.col("customer_type").alias("type"),
                           F.col("driver_category").alias("category"), "partner_name"), opts)
         .alias("customer_metadata"),
        F.to_json(phrases).alias("customer_problems_parsed"))


def build_json_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON metadata text of every work order of a full run."""
    from .complaints import split_complaints

    v = Visits(spark, data_dir, completed_only=True)
    return json_metadata(business_orders(v), v.vin_delivery, split_complaints(spark, data_dir))


def repair_odometer_strict(spark: SparkSession, data_dir: str, seed: str = "odometer") -> DataFrame:
    """Three-pass repaired odometer of every VIN-matched, timed visit (drawn daily rates, deterministic)."""
    from ..functions.draws import draw_int
    from ..operators.odometer import repair_sequence_strict

    v = Visits(spark, data_dir)
    d = v.anomalies.join(v.vin_delivery, "vin", "left").withColumns({
        "r": F.col("odometer_stage1"), "age": F.datediff(F.to_date("created_at"), F.col("delivery_date")),
        "factor": draw_int(seed, F.col("source_row"), "daily-rate", 800, 1200) / F.lit(1000.0)})
    return repair_sequence_strict(d)
