"""Maintenance planning: how long vehicles last between visits, what wears out and what comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import is_empty, strip_ws, upper_key, upper_key_or_empty
from ..operators.forms import split_complaint_phrases
from ..operators.sequence import global_position
from ..sources.tables import Tables
from .work_orders import Visits

WHOLE_FLEET = "ALL"

COMPONENT_DEFECT_RATE_SQL = r"""
WITH lines AS (
  SELECT upper(regexp_replace(vehicle_plate, '^\s+|\s+$', '', 'g')) AS plate,
         upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS sku,
         coalesce(upper(regexp_replace(service_location_name, '^\s+|\s+$', '', 'g')), '') AS site,
         upper(regexp_replace(item_type, '^\s+|\s+$', '', 'g')) AS kind, created_at::DATE AS day
  FROM part_usage
), replaced AS (
  SELECT DISTINCT plate, sku, day, site FROM lines WHERE kind = 'SPAREPART' AND plate <> '' AND sku <> ''
), names AS (
  SELECT upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS sku, arg_min(struct_pack(n := part_name), rule_order).n AS part_name
  FROM part_catalog GROUP BY 1
), counted AS (
  SELECT sku, count(*) AS replacements, count(DISTINCT plate) AS vehicles FROM replaced GROUP BY sku
)
SELECT sku, part_name, replacements, vehicles,
       vehicles / (SELECT count(DISTINCT plate) FROM lines WHERE plate <> '')::DOUBLE AS defect_rate,
       (row_number() OVER w)::INT AS rank_no,
       sum(replacements) OVER (w ROWS UNBOUNDED PRECEDING) / (SELECT sum(replacements) FROM counted)::DOUBLE AS cumulative_share
FROM counted LEFT JOIN names USING (sku)
WINDOW w AS (ORDER BY replacements DESC, sku)
"""


def gaps_by_model(visits: DataFrame) -> DataFrame:
    """Vehicles, visit days and mean days between them, per model and for the whole fleet.

    ``visits`` has vin, day, model and source_row. The gaps of a vehicle add up to the time from its
    first to its last day, so no vehicle's history needs sorting.
    """
    days = visits.groupBy("vin", "day").agg(F.max(F.struct("source_row", "model"))["model"].alias("model"))
    vehicles = days.groupBy("vin").agg(
        F.coalesce(F.max(F.struct("day", "model"))["model"], F.lit("UNKNOWN")).alias("model"),
        F.count(F.lit(1)).alias("days"), F.datediff(F.max("day"), F.min("day")).alias("span"))
    gaps = F.nullif(F.sum(F.col("days") - 1), F.lit(0))
    out = vehicles.rollup("model").agg(
        F.grouping("model").alias("whole"), F.count(F.lit(1)).alias("vehicles"),
        F.coalesce(F.sum("days"), F.lit(0)).alias("visit_days"), (F.sum("span") / gaps).alias("mean_gap_days"))
    return out.select(F.when(F.col("whole") == 1, WHOLE_FLEET).otherwise(F.col("model")).alias("model"), "vehicles",
                      "visit_days", "mean_gap_days")


def time_between_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days until a vehicle is back in the workshop, per model and for the whole fleet."""
    return gaps_by_model(Visits(spark, data_dir, completed_only=True).vehicle_days)


def component_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components by number of replacements, with the share of vehicles affected and the running share."""
    t = Tables(spark, data_dir)
    plate, sku = upper_key("vehicle_plate"), upper_key("sku")
    fleet = t.part_usage.filter(~is_empty("vehicle_plate")).agg(F.countDistinct(plate).alias("fleet"))
    replaced = (t.part_usage.filter((upper_key("item_type") == "SPAREPART") & ~is_empty("vehicle_plate") & ~is_empty("sku"))
                .select(plate.alias("plate"), sku.alias("sku"), F.to_date("created_at").alias("day"),
                        upper_key_or_empty("service_location_name").alias("site")).distinct())
    # Counted per vehicle first, so that a part that is everywhere meets as one row per vehicle.
    counted = (replaced.groupBy("sku", "plate").agg(F.count(F.lit(1)).alias("n")).groupBy("sku")
               .agg(F.sum("n").alias("replacements"), F.count(F.lit(1)).alias("vehicles")))
    ranked = global_position(counted, [F.desc("replacements"), F.asc("sku")], "rank_no")

    # Parts with the same count follow each other, so a part's running total needs only the totals of higher counts.
    same = ranked.groupBy("replacements").agg(F.min("rank_no").alias("first_rank"), F.count(F.lit(1)).alias("parts"))
    by_count = Window.orderBy(F.desc("replacements"))
    same = same.select("replacements", "first_rank", (F.sum(F.col("replacements") * F.col("parts")).over(by_count)
                                                      - F.col("replacements") * F.col("parts")).alias("before"))
    total = ranked.agg(F.sum("replacements").alias("total"))
    names = t.part_catalog.groupBy(upper_key("sku").alias("sku")).agg(F.min_by("part_name", "rule_order").alias("part_name"))
    running = F.col("before") + (F.col("rank_no") - F.col("first_rank") + 1) * F.col("replacements")
    return (ranked.join(same, "replacements").join(names, "sku", "left")
            .select("sku", "part_name", "replacements", "vehicles", (F.col("vehicles") / fleet.scalar()).alias("defect_rate"),
                    F.col("rank_no").cast("int").alias("rank_no"), (running / total.scalar()).alias("cumulative_share")))


def plain_phrase(text):
    """A phrase in lower case with single spaces."""
    return F.regexp_replace(F.lower(strip_ws(text)), r"\s+", " ")


def returning_issues(reports: DataFrame, terms: DataFrame) -> DataFrame:
    """Issues that a vehicle has on at least two days; ``reports`` has vin, day and phrase.

    A phrase of the dictionary ``terms`` counts as its label, any other one as itself.
    """
    labels = terms.groupBy(plain_phrase("raw_phrase").alias("phrase")).agg(F.min("label").alias("label"))
    days = (reports.withColumn("phrase", plain_phrase("phrase")).join(labels, "phrase", "left")
            .select("vin", F.coalesce("label", "phrase").alias("issue"), "day").distinct())
    before = F.lag("day").over(Window.partitionBy("vin", "issue").orderBy("day"))
    return (days.withColumn("gap", F.datediff("day", before)).groupBy("vin", "issue")
            .agg(F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.min("gap").alias("shortest_gap")).filter("days >= 2"))


def recurring_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints that come back on the same vehicle, with how often and how soon."""
    v = Visits(spark, data_dir, completed_only=True)
    phrases = v.forms.select("source_row", F.explode(split_complaint_phrases(F.col("complaint_text"))).alias("phrase"))
    return returning_issues(v.vehicle_days.join(phrases, "source_row"), v.t.complaint_terms)
