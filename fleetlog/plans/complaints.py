"""Driver complaints: the dictionary of standard problems and the phrase split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.forms import split_complaint_phrases
from ..operators.part_matching import complaint_matcher
from ..operators.rules import collect_rules
from ..sources.tables import Tables


def capitalize_first(c: Column) -> Column:
    """First letter upper-case, the rest lower-case (not title case)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def problem_name(part: Column, problem: Column, section: Column, label: Column) -> Column:
    """Readable problem name of a dictionary group, by section."""
    p = capitalize_first(F.trim(part))
    m = F.regexp_replace(capitalize_first(F.trim(problem)), r"Aus\(twi\)", "Aus/TWI")
    s = F.lower(F.trim(section))
    words = F.transform(F.split(label, "_"), lambda w: capitalize_first(w))
    return (F.when(s == "neutral", F.concat_ws(" ", p, m))
            .when(s == "front", F.concat_ws(" ", p, F.lit("Depan"), m))
            .when(s == "rear", F.concat_ws(" ", p, F.lit("Belakang"), m))
            .when(s.isin("rear/front", "left/right", "all"), F.concat_ws(" ", F.lit("Semua"), p, m))
            .otherwise(F.array_join(words, " ")))


def dictionary_groups(terms: DataFrame) -> DataFrame:
    """One row per (label, section) with the first entry's part and problem and all phrases."""
    t = terms.dropna(subset=["raw_phrase", "part", "problem", "label", "section"]).distinct()
    g = t.groupBy("label", "section").agg(
        F.min_by(F.struct("part", "problem"), "raw_phrase").alias("first"),
        F.array_sort(F.collect_set("raw_phrase")).alias("phrases"))
    return g.select("label", "section", "first.part", "first.problem", "phrases",
                    problem_name(F.col("first.part"), F.col("first.problem"), F.col("section"), F.col("label"))
                    .alias("problem_name"))


def complaint_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complaint dictionary grouped by standard label and section."""
    return dictionary_groups(Tables(spark, data_dir).complaint_terms)


def split_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lower-case complaint phrases of every form row."""
    f = Tables(spark, data_dir).service_forms
    return f.select("source_row", split_complaint_phrases(F.col("complaint_text")).alias("phrases"))


def normalize_complaints(spark: SparkSession, data_dir: str, threshold: float = 85.0,
                         strict: bool = False) -> DataFrame:
    """Each visit's complaint phrases mapped to standard problem names, with match details."""
    t = Tables(spark, data_dir)
    groups = collect_rules(dictionary_groups(t.complaint_terms), ["label", "section"])
    entries = [(g["label"], g["section"], g["problem_name"], list(g["phrases"])) for g in groups]
    matcher = complaint_matcher(entries, threshold, strict)
    f = t.service_forms.select("source_row", split_complaint_phrases(F.col("complaint_text")).alias("phrases"))
    m = f.withColumn("_m", matcher(F.col("phrases")))
    return m.select("source_row", "phrases", F.col("_m.problems").alias("customer_problems_clean"),
                    F.col("_m.details").alias("customer_problems_details"))
