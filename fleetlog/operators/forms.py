"""Raw service forms: one visit layout, parsed times, cleaned numbers and text lists."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates as D
from ..functions.draws import draw_int
from ..functions.text import blank_to_null, computed_once, strip_ws

# Fixed service class and site of the forms that do not ask for them.
FORM_SERVICE_TYPES: dict[str, str] = {
    "S4": "Official Partner Service",
    "S5": "Repo Maintenance",
    "S6": "Repo Maintenance",
    "S7": "Walk-In Maintenance",
    "S8": "Walk-In Maintenance",
}
FORM_SITES: dict[str, str] = {
    "S5": "Workshop Damar",
    "S6": "Pool Merbau",
    "S7": "Pool Kenari Timur",
    "S8": "Workshop Jati Raya",
}
FREE_TEXT_FORMS = ("S1", "S2", "S3")
REQUEST_FORM = "S4"


def _lookup(mapping: Mapping[str, str], key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, key)


def conform_forms(forms: DataFrame, sites: Mapping[str, str] = FORM_SITES,
                  service_types: Mapping[str, str] = FORM_SERVICE_TYPES) -> DataFrame:
    """Every form row in one visit layout: blanks as null, per-form constants, plate fallback."""
    b = {c: blank_to_null(c) for c in (
        "submitted_at", "service_date", "plate_text", "plate_alt_text", "odometer_text", "mechanic_text",
        "service_type_text", "complaint_text", "location_text", "driver_name", "driver_category_text",
        "action_text", "price_text", "request_status", "workshop_text")}
    code = F.col("form_code")
    free = code.isin(*FREE_TEXT_FORMS)
    return forms.select(
        "source_row",
        code.alias("data_source"),
        b["submitted_at"].alias("created_text"),
        b["service_date"].alias("completed_text"),
        F.coalesce(b["plate_text"], b["plate_alt_text"]).alias("plate"),
        F.coalesce(b["odometer_text"], F.lit("0")).alias("odometer_text"),
        b["mechanic_text"].alias("completed_by"),
        F.when(free, b["service_type_text"]).otherwise(_lookup(service_types, code)).alias("service_type"),
        b["complaint_text"].alias("customer_problems"),
        F.when(free, b["location_text"]).when(code == REQUEST_FORM, b["workshop_text"])
         .otherwise(_lookup(sites, code)).alias("location"),
        b["driver_name"].alias("customer_name"),
        b["driver_category_text"].alias("driver_category"),
        b["action_text"].alias("action_description"),
        b["price_text"].alias("price_text"),
        F.lit("COMPLETED").alias("order_status"),
        b["request_status"].alias("request_status"),
        "part_cells",
    )


def completed_request_filter(forms: DataFrame) -> DataFrame:
    """Drop request-form (S4) rows that are not completed or name no workshop; other forms pass."""
    s4 = F.col("form_code") == REQUEST_FORM
    done = F.coalesce(F.lower(F.col("request_status")).contains("completed"), F.lit(False))
    has_shop = F.coalesce(strip_ws("workshop_text") != "", F.lit(False))
    return forms.filter(~s4 | (done & has_shop))


# ------------------------------------------------------------------ times


def with_parsed_times(forms: DataFrame, threshold: float = 0.30,
                      stage: Callable[[DataFrame], DataFrame] = lambda d: d) -> DataFrame:
    """Add created_at (from submitted_at) and completed_at (from service_date).

    ISO text is ISO; ``dd Mon yyyy`` is that day; slash dates are day-first unless,
    for that form and column, more than ``threshold`` of the slash values fail
    day-first and month-first fails fewer. The per-form failure rates are one
    small aggregate (a row per form), broadcast back to the rows. ``stage`` may write
    the readings of each text, so that they are not parsed again after that aggregate.
    """
    sources = ("submitted_at", "service_date")
    d = forms.withColumns({f"_t_{src}": strip_ws(src) for src in sources})
    d = d.withColumns({f"_p_{src}": D.slash_parts(F.col(f"_t_{src}")) for src in sources})
    parsed = {}
    for src in sources:
        t, parts = F.col(f"_t_{src}"), F.col(f"_p_{src}")
        parsed.update({f"_{src}_iso": D.iso_stamp(t), f"_{src}_df": D.slash_stamp(parts, True),
                       f"_{src}_mf": D.slash_stamp(parts, False), f"_{src}_mon": D.month_name_stamp(t),
                       f"_{src}_slash": parts.isNotNull()})
    d = stage(d.withColumns(parsed).drop(*[f"_{kind}_{src}" for kind in "tp" for src in sources]))
    stats_cols = []
    for src in ("submitted_at", "service_date"):
        slash = F.col(f"_{src}_slash")
        stats_cols += [
            F.count_if(slash).alias(f"_{src}_n"),
            F.count_if(slash & F.col(f"_{src}_df").isNull()).alias(f"_{src}_dayfail"),
            F.count_if(slash & F.col(f"_{src}_mf").isNull()).alias(f"_{src}_monthfail"),
        ]
    stats = d.groupBy("form_code").agg(*stats_cols)
    flags = [F.col("form_code")]
    for src in ("submitted_at", "service_date"):
        n, df_, mf = F.col(f"_{src}_n"), F.col(f"_{src}_dayfail"), F.col(f"_{src}_monthfail")
        flags.append(((df_ > F.lit(threshold) * n) & (mf < df_)).alias(f"_{src}_month_first"))
    d = d.join(F.broadcast(stats.select(*flags)), "form_code", "left")
    out = {}
    for src, dst in (("submitted_at", "created_at"), ("service_date", "completed_at")):
        month_first = F.coalesce(F.col(f"_{src}_month_first"), F.lit(False))
        slash = F.when(month_first, F.col(f"_{src}_mf")).otherwise(F.col(f"_{src}_df"))
        out[dst] = F.coalesce(F.col(f"_{src}_iso"), slash, F.col(f"_{src}_mon"))
    d = d.withColumns(out)
    return d.drop(*[c for c in d.columns if c.startswith("_submitted_at") or c.startswith("_service_date")])


EARLY = "early"
MIDNIGHT = "midnight"


def shift_to_work_hours(ts: Column, key: Column, mode: str = EARLY, seed: str = "work-hours") -> tuple[Column, Column]:
    """(shifted time, whether it was shifted) for implausible early or midnight form times.

    Early: before 07:00 becomes a drawn time 07:00:00-23:59:59 of that day.
    Midnight: exactly 00:00:00 becomes 08:00:00-16:59:59.
    """
    day = F.date_trunc("day", ts)
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    if mode == EARLY:
        hit = secs < 7 * 3600
        new_secs = draw_int(seed, key, mode, 7 * 3600, 24 * 3600 - 1)
    elif mode == MIDNIGHT:
        hit = (secs == 0) & (F.date_trunc("second", ts) == ts)
        new_secs = draw_int(seed, key, mode, 8 * 3600, 17 * 3600 - 1)
    else:
        raise ValueError(f"mode must be {EARLY!r} or {MIDNIGHT!r}")
    hit = F.coalesce(hit, F.lit(False))
    shifted = F.timestamp_add("SECOND", new_secs, day).cast("timestamp_ntz")
    return F.when(hit, shifted).otherwise(ts), hit


def fill_timeline(df: DataFrame, key: Column, seed: str = "timeline") -> DataFrame:
    """Complete created_at, updated_at, completed_at and prize_finalized_at of each visit.

    The anchor is completed, else created, else updated. Missing stamps are put at
    drawn minute gaps from their neighbour (created->updated 5-20, updated->completed
    30-90, completed->finalised 5-15); a stamp earlier than its predecessor moves to
    the predecessor plus 5-30, 15-90 or 5-60 minutes. Rows without any stamp stay empty.
    """
    for c in ("updated_at", "prize_finalized_at"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    g = lambda purpose, lo, hi: draw_int(seed, key, purpose, lo, hi)
    add = lambda ts, minutes: F.timestamp_add("MINUTE", minutes, ts).cast("timestamp_ntz")
    sub = lambda ts, minutes: F.timestamp_add("MINUTE", -minutes, ts).cast("timestamp_ntz")
    c, u, k = F.col("created_at"), F.col("updated_at"), F.col("completed_at")
    gap_cu, gap_uk, gap_kf = g("c-u", 5, 20), g("u-k", 30, 90), g("k-f", 5, 15)
    # Work from the anchor outwards.
    created = F.coalesce(c, F.when(k.isNotNull(), sub(sub(k, gap_uk), gap_cu)), F.when(u.isNotNull(), sub(u, gap_cu)))
    df = df.withColumn("created_at", created)
    c = F.col("created_at")
    updated = F.coalesce(u, F.when(k.isNotNull(), sub(k, gap_uk)), F.when(c.isNotNull(), add(c, gap_cu)))
    df = df.withColumn("updated_at", F.when(updated < c, add(c, g("u-fix", 5, 30))).otherwise(updated))
    u = F.col("updated_at")
    completed = F.coalesce(k, F.when(u.isNotNull(), add(u, gap_uk)))
    df = df.withColumn("completed_at", F.when(completed < u, add(u, g("k-fix", 15, 90))).otherwise(completed))
    k = F.col("completed_at")
    fin = F.coalesce(F.col("prize_finalized_at"), F.when(k.isNotNull(), add(k, gap_kf)))
    return df.withColumn("prize_finalized_at", F.when(fin < k, add(k, g("f-fix", 5, 60))).otherwise(fin))


def iso_text(ts: Column, offset: str = "+07:00") -> Column:
    """ISO text with milliseconds and a fixed local offset; the wall clock is kept."""
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit(offset)))


# ------------------------------------------------------------------ text lists


def combined_part_list(cells: Column) -> Column:
    """Comma pieces of all part cells, trimmed, repeats (any case) dropped, joined by ", "."""
    pieces = F.flatten(F.transform(F.filter(cells, lambda x: x.isNotNull()), lambda x: F.split(x, ",")))
    pieces = F.filter(F.transform(pieces, lambda x: strip_ws(x)), lambda x: x != "")

    def first_spellings(pieces: Column) -> Column:
        return computed_once(F.transform(pieces, lambda x: F.lower(x)), lambda lowered: F.transform(
            F.array_distinct(lowered), lambda key: F.element_at(pieces, F.array_position(lowered, key).cast("int"))))

    return computed_once(computed_once(pieces, first_spellings), lambda unique: F.when(F.size(unique) > 0, F.array_join(unique, ", ")))


ITEM_SEPARATORS = r",|\n|•|\s+(?i:dan)\s+|\s+&\s+|\s+/\s+"


def split_items(part_list: Column) -> Column:
    """Item pieces of a part list, trimmed, without empty and nan/none pieces."""
    pieces = F.transform(F.split(part_list, ITEM_SEPARATORS), lambda x: strip_ws(x))
    return F.filter(pieces, lambda x: (x != "") & ~F.lower(x).isin("nan", "none"))


def split_complaint_phrases(text: Column) -> Column:
    """Lower-case phrases of a complaint: only a-z, 0-9, commas and spaces kept; split on commas, newlines, ``dan``."""
    s = F.regexp_replace(F.lower(text), r"[^a-z0-9,\s]", "")
    parts = F.transform(F.split(s, r",\s*|\n|\s+dan\s+"), lambda x: strip_ws(x))
    return F.coalesce(F.filter(parts, lambda x: x != ""), F.array().cast("array<string>"))
