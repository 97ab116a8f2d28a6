"""Service labels, driver categories and channel flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, strip_ws, upper_or_null

# Raw service labels typed on the forms and the service class each one means.
SERVICE_CLASSES: dict[str, str] = {
    "Periodic Check": "Regular",
    "Periodic Check, Rider Drop-In": "Regular",
    "Scheduled Service": "Regular",
    "Rider Drop-In (Problem)": "Urgent",
    "Unit Paused": "Urgent",
    "QC Rejected": "Urgent",
    "Field Visit (CS)": "Storing",
    "Roadside Tow": "Storing",
    "Recall Campaign": "Storing",
    "Repossession": "Repo Maintenance",
    "Repo": "Repo Maintenance",
    "Repo Maintenance": "Repo Maintenance",
    "Walk In": "Walk-In Maintenance",
    "Offboarding Return": "Walk-In Maintenance",
    "Broken Unit": "Walk-In Maintenance",
    "Walk-In Maintenance": "Walk-In Maintenance",
    "Partner Service": "Official Partner Service",
    "Official Partner Service": "Official Partner Service",
}
DEFAULT_SERVICE_CLASS = "Repo Maintenance"

# Driver-category rules in order: a case-insensitive substring and the category it gives.
DRIVER_CATEGORY_RULES: tuple[tuple[str, str], ...] = (
    ("b2c", "B2C"),
    ("ride partner a", "Ride Partner A"),
    ("ride partner b", "Ride Partner B"),
    ("courier", "Courier"),
    ("delivery", "Delivery"),
)


def service_class(c: str | Column, mapping: Mapping[str, str] = SERVICE_CLASSES,
                  default: str = DEFAULT_SERVICE_CLASS) -> Column:
    """Exact, case-sensitive label mapping; unmapped labels pass through, null gives the default."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    c = col_(c)
    return F.when(c.isNull(), F.lit(default)).otherwise(F.coalesce(F.try_element_at(m, c), c))


def snake_code(c: str | Column) -> Column:
    """Lower-case words joined by underscores: ``Walk-In Maintenance`` -> ``walk_in_maintenance``."""
    s = F.lower(col_(c))
    s = F.regexp_replace(s, r"[\s,/\-]+", " ")
    s = F.regexp_replace(s, r"[^a-z0-9 ]", "")
    s = F.regexp_replace(F.trim(s), r" +", "_")
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def driver_category(c: str | Column, rules: Sequence[tuple[str, str]] = DRIVER_CATEGORY_RULES) -> Column:
    """First rule whose text occurs in the category (any case); else the trimmed text; blank gives null."""
    s = strip_ws(c)
    low = F.lower(s)
    out = None
    for needle, label in rules:
        cond = low.contains(needle.lower())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.when(s.isNull() | (s == ""), F.lit(None).cast("string")).otherwise(out.otherwise(s))


def channel_flags(rental_channel: str | Column) -> dict[str, Column]:
    """convert_customer_type, partner_name and customer_category of a rental channel.

    The first two follow the work-order convention (EKB is the own channel),
    customer_category the part-log convention (GEL is the partner channel); they
    disagree on other channels on purpose.
    """
    t = upper_or_null(rental_channel)
    return {
        "convert_customer_type": F.when(t == "EKB", F.lit("OWN_USER")).otherwise(F.lit("PARTNER_USER")),
        "partner_name": F.when(t.isNull() | (t == "EKB"), F.lit(None).cast("string"))
                         .when(t == "GEL", F.lit("GRAB")).otherwise(t),
        "customer_category": F.when(t == "GEL", F.lit("PARTNER_USER")).otherwise(F.lit("OWN_USER")),
    }
