"""The dashboard's combined filter over the unit log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.monthly import MONTH_COLUMN

ALL = "All"

# Own service sites used by the location classes.
OWN_SITES = ("Pool Cendana", "Pool Merbau", "Pool Kenari Timur", "Workshop Damar", "Workshop Jati Raya")


def location_class(c: Column, own_sites: Sequence[str] = OWN_SITES) -> Column:
    """B2B Repair for fleet-partner hubs, Internal Repair for own sites, else Official Partner."""
    low = F.lower(c)
    own = F.lit(False)
    for s in own_sites:
        own = own | low.contains(s.lower())
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(low.contains("fleet partner"), F.lit("B2B Repair"))
            .when(own, F.lit("Internal Repair"))
            .otherwise(F.lit("Official Partner")))


@dataclass(frozen=True)
class PartLogFilter:
    """Optional filters; ``None`` or ``"All"`` switches one off. All given filters must pass."""

    vehicle_plate: str | None = None
    service_location_name: str | None = None
    item_name: str | None = None
    customer_type: str | None = None
    warranty_coverage: str | None = None
    sku: str | None = None
    order_pattern: str | None = None
    day: dt.date | str | None = None
    start_day: dt.date | str | None = None
    end_day: dt.date | str | None = None
    month: str | None = None
    location_class: str | None = None
    sku_deny: Sequence[str] = field(default_factory=tuple)
    own_sites: Sequence[str] = OWN_SITES

    def predicate(self) -> Column:
        p = F.lit(True)
        for name in ("vehicle_plate", "service_location_name", "item_name", "customer_type",
                     "warranty_coverage", "sku"):
            v = getattr(self, name)
            if v is not None and v != ALL:
                p = p & (F.col(name) == F.lit(v))
        if self.order_pattern:
            p = p & F.coalesce(F.col("order_number").rlike("(?i)" + self.order_pattern), F.lit(False))
        day = F.to_date("created_at")
        if self.day:
            p = p & (day == F.lit(str(self.day)).cast("date"))
        if self.start_day:
            p = p & (day >= F.lit(str(self.start_day)).cast("date"))
        if self.end_day:
            p = p & (day <= F.lit(str(self.end_day)).cast("date"))
        if self.month:
            p = p & (F.date_format("created_at", "yyyy-MM") == F.lit(self.month))
        if self.location_class and self.location_class != ALL:
            p = p & F.coalesce(location_class(F.col("service_location_name"), self.own_sites)
                               == F.lit(self.location_class), F.lit(False))
        if self.sku_deny:
            p = p & (F.col("sku").isNull() | ~F.col("sku").isin(*self.sku_deny))
        return p

    def months(self) -> Column:
        """The months that the filtered days lie in."""
        first_day = lambda x: F.lit(f"{str(x)[:7]}-01").cast("date")
        p, month = F.lit(True), F.col(MONTH_COLUMN)
        for x in (self.day, self.month):
            if x:
                p = p & (month == first_day(x))
        if self.start_day:
            p = p & (month >= first_day(self.start_day))
        if self.end_day:
            p = p & (month <= first_day(self.end_day))
        return p

    def apply(self, df: DataFrame) -> DataFrame:
        """Rows that pass; of a log stored by month only the months needed are read."""
        if MONTH_COLUMN in df.columns:
            df = df.filter(self.months())
        return df.filter(self.predicate())
