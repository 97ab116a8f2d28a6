"""SQL fragments (DuckDB dialect) shared by the check queries of the jobs.

The check queries restate what each job returns with plain SQL windows and
joins, over the input tables registered as views under their own names.
"""

from __future__ import annotations

WS = r"[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]"
ISO_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
SLASH_DATE_RE = r"^\d{1,2}/\d{1,2}/\d{4}$"
DASH_MON_RE = r"^\d{1,2}-[A-Za-z]{3}-\d{4}$"


def strip(x: str) -> str:
    """Trim white space including non-breaking spaces."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def compact(x: str) -> str:
    """Remove all white space and upper-case."""
    return f"upper(regexp_replace({x}, '{WS}+', '', 'g'))"


def upper_key(x: str) -> str:
    return f"upper({strip(x)})"


def upper_or_null(x: str) -> str:
    return f"nullif(upper({strip(x)}), '')"


def asset_date(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN regexp_matches({s}, '{ISO_DATE_RE}') THEN try_cast({s} AS DATE) "
            f"WHEN regexp_matches({s}, '{SLASH_DATE_RE}') THEN try_strptime({s}, '%d/%m/%Y')::DATE "
            f"WHEN regexp_matches({s}, '{DASH_MON_RE}') THEN try_strptime({s}, '%d-%b-%Y')::DATE END)")


def whole_days(a: str, b: str) -> str:
    """Elapsed days from a to b, floored."""
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


ASSETS_COMPACT = f"""
assets_c AS (
  SELECT plate_key, source_row AS asset_source_row, model AS asset_model,
         {upper_or_null('rental_channel')} AS asset_channel,
         {asset_date('delivery_date_text')} AS asset_delivery_date
  FROM (SELECT *, row_number() OVER (PARTITION BY plate_key ORDER BY source_row) AS rn
        FROM (SELECT *, {compact('plate_text')} AS plate_key FROM fleet_assets)
        WHERE plate_key IS NOT NULL AND plate_key <> '')
  WHERE rn = 1
)"""

SKU_TERMS = f"""
sku_terms AS (
  SELECT sku_key AS sku,
         coalesce(upper({strip('warranty_type')}), '') AS warranty_type,
         coalesce({strip('covered_for')}, '') AS covered_for,
         coalesce(try_cast(trim(limit_per_year) AS INTEGER), 0) AS limit_per_year,
         coalesce(try_cast(trim(warranty_months) AS INTEGER), 0) AS warranty_months,
         coalesce(try_cast(trim(warranty_km) AS BIGINT), 0) AS warranty_km,
         coalesce(try_cast(regexp_replace(landed_price_text, '(?i)rp|\\s|\\.|,', '', 'g') AS DECIMAL(15,2)), 0)
           AS landed_price
  FROM (SELECT *, row_number() OVER (PARTITION BY sku_key ORDER BY rule_order) AS rn
        FROM (SELECT *, {upper_key('sku')} AS sku_key FROM part_catalog)
        WHERE sku_key IS NOT NULL AND sku_key <> '')
  WHERE rn = 1
)"""

PLATE_RE = r"^([A-Z])([0-9]{1,4})([A-Z]{0,3})$"


def normal_plate(x: str) -> str:
    """Plate normal form: one letter, 1-4 digits, 0-3 letters joined by spaces, else null."""
    s = f"substr(upper(regexp_replace({x}, '[^A-Za-z0-9]', '', 'g')), 1, 8)"
    return (f"(CASE WHEN regexp_matches({s}, '{PLATE_RE}') THEN concat_ws(' ', "
            f"regexp_extract({s}, '{PLATE_RE}', 1), regexp_extract({s}, '{PLATE_RE}', 2), "
            f"nullif(regexp_extract({s}, '{PLATE_RE}', 3), '')) END)")
