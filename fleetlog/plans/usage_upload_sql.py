"""Check queries (DuckDB) for the usage upload, backfill, report and partner extract."""

from __future__ import annotations

from .sql_common import ASSETS_COMPACT, compact, strip


def _unknown(x: str) -> str:
    return f"({x} IS NULL OR {strip(x)} = '' OR upper({strip(x)}) = 'UNKNOWN')"


def _fill(source: str, same_day: bool) -> str:
    """Attribute fill over the lines of ``source``: asset, plate neighbours, default."""
    dd_missing = "(delivery_date IS NULL OR delivery_date = CAST(created_at AS DATE))" if same_day \
        else "(delivery_date IS NULL)"
    return f"""
{ASSETS_COMPACT.strip()},
f0 AS (
  SELECT s.*, a.asset_model, a.asset_channel, a.asset_delivery_date,
         nullif({compact('s.vehicle_plate')}, '') AS nk,
         {_unknown('s.bike_type')} AS mb, {_unknown('s.customer_type')} AS mc, {dd_missing} AS md
  FROM {source} s LEFT JOIN assets_c a ON a.plate_key = {compact('s.vehicle_plate')}
), f1 AS (
  SELECT *,
    CASE WHEN NOT mb THEN bike_type END AS ob, CASE WHEN NOT mc THEN customer_type END AS oc,
    CASE WHEN NOT md THEN delivery_date END AS od
  FROM f0
), f2 AS (
  SELECT *,
    CASE WHEN nk IS NULL THEN NULL ELSE last_value(ob IGNORE NULLS) OVER wu END AS pb,
    CASE WHEN nk IS NULL THEN NULL ELSE first_value(ob IGNORE NULLS) OVER wf END AS nb,
    CASE WHEN nk IS NULL THEN NULL ELSE last_value(oc IGNORE NULLS) OVER wu END AS pc,
    CASE WHEN nk IS NULL THEN NULL ELSE first_value(oc IGNORE NULLS) OVER wf END AS nc,
    CASE WHEN nk IS NULL THEN NULL ELSE last_value(od IGNORE NULLS) OVER wu END AS pd,
    CASE WHEN nk IS NULL THEN NULL ELSE first_value(od IGNORE NULLS) OVER wf END AS nd
  FROM f1
  WINDOW w AS (PARTITION BY nk ORDER BY created_at, order_number NULLS FIRST, sku NULLS FIRST,
               uploaded_at NULLS FIRST, bike_type NULLS FIRST, customer_type NULLS FIRST,
               delivery_date NULLS FIRST),
         wu AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wf AS (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), filled AS (
  SELECT *,
    CASE WHEN NOT mb THEN bike_type ELSE coalesce(CASE WHEN NOT {_unknown('asset_model')} THEN asset_model END,
         pb, nb, 'UNKNOWN') END AS new_b,
    CASE WHEN NOT mc THEN customer_type ELSE coalesce(CASE WHEN NOT {_unknown('asset_channel')} THEN asset_channel END,
         pc, nc, 'UNKNOWN') END AS new_c,
    CASE WHEN NOT md THEN delivery_date ELSE coalesce(asset_delivery_date, pd, nd, CAST(created_at AS DATE)) END
      AS new_d
  FROM f2
)"""


USAGE_ATTRIBUTE_BACKFILL_SQL = f"""
WITH {_fill('part_usage', True).strip()}
SELECT order_number, sku, created_at, vehicle_plate, new_b AS bike_type, new_c AS customer_type,
       new_d AS delivery_date,
       new_b IS DISTINCT FROM bike_type AS changed_bike_type,
       new_c IS DISTINCT FROM customer_type AS changed_customer_type,
       new_d IS DISTINCT FROM delivery_date AS changed_delivery_date
FROM filled
"""

MISSING_VALUE_REPORT_SQL = f"""
WITH {_fill('part_usage', True).strip()},
agg AS (
  SELECT count(*) AS row_count,
    count(CASE WHEN mb THEN 1 END) AS b_b, count(CASE WHEN mc THEN 1 END) AS b_c, count(CASE WHEN md THEN 1 END) AS b_d,
    count(CASE WHEN {_unknown('new_b')} THEN 1 END) AS a_b, count(CASE WHEN {_unknown('new_c')} THEN 1 END) AS a_c,
    count(CASE WHEN new_d IS NULL OR new_d = CAST(created_at AS DATE) THEN 1 END) AS a_d,
    count(CASE WHEN new_b IS DISTINCT FROM bike_type THEN 1 END) AS c_b,
    count(CASE WHEN new_c IS DISTINCT FROM customer_type THEN 1 END) AS c_c,
    count(CASE WHEN new_d IS DISTINCT FROM delivery_date THEN 1 END) AS c_d
  FROM filled
)
SELECT 'bike_type' AS attribute, b_b AS missing_before, a_b AS missing_after, c_b AS changed, row_count FROM agg
UNION ALL SELECT 'customer_type', b_c, a_c, c_c, row_count FROM agg
UNION ALL SELECT 'delivery_date', b_d, a_d, c_d, row_count FROM agg
"""

# Needs a view ``part_usage_positioned``: part_usage with its file path and row index.
PART_USAGE_UPLOAD_SQL = f"""
WITH kept AS (
  SELECT * EXCLUDE (rn, _file, _row) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY coalesce(lower({strip('order_number')}), ''), coalesce(lower({strip('sku')}), '')
      ORDER BY uploaded_at, created_at, _file, _row) AS rn
    FROM part_usage_positioned)
  WHERE rn = 1
), {_fill('kept', False).strip()}
SELECT order_number, created_at, uploaded_at, vehicle_plate, sku, item_name, erp_product_id, item_type,
       service_type, service_location_name, price_finalized_by, warranty, status, quantity, final_quantity,
       base_price, final_price, subtotal_price, odometer, new_b AS bike_type, new_c AS customer_type,
       new_d AS delivery_date
FROM filled
"""

PARTNER_EXTRACT_SQL = f"""
WITH {ASSETS_COMPACT.strip()},
j AS (
  SELECT u.*, coalesce(a.asset_channel, nullif(upper({strip('u.customer_type')}), '')) AS ctype,
         a.asset_delivery_date
  FROM part_usage u LEFT JOIN assets_c a ON a.plate_key = {compact('u.vehicle_plate')}
)
SELECT order_number, created_at, vehicle_plate, sku, item_name, quantity, final_price, subtotal_price,
       service_location_name, ctype AS customer_type,
       coalesce(asset_delivery_date, delivery_date, CAST(created_at AS DATE)) AS delivery_date
FROM j WHERE ctype = 'GEL'
"""
