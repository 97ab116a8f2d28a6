"""Check queries (DuckDB) for the incremental part-log jobs (cutoff 2025-07-01)."""

from __future__ import annotations

from .part_log_sql import _LINES
from .sql_common import strip, upper_key

_CUT = "TIMESTAMP '2025-07-01 00:00:00'"

CONTINUE_REPLACEMENT_NUMBERS_SQL = f"""
WITH {_LINES.strip()},
units AS (
  SELECT l.*, CAST(bulan_ke // 12 AS INTEGER) AS year_cycle, g.unit_index,
         {upper_key('l.vehicle_plate')} AS pk, {upper_key('l.sku')} AS sk, l.uploaded_at < {_CUT} AS is_stored
  FROM lines l,
  LATERAL (SELECT unnest(range(1, CASE WHEN coalesce(final_quantity, quantity) IS NULL
                                        OR coalesce(final_quantity, quantity) < 1 THEN 1
                                   ELSE CAST(floor(coalesce(final_quantity, quantity)) AS INTEGER) END + 1))
           AS unit_index) g
),
st AS (SELECT pk, sk, count(*) AS n FROM units WHERE is_stored AND pk IS NOT NULL AND sk IS NOT NULL GROUP BY 1, 2),
sy AS (SELECT pk, sk, year_cycle, count(*) AS n FROM units WHERE is_stored AND pk IS NOT NULL AND sk IS NOT NULL
       GROUP BY 1, 2, 3),
b1 AS (
  SELECT *, CASE WHEN pk IS NULL OR sk IS NULL THEN NULL ELSE row_number() OVER (PARTITION BY pk, sk ORDER BY
      created_at, order_number NULLS FIRST, unit_index, vehicle_plate NULLS FIRST, sku NULLS FIRST, year_cycle,
      uploaded_at, item_name NULLS FIRST, erp_product_id NULLS FIRST, item_type NULLS FIRST,
      service_type NULLS FIRST, service_location_name NULLS FIRST, price_finalized_by NULLS FIRST,
      warranty NULLS FIRST, status NULLS FIRST, quantity NULLS FIRST, final_quantity NULLS FIRST,
      base_price NULLS FIRST, final_price NULLS FIRST, subtotal_price NULLS FIRST, odometer NULLS FIRST,
      bike_type NULLS FIRST, customer_type NULLS FIRST, delivery_date NULLS FIRST) END AS tn
  FROM units WHERE NOT is_stored
),
b2 AS (
  SELECT *, CASE WHEN tn IS NULL THEN NULL ELSE row_number() OVER (PARTITION BY pk, sk, year_cycle ORDER BY tn) END
    AS yn
  FROM b1
)
SELECT b2.order_number, b2.sku, b2.vehicle_plate, b2.created_at, b2.unit_index,
       CAST(b2.tn + coalesce(st.n, 0) AS INTEGER) AS pergantian_ke_total,
       CAST(b2.yn + coalesce(sy.n, 0) AS INTEGER) AS pergantian_ke_yearly
FROM b2 LEFT JOIN st ON st.pk = b2.pk AND st.sk = b2.sk
LEFT JOIN sy ON sy.pk = b2.pk AND sy.sk = b2.sk AND sy.year_cycle = b2.year_cycle
"""

HIGH_WATER_MARK_FILTER_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN starts_with(order_number, 'WO-') THEN 'WO' ELSE 'MAN' END AS source FROM part_usage
), marks AS (
  SELECT source, max(created_at) AS mark FROM s
  WHERE uploaded_at < {_CUT} AND NOT (customer_type IS NULL OR {strip('customer_type')} = '') GROUP BY source
)
SELECT s.order_number, s.sku, s.created_at, s.uploaded_at, s.source
FROM s LEFT JOIN marks m USING (source)
WHERE s.uploaded_at >= {_CUT} AND (m.mark IS NULL OR s.created_at > m.mark)
"""

def _unknown(x: str) -> str:
    return f"({x} IS NULL OR {strip(x)} = '' OR upper({strip(x)}) = 'UNKNOWN')"


FILL_FROM_LATEST_RECORD_SQL = f"""
WITH ref AS (
  SELECT vk, customer_type AS r_ct, bike_type AS r_bt, delivery_date AS r_dd FROM (
    SELECT *, {upper_key('vehicle_plate')} AS vk,
      row_number() OVER (PARTITION BY {upper_key('vehicle_plate')} ORDER BY created_at DESC, order_number NULLS FIRST,
        sku NULLS FIRST, customer_type NULLS FIRST, bike_type NULLS FIRST, delivery_date NULLS FIRST) AS rn
    FROM part_usage
    WHERE uploaded_at < {_CUT} AND NOT {_unknown('customer_type')}
      AND {upper_key('vehicle_plate')} IS NOT NULL)
  WHERE rn = 1
), b AS (
  SELECT p.*, r.r_ct, r.r_bt, r.r_dd,
    ({_unknown('p.customer_type')} OR {_unknown('p.bike_type')}) AND r.r_ct IS NOT NULL AS take
  FROM part_usage p LEFT JOIN ref r ON r.vk = {upper_key('p.vehicle_plate')}
  WHERE p.uploaded_at >= {_CUT}
)
SELECT order_number, sku, created_at, vehicle_plate,
  CASE WHEN take AND {_unknown('customer_type')} THEN r_ct ELSE customer_type END AS customer_type,
  CASE WHEN take AND {_unknown('bike_type')} THEN r_bt ELSE bike_type END AS bike_type,
  CASE WHEN take AND delivery_date IS NULL THEN r_dd ELSE delivery_date END AS delivery_date
FROM b
"""

FIND_MISSING_ORDERS_SQL = f"""
WITH k AS (SELECT *, upper({strip('order_number')}) AS order_key FROM part_usage)
SELECT order_key, count(*) AS lines, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM k WHERE uploaded_at >= {_CUT}
  AND order_key NOT IN (SELECT order_key FROM k WHERE uploaded_at < {_CUT} AND order_key IS NOT NULL)
GROUP BY order_key
"""
