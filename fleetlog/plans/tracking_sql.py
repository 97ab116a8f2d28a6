"""Check queries (DuckDB) for the tracking jobs."""

from __future__ import annotations

from .part_log_sql import _UNITS
from .sql_common import strip

_STATE = f"""
ch AS (
  SELECT {strip('order_number')} AS order_number, {strip('sku')} AS sku, {strip('vehicle_plate')} AS vehicle_plate,
         is_primed, changed_at, changed_by, notes,
         CASE WHEN is_primed IS NULL THEN 0 WHEN NOT is_primed THEN 1 ELSE 2 END AS pr
  FROM tracking_updates
), ordered AS (
  SELECT *,
    last_value(is_primed IGNORE NULLS) OVER w AS last_primed,
    last_value(CASE WHEN is_primed THEN changed_at END IGNORE NULLS) OVER w AS true_at,
    last_value(CASE WHEN is_primed THEN struct_pack(b := changed_by) END IGNORE NULLS) OVER w AS true_by,
    last_value(notes IGNORE NULLS) OVER w AS last_notes,
    min(changed_at) OVER w AS first_at, max(changed_at) OVER w AS last_at,
    row_number() OVER (PARTITION BY order_number, sku, vehicle_plate ORDER BY changed_at DESC, pr DESC,
                       changed_by DESC NULLS LAST, notes DESC NULLS LAST) AS rn
  FROM ch
  WINDOW w AS (PARTITION BY order_number, sku, vehicle_plate ORDER BY changed_at, pr, changed_by NULLS FIRST,
               notes NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), state AS (
  SELECT order_number, sku, vehicle_plate, coalesce(last_primed, false) AS is_primed,
         CASE WHEN coalesce(last_primed, false) THEN true_at END AS primed_at,
         CASE WHEN coalesce(last_primed, false) THEN true_by.b END AS primed_by,
         last_notes AS notes, first_at AS created_at, last_at AS updated_at
  FROM ordered WHERE rn = 1
)"""

TRACKING_STATE_UPSERT_SQL = f"WITH {_STATE.strip()} SELECT * FROM state"

TRACKING_STATS_SQL = f"""
WITH {_STATE.strip()}
SELECT count(*) AS total, count(CASE WHEN is_primed THEN 1 END) AS primed,
       count(*) - count(CASE WHEN is_primed THEN 1 END) AS pending
FROM state
"""

LIST_TRACKED_SQL = f"""
WITH {_STATE.strip()}
SELECT CAST(row_number() OVER (ORDER BY primed_at DESC NULLS LAST, updated_at DESC, order_number NULLS FIRST,
         sku NULLS FIRST, vehicle_plate NULLS FIRST) AS INTEGER) AS rank_no,
       order_number, sku, vehicle_plate, is_primed, primed_at
FROM state
"""

MANUAL_INPUT_QUEUE_SQL = f"""
WITH {_UNITS.strip()}, {_STATE.strip()},
q AS (
  SELECT {strip('order_number')} AS order_number, {strip('sku')} AS sku, {strip('vehicle_plate')} AS vehicle_plate,
         created_at
  FROM decided
  WHERE coalesce(asset_channel, upper({strip('customer_type')})) = 'GEL' AND coverage = 'NOT_COVERED'
    AND service_location_name IS NOT NULL
    AND NOT contains(lower(service_location_name), 'fleet partner')
    AND (contains(lower(service_location_name), 'pool cendana') OR contains(lower(service_location_name), 'pool merbau')
         OR contains(lower(service_location_name), 'pool kenari timur')
         OR contains(lower(service_location_name), 'workshop damar')
         OR contains(lower(service_location_name), 'workshop jati raya'))
), g AS (
  SELECT order_number, sku, vehicle_plate, min(created_at) AS first_created_at, count(*) AS units
  FROM q GROUP BY ALL
)
SELECT g.*, coalesce(s.is_primed, false) AS is_primed
FROM g LEFT JOIN state s ON s.order_number IS NOT DISTINCT FROM g.order_number AND s.sku IS NOT DISTINCT FROM g.sku
  AND s.vehicle_plate IS NOT DISTINCT FROM g.vehicle_plate
"""
