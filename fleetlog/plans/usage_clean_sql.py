"""Check queries (DuckDB) for the usage cleaning jobs."""

from __future__ import annotations

from .sql_common import strip, upper_key

DEDUP_BY_PRIORITY_SQL = f"""
WITH k AS (
  SELECT *, coalesce({upper_key('vehicle_plate')}, '') AS plate_key, coalesce({upper_key('sku')}, '') AS sku_key,
         coalesce({upper_key('service_location_name')}, '') AS location_key,
         CAST(created_at AS DATE) AS service_day,
         coalesce(starts_with(upper({strip('order_number')}), 'WO-'), false) AS is_wo
  FROM part_usage
), r AS (
  SELECT *, row_number() OVER (PARTITION BY plate_key, sku_key, service_day, location_key
    ORDER BY is_wo DESC, created_at NULLS FIRST, order_number NULLS FIRST, uploaded_at NULLS FIRST,
             quantity NULLS FIRST, final_price NULLS FIRST) AS rn
  FROM k
)
SELECT plate_key, sku_key, service_day, location_key, order_number, created_at, uploaded_at, quantity, final_price
FROM r WHERE rn = 1
"""

EXCLUDE_TEST_PLATES_SQL = f"""
SELECT order_number, sku, created_at, vehicle_plate FROM part_usage
WHERE vehicle_plate IS NULL OR {upper_key('vehicle_plate')} NOT IN ('B 1 XX', 'B 9999 QA', 'EL 1234 T')
"""

OVERRIDE_CUSTOMER_TYPE_SQL = f"""
SELECT order_number, sku, created_at, vehicle_plate,
  CASE WHEN starts_with({upper_key('vehicle_plate')}, 'L ') AND {upper_key('bike_type')} = 'H1' THEN 'GEL'
       ELSE nullif(upper({strip('customer_type')}), '') END AS customer_type
FROM part_usage
"""

FILL_WITHIN_VEHICLE_SQL = f"""
WITH b AS (
  SELECT *, {upper_key('vehicle_plate')} AS vk,
    CASE WHEN bike_type IS NULL OR {strip('bike_type')} = '' THEN NULL ELSE bike_type END AS hb,
    CASE WHEN customer_type IS NULL OR {strip('customer_type')} = '' THEN NULL ELSE customer_type END AS hc,
    delivery_date AS hd
  FROM part_usage
), f AS (
  SELECT *,
    last_value(hb IGNORE NULLS) OVER wu AS pb, first_value(hb IGNORE NULLS) OVER wf AS nb,
    last_value(hc IGNORE NULLS) OVER wu AS pc, first_value(hc IGNORE NULLS) OVER wf AS nc,
    last_value(hd IGNORE NULLS) OVER wu AS pd, first_value(hd IGNORE NULLS) OVER wf AS nd
  FROM b
  WINDOW w AS (PARTITION BY vk ORDER BY created_at, order_number NULLS FIRST, sku NULLS FIRST,
               uploaded_at NULLS FIRST, bike_type NULLS FIRST, customer_type NULLS FIRST,
               delivery_date NULLS FIRST),
         wu AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wf AS (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT order_number, sku, created_at, vehicle_plate,
  CASE WHEN vk IS NULL THEN bike_type ELSE coalesce(hb, pb, nb) END AS bike_type,
  CASE WHEN vk IS NULL THEN customer_type ELSE coalesce(hc, pc, nc) END AS customer_type,
  CASE WHEN vk IS NULL THEN delivery_date ELSE coalesce(hd, pd, nd) END AS delivery_date
FROM f
"""

CLASSIFY_LOCATION_SQL = """
SELECT service_location_name,
  CASE WHEN contains(lower(service_location_name), 'fleet partner') THEN 'B2B Repair'
       WHEN contains(lower(service_location_name), 'pool cendana') OR contains(lower(service_location_name), 'pool merbau')
         OR contains(lower(service_location_name), 'pool kenari timur')
         OR contains(lower(service_location_name), 'workshop damar')
         OR contains(lower(service_location_name), 'workshop jati raya') THEN 'Internal Repair'
       ELSE 'Official Partner' END AS location_class
FROM (SELECT DISTINCT service_location_name FROM part_usage WHERE service_location_name IS NOT NULL)
"""

SPLIT_INVALID_ROWS_SQL = f"""
WITH r AS (
  SELECT order_number, sku, created_at, list_filter([
    CASE WHEN order_number IS NULL OR {strip('order_number')} = '' THEN 'order_number_missing' END,
    CASE WHEN created_at IS NULL THEN 'created_at_missing' END,
    CASE WHEN length({strip('vehicle_plate')}) > 50 THEN 'plate_too_long' END,
    CASE WHEN length({strip('sku')}) > 50 THEN 'sku_too_long' END,
    CASE WHEN length({strip('item_name')}) > 255 THEN 'item_name_too_long' END,
    CASE WHEN coalesce(base_price < 0 OR final_price < 0 OR subtotal_price < 0, false) THEN 'price_negative' END,
    CASE WHEN coalesce(quantity < 0 OR final_quantity < 0, false) THEN 'quantity_out_of_range' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM part_usage
)
SELECT order_number, sku, created_at, reasons, len(reasons) = 0 AS valid FROM r
"""
