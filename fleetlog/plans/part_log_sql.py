"""Check queries (DuckDB) for the part-log jobs; each restates the job's result in plain SQL."""

from __future__ import annotations

from .sql_common import ASSETS_COMPACT, SKU_TERMS, compact, strip, upper_key, whole_days

ATTACH_SKU_TERMS_SQL = f"WITH {SKU_TERMS.strip()} SELECT * FROM sku_terms"

PARSE_AMOUNTS_SQL = r"""
SELECT rule_order,
  coalesce(try_cast(regexp_replace(cost_price_text, '(?i)rp|\s|\.|,', '', 'g') AS DECIMAL(15,2)), 0) AS cost_price,
  coalesce(try_cast(regexp_replace(base_price_text, '(?i)rp|\s|\.|,', '', 'g') AS DECIMAL(15,2)), 0) AS base_price,
  coalesce(try_cast(regexp_replace(landed_price_text, '(?i)rp|\s|\.|,', '', 'g') AS DECIMAL(15,2)), 0) AS landed_price,
  coalesce(try_cast(regexp_replace(landed_price_text, '[^0-9.\-]', '', 'g') AS DECIMAL(15,2)), 0)
    AS landed_price_decimal
FROM part_catalog
"""

# Usage lines with asset, terms and age: the base of several checks.
_LINES = f"""
{ASSETS_COMPACT.strip()},
{SKU_TERMS.strip()},
lines0 AS (
  SELECT u.*, a.asset_channel, a.asset_model, a.asset_delivery_date,
         t.warranty_type AS t_type, t.covered_for AS t_covered, t.limit_per_year AS t_limit,
         t.warranty_months AS t_months, t.warranty_km AS t_km, t.landed_price AS t_landed,
         coalesce(u.delivery_date, a.asset_delivery_date) AS age_delivery_date
  FROM part_usage u
  LEFT JOIN assets_c a ON a.plate_key = {compact('u.vehicle_plate')}
  LEFT JOIN sku_terms t ON t.sku = {upper_key('u.sku')}
),
lines AS (
  SELECT *,
    CASE WHEN age_delivery_date IS NULL THEN 0 ELSE greatest(0,
      12 * (year(created_at) - year(age_delivery_date)) + (month(created_at) - month(age_delivery_date))
      - CASE WHEN day(created_at) < day(age_delivery_date) THEN 1 ELSE 0 END) END AS bulan_ke,
    CASE WHEN age_delivery_date IS NULL THEN 6 ELSE greatest(0,
      CAST(trunc((CAST(created_at AS DATE) - age_delivery_date) / 30.44) AS INTEGER)) END AS age_item
  FROM lines0
)"""

_UNITS = f"""{_LINES},
units0 AS (
  SELECT l.*, CAST(bulan_ke // 12 AS INTEGER) AS year_cycle, g.unit_index
  FROM lines l,
  LATERAL (SELECT unnest(range(1, CASE WHEN coalesce(final_quantity, quantity) IS NULL
                                        OR coalesce(final_quantity, quantity) < 1 THEN 1
                                   ELSE CAST(floor(coalesce(final_quantity, quantity)) AS INTEGER) END + 1))
           AS unit_index) g
),
units1 AS (
  SELECT *,
    CASE WHEN {upper_key('vehicle_plate')} IS NULL OR {upper_key('sku')} IS NULL THEN NULL ELSE
      row_number() OVER (PARTITION BY {upper_key('vehicle_plate')}, {upper_key('sku')} ORDER BY created_at,
        order_number NULLS FIRST, unit_index, vehicle_plate NULLS FIRST, sku NULLS FIRST, year_cycle,
        uploaded_at, item_name NULLS FIRST, erp_product_id NULLS FIRST, item_type NULLS FIRST,
        service_type NULLS FIRST, service_location_name NULLS FIRST, price_finalized_by NULLS FIRST,
        warranty NULLS FIRST, status NULLS FIRST, quantity NULLS FIRST, final_quantity NULLS FIRST,
        base_price NULLS FIRST, final_price NULLS FIRST, subtotal_price NULLS FIRST, odometer NULLS FIRST,
        bike_type NULLS FIRST, customer_type NULLS FIRST, delivery_date NULLS FIRST) END AS total_n
  FROM units0
),
units AS (
  SELECT *,
    CASE WHEN total_n IS NULL THEN NULL ELSE
      row_number() OVER (PARTITION BY {upper_key('vehicle_plate')}, {upper_key('sku')}, year_cycle
                         ORDER BY total_n) END AS yearly_n
  FROM units1
),
covered AS (
  SELECT *,
    CASE WHEN coalesce(asset_channel, nullif(upper({strip('customer_type')}), '')) = 'GEL'
         THEN 'PARTNER_USER' ELSE 'OWN_USER' END AS category,
    list_filter(list_transform(string_split(coalesce(t_covered, ''), ','), lambda x: upper(trim(x))), lambda x: x <> '')
      AS cov_list,
    ((coalesce(t_months, 0) <= 0 OR bulan_ke <= coalesce(t_months, 0))
     AND (coalesce(t_km, 0) <= 0 OR coalesce(odometer, 0) <= coalesce(t_km, 0))) AS within_terms,
    coalesce(t_type, '') AS wtype
  FROM units
),
decided AS (
  SELECT *,
    CASE
      WHEN age_delivery_date IS NULL THEN 'INVALID_WARRANTY (NO_DELIVERY_DATE)'
      WHEN len(cov_list) > 0 AND NOT list_contains(cov_list, 'BOTH')
           AND NOT list_contains(cov_list, CASE WHEN category = 'PARTNER_USER' THEN 'GEL' ELSE 'EKB' END)
        THEN 'NOT_COVERED'
      WHEN wtype = 'PACKAGE_SERVICE' THEN
        CASE WHEN within_terms AND (coalesce(t_limit, 0) <= 0 OR coalesce(yearly_n <= t_limit, false))
             THEN 'PACKAGE_SERVICE' ELSE 'NOT_COVERED' END
      WHEN wtype = 'WARRANT' THEN CASE WHEN within_terms THEN 'WARRANT' ELSE 'NOT_COVERED' END
      WHEN regexp_matches(wtype, '^INSURANCE, ?WARRANT$') THEN
        CASE WHEN within_terms THEN 'WARRANT' ELSE 'INSURANCE' END
      WHEN wtype = 'INSURANCE' THEN 'INSURANCE'
      WHEN wtype = '' OR wtype = 'NOT_COVERED' THEN 'NOT_COVERED'
      ELSE wtype END AS coverage
  FROM covered
)"""

STANDARDIZE_PART_USAGE_SQL = f"""
WITH {_LINES.strip()}
SELECT 'PART_USAGE' AS source_system, order_number, created_at,
  {upper_key('vehicle_plate')} AS vehicle_plate, {upper_key('sku')} AS sku, item_name,
  coalesce(final_quantity, quantity) AS quantity, base_price AS unit_price, final_price,
  CASE WHEN (subtotal_price IS NULL OR subtotal_price = 0) AND coalesce(final_quantity, quantity) > 0
            AND final_price > 0
       THEN CAST(coalesce(final_quantity, quantity) * final_price AS DECIMAL(15,2))
       ELSE subtotal_price END AS subtotal_price,
  coalesce(t_landed, 0) AS old_price, asset_channel AS customer_type, service_location_name, odometer,
  status, warranty
FROM lines
"""

EXPLODE_QUANTITY_SQL = """
SELECT order_number, sku, created_at, vehicle_plate, unit_index, CAST(1 AS DECIMAL(10,2)) AS quantity,
       final_price AS subtotal_price
FROM part_usage,
LATERAL (SELECT unnest(range(1, CASE WHEN coalesce(final_quantity, quantity) IS NULL
                                      OR coalesce(final_quantity, quantity) < 1 THEN 1
                                 ELSE CAST(floor(coalesce(final_quantity, quantity)) AS INTEGER) END + 1))
         AS unit_index)
"""

VEHICLE_AGE_SQL = f"""
WITH {_LINES.strip()}
SELECT order_number, sku, created_at, age_delivery_date AS delivery_date, CAST(bulan_ke AS INTEGER) AS bulan_ke,
       CAST(bulan_ke // 12 AS INTEGER) AS year_cycle, CAST(age_item AS INTEGER) AS age_item
FROM lines
"""

NUMBER_REPLACEMENTS_SQL = f"""
WITH {_UNITS.strip()}
SELECT order_number, sku, vehicle_plate, created_at, unit_index, year_cycle,
       CAST(total_n AS INTEGER) AS pergantian_ke_total, CAST(yearly_n AS INTEGER) AS pergantian_ke_yearly
FROM units
"""

WARRANTY_COVERAGE_SQL = f"""
WITH {_UNITS.strip()}
SELECT order_number, sku, vehicle_plate, created_at, unit_index, category AS customer_category,
       coverage AS warranty_coverage
FROM decided
"""

WARRANTY_CLASS_SUMMARY_SQL = f"""
WITH {_UNITS.strip()}
SELECT coverage AS warranty_coverage, count(*) AS units,
       CAST(coalesce(sum(final_price), 0) AS DECIMAL(25,2)) AS spend
FROM decided GROUP BY coverage
"""

# Order odometer: plain per-vehicle windows over all lines of the vehicle.
_ORDER_ODO = f"""
o1 AS (
  SELECT *, coalesce(max(odometer) OVER (PARTITION BY order_number), 0) AS odo1,
         {upper_key('vehicle_plate')} AS vk
  FROM ODO_INPUT
),
o2 AS (
  SELECT *, lag(created_at) OVER w AS prev_t, row_number() OVER w AS vrn
  FROM o1 WINDOW w AS (PARTITION BY vk ORDER BY created_at, order_number NULLS FIRST, sku NULLS FIRST,
                                                 delivery_date NULLS FIRST)
),
o3 AS (
  SELECT *, CASE WHEN vk IS NULL THEN NULL
                 WHEN prev_t IS NULL THEN coalesce(CASE WHEN delivery_date IS NOT NULL
                      THEN {whole_days('CAST(delivery_date AS TIMESTAMP)', 'created_at')} END, 0)
                 ELSE {whole_days('prev_t', 'created_at')} END AS step
  FROM o2
),
o4 AS (
  SELECT *, sum(step) OVER w AS s_run
  FROM o3 WINDOW w AS (PARTITION BY vk ORDER BY created_at, order_number NULLS FIRST, sku NULLS FIRST,
                       delivery_date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
o5 AS (
  SELECT *,
    last_value(CASE WHEN odo1 <> 0 THEN odo1 END IGNORE NULLS) OVER w AS anchor_v,
    last_value(CASE WHEN odo1 <> 0 THEN s_run END IGNORE NULLS) OVER w AS anchor_s
  FROM o4 WINDOW w AS (PARTITION BY vk ORDER BY created_at, order_number NULLS FIRST, sku NULLS FIRST,
                       delivery_date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
o6 AS (
  SELECT *, CAST(CASE WHEN vk IS NULL OR odo1 <> 0 THEN odo1
                      WHEN anchor_v IS NULL THEN 100 * s_run
                      ELSE anchor_v + 100 * (s_run - anchor_s) END AS BIGINT) AS odo2
  FROM o5
),
o7 AS (SELECT *, max(odo2) OVER (PARTITION BY order_number) AS order_odometer FROM o6)"""

NORMALIZE_ORDER_ODOMETER_SQL = f"""
WITH {_ORDER_ODO.strip().replace('ODO_INPUT', 'part_usage')}
SELECT order_number, sku, created_at, vehicle_plate, order_odometer AS odometer FROM o7
"""

_UNIT_LOG_TEMPLATE = f"""
WITH {_UNITS.strip()},
{_ORDER_ODO.strip().replace('ODO_INPUT', 'part_usage')}
SELECT d.order_number, d.created_at, {upper_key('d.vehicle_plate')} AS vehicle_plate,
       {upper_key('d.sku')} AS sku, d.item_name, d.service_location_name, d.asset_channel AS customer_type,
       coalesce(nullif({strip('d.asset_model')}, ''), upper({strip('d.bike_type')})) AS bike_type,
       d.unit_index, CAST(1 AS DECIMAL(10,2)) AS quantity, d.final_price, d.final_price AS subtotal_price,
       coalesce(d.t_landed, 0) AS old_price, o.order_odometer AS odometer,
       CAST(d.bulan_ke AS INTEGER) AS bulan_ke, d.year_cycle,
       CAST(d.total_n AS INTEGER) AS pergantian_ke_total, CAST(d.yearly_n AS INTEGER) AS pergantian_ke_yearly,
       d.category AS customer_category, d.coverage AS warranty_coverage EXTRA_COLUMNS
FROM decided d
LEFT JOIN (SELECT order_number, max(order_odometer) AS order_odometer FROM o7 GROUP BY order_number) o
  ON o.order_number IS NOT DISTINCT FROM d.order_number
"""

PART_UNIT_LOG_SQL = _UNIT_LOG_TEMPLATE.replace("EXTRA_COLUMNS", "")

# The unit log plus the delivery date its vehicle age was taken from.
UNIT_LOG_WITH_DELIVERY_SQL = _UNIT_LOG_TEMPLATE.replace("EXTRA_COLUMNS", ", d.age_delivery_date AS delivery_date")
