"""Check queries (DuckDB) for the dashboard analytics, with no filters applied."""

from __future__ import annotations

from .part_log_sql import PART_UNIT_LOG_SQL, STANDARDIZE_PART_USAGE_SQL, UNIT_LOG_WITH_DELIVERY_SQL
from .sql_common import normal_plate, strip

_LOG = f"unit_log AS ({PART_UNIT_LOG_SQL})"
_LOG_D = f"unit_log AS ({UNIT_LOG_WITH_DELIVERY_SQL})"

FILTER_PART_LOG_SQL = f"WITH {_LOG} SELECT order_number, sku, vehicle_plate, created_at, unit_index FROM unit_log"

HISTORY_PAGE_SQL = f"""
WITH {_LOG}, r AS (
  SELECT *, warranty_coverage AS warranty_status, count(*) OVER () AS total,
    row_number() OVER (ORDER BY created_at DESC NULLS LAST, order_number NULLS FIRST, sku NULLS FIRST,
      unit_index NULLS FIRST, vehicle_plate NULLS FIRST, item_name NULLS FIRST,
      service_location_name NULLS FIRST, final_price NULLS FIRST, warranty_coverage NULLS FIRST,
      pergantian_ke_total NULLS FIRST) AS pos
  FROM unit_log
)
SELECT pos, created_at, order_number, vehicle_plate, sku, item_name, service_location_name, final_price,
       warranty_status, pergantian_ke_total, total
FROM r WHERE pos <= 50
"""

FILTER_OPTIONS_SQL = f"""
WITH {_LOG}, opts AS (
  SELECT DISTINCT column_name, option_value FROM (
    SELECT 'vehicle_plate' AS column_name, vehicle_plate AS option_value FROM unit_log
    UNION ALL SELECT 'service_location_name', service_location_name FROM unit_log
    UNION ALL SELECT 'item_name', item_name FROM unit_log
    UNION ALL SELECT 'customer_type', customer_type FROM unit_log
    UNION ALL SELECT 'warranty_coverage', warranty_coverage FROM unit_log
    UNION ALL SELECT 'sku', sku FROM unit_log)
  WHERE option_value IS NOT NULL
)
SELECT column_name, option_value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY option_value) AS INTEGER) AS pos
FROM opts
"""

_COST = f"""{_LOG}, cost AS (
  SELECT vehicle_plate, bike_type, CAST(sum(subtotal_price) AS DECIMAL(25,2)) AS total_cost,
         min(odometer) AS min_odometer, max(odometer) AS max_odometer, count(*) AS units
  FROM unit_log WHERE odometer > 0 AND vehicle_plate IS NOT NULL AND bike_type IS NOT NULL
  GROUP BY vehicle_plate, bike_type HAVING max(odometer) - min(odometer) > 0
), cpk AS (
  SELECT *, CAST(total_cost AS DOUBLE) / CAST(max_odometer - min_odometer AS DOUBLE) AS cost_per_km FROM cost
)"""

COST_PER_KM_SQL = f"WITH {_COST} SELECT * FROM cpk"

COST_PER_KM_SUMMARY_SQL = f"""
WITH {_COST}, st AS (
  SELECT min(cost_per_km) AS lo, max(cost_per_km) AS max_value, avg(cost_per_km) AS mean,
         quantile_cont(cost_per_km, 0.5) AS median, count(*) AS n_values,
         (max(cost_per_km) - min(cost_per_km)) / 30.0 AS w
  FROM cpk
), b AS (
  SELECT CASE WHEN st.w = 0 THEN 0 ELSE least(29, CAST(floor((cost_per_km - st.lo) / st.w) AS INTEGER)) END
           AS bin_index, count(*) AS vehicles
  FROM cpk, st GROUP BY 1
)
SELECT CAST(i.bin_index AS INTEGER) AS bin_index, st.lo + i.bin_index * st.w AS bin_low,
       st.lo + i.bin_index * st.w + st.w AS bin_high, coalesce(b.vehicles, 0) AS vehicles,
       st.mean, st.median, st.max_value, st.n_values
FROM st, (SELECT unnest(range(0, 30)) AS bin_index) i LEFT JOIN b ON b.bin_index = i.bin_index
"""

TOP_VEHICLES_BY_COST_SQL = f"""
WITH {_COST}, r AS (
  SELECT *, row_number() OVER (ORDER BY cost_per_km DESC NULLS LAST, vehicle_plate NULLS FIRST,
                               bike_type NULLS FIRST) AS rank_no FROM cpk
)
SELECT CAST(rank_no AS INTEGER) AS rank_no, vehicle_plate, bike_type, cost_per_km, total_cost
FROM r WHERE rank_no <= 100
"""

COHORT_TIMELINE_SQL = f"""
WITH {_LOG}
SELECT row_number() OVER (ORDER BY vehicle_plate NULLS FIRST, sku NULLS FIRST, created_at NULLS FIRST,
         order_number NULLS FIRST, unit_index NULLS FIRST, item_name NULLS FIRST, odometer NULLS FIRST,
         warranty_coverage NULLS FIRST, pergantian_ke_total NULLS FIRST, pergantian_ke_yearly NULLS FIRST,
         customer_type NULLS FIRST) AS pos,
       vehicle_plate, sku, item_name, created_at, CAST(date_trunc('month', created_at) AS DATE) AS service_month,
       odometer, warranty_coverage, pergantian_ke_total, pergantian_ke_yearly, customer_type
FROM unit_log WHERE vehicle_plate IS NOT NULL
"""

REPLACEMENT_MATRIX_SQL = f"""
WITH {_LOG}
SELECT vehicle_plate, sku, pergantian_ke_total AS n, item_name, odometer, warranty_coverage, pergantian_ke_yearly,
       coalesce(warranty_coverage = 'PACKAGE_SERVICE' OR (pergantian_ke_total > 1 AND pergantian_ke_yearly = 1),
                false) AS flagged
FROM unit_log WHERE vehicle_plate IS NOT NULL AND sku IS NOT NULL
"""

_TIRE = f"""{_LOG_D}, tyres AS (
  SELECT * FROM unit_log WHERE coalesce(regexp_matches(item_name, '(?i)tire|ban'), false)
), filled AS (
  SELECT t.* REPLACE (
    CASE WHEN vehicle_plate IS NULL THEN customer_type ELSE coalesce(customer_type,
      first_value(customer_type IGNORE NULLS) OVER wv) END AS customer_type,
    CASE WHEN vehicle_plate IS NULL THEN delivery_date ELSE coalesce(delivery_date,
      first_value(delivery_date IGNORE NULLS) OVER wd) END AS delivery_date)
  FROM tyres t
  WINDOW wv AS (PARTITION BY vehicle_plate ORDER BY created_at DESC, order_number DESC NULLS LAST,
                unit_index DESC, customer_type DESC NULLS LAST
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
         wd AS (PARTITION BY vehicle_plate ORDER BY created_at DESC, order_number DESC NULLS LAST,
                unit_index DESC, delivery_date DESC NULLS LAST
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), lagged AS (
  SELECT *, coalesce(odometer, 0) AS odo,
    CASE WHEN pergantian_ke_total IS NULL THEN NULL ELSE lag(created_at) OVER w END AS prev_t,
    CASE WHEN pergantian_ke_total IS NULL THEN NULL ELSE lag(coalesce(odometer, 0)) OVER w END AS prev_odo
  FROM filled WINDOW w AS (PARTITION BY vehicle_plate, sku ORDER BY pergantian_ke_total)
), life AS (
  SELECT vehicle_plate, sku, created_at, unit_index, pergantian_ke_total,
    greatest(coalesce(round_even(floor((epoch_us(created_at)
      - epoch_us(coalesce(prev_t, CAST(delivery_date AS TIMESTAMP)))) / 86400000000.0) / 30.44, 1), 0.0), 0.0)
      AS months,
    CAST(greatest(odo - coalesce(prev_odo, 0), 0) AS BIGINT) AS km, final_price,
    CASE WHEN customer_type = 'GEL' THEN 'GEL' ELSE 'NON-GEL' END AS category
  FROM lagged
)"""

TIRE_LIFE_SQL = f"WITH {_TIRE} SELECT * FROM life"

TIRE_COHORT_SQL = f"""
WITH {_TIRE}, g AS (
  SELECT *, CASE WHEN pergantian_ke_total > 5 THEN '6+' ELSE CAST(pergantian_ke_total AS VARCHAR) END
           AS replacement_group
  FROM life
)
SELECT replacement_group, CASE WHEN grouping(category) = 1 THEN 'ALL' ELSE category END AS category,
       count(*) AS units, avg(months) AS mean_months, avg(km) AS mean_km,
       CAST(avg(final_price) AS DOUBLE) AS mean_price
FROM g GROUP BY GROUPING SETS ((replacement_group, category), (replacement_group))
"""

FLEET_SUMMARY_SQL = f"""
WITH std AS ({STANDARDIZE_PART_USAGE_SQL}),
v AS (
  SELECT norm_plate, coalesce(model, 'UNKNOWN') AS model,
         coalesce(upper({strip('unit_status')}) = 'ACTIVE', false) AS active
  FROM (SELECT *, row_number() OVER (PARTITION BY norm_plate ORDER BY source_row) AS rn
        FROM (SELECT *, {normal_plate('plate_text')} AS norm_plate FROM fleet_assets) WHERE norm_plate IS NOT NULL)
  WHERE rn = 1
), c AS (
  SELECT {normal_plate('vehicle_plate')} AS norm_plate, sum(subtotal_price) AS cost FROM std
  WHERE {normal_plate('vehicle_plate')} IS NOT NULL GROUP BY 1
), vc AS (
  SELECT v.*, CAST(coalesce(c.cost, 0) AS DOUBLE) AS cost FROM v LEFT JOIN c USING (norm_plate)
)
SELECT CASE WHEN grouping(model) = 1 THEN 'ALL' ELSE model END AS model, count(*) AS vehicles,
       avg(CAST(active AS DOUBLE)) AS active_share, avg(cost) AS mean_cost,
       quantile_cont(cost, 0.25) AS cost_p25, quantile_cont(cost, 0.5) AS cost_p50,
       quantile_cont(cost, 0.75) AS cost_p75
FROM vc GROUP BY ROLLUP (model)
"""

ROADSIDE_SUMMARY_SQL = """
WITH r AS (
  SELECT CAST(called_at AS DATE) AS call_day,
         CASE WHEN arrived_at IS NOT NULL THEN (epoch_us(arrived_at) - epoch_us(called_at)) / 60000000.0 END AS m,
         rating
  FROM roadside_calls
)
SELECT call_day, count(*) AS incidents, count(m) AS responded, avg(m) AS mean_response_min,
       count(CASE WHEN m <= 30 THEN 1 END) AS within_target, avg(rating) AS mean_rating
FROM r GROUP BY ROLLUP (call_day)
"""
