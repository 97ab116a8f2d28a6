"""Check queries (DuckDB) for the work-order jobs that plain SQL can state."""

from __future__ import annotations

from .sql_common import WS, normal_plate, strip


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {strip(x)} = '' OR lower({strip(x)}) IN ('nan', 'none', 'null', 'nat', '<na>'))"


def _b(x: str) -> str:
    return f"CASE WHEN {_blank(x)} THEN NULL ELSE {x} END"


CONFORM_SERVICE_FORMS_SQL = f"""
SELECT source_row, form_code AS data_source, {_b('submitted_at')} AS created_text,
  {_b('service_date')} AS completed_text, coalesce({_b('plate_text')}, {_b('plate_alt_text')}) AS plate,
  coalesce({_b('odometer_text')}, '0') AS odometer_text, {_b('mechanic_text')} AS completed_by,
  CASE WHEN form_code IN ('S1', 'S2', 'S3') THEN {_b('service_type_text')}
       WHEN form_code = 'S4' THEN 'Official Partner Service'
       WHEN form_code IN ('S5', 'S6') THEN 'Repo Maintenance'
       WHEN form_code IN ('S7', 'S8') THEN 'Walk-In Maintenance' END AS service_type,
  {_b('complaint_text')} AS customer_problems,
  CASE WHEN form_code IN ('S1', 'S2', 'S3') THEN {_b('location_text')}
       WHEN form_code = 'S4' THEN {_b('workshop_text')}
       WHEN form_code = 'S5' THEN 'Workshop Damar' WHEN form_code = 'S6' THEN 'Pool Merbau'
       WHEN form_code = 'S7' THEN 'Pool Kenari Timur' WHEN form_code = 'S8' THEN 'Workshop Jati Raya' END AS location,
  {_b('driver_name')} AS customer_name, {_b('driver_category_text')} AS driver_category,
  {_b('action_text')} AS action_description, {_b('price_text')} AS price_text, 'COMPLETED' AS order_status,
  {_b('request_status')} AS request_status, part_cells
FROM service_forms
"""

FILTER_COMPLETED_REQUESTS_SQL = f"""
SELECT source_row, form_code FROM service_forms
WHERE form_code IS DISTINCT FROM 'S4'
   OR (coalesce(contains(lower(request_status), 'completed'), false)
       AND NOT (workshop_text IS NULL OR {strip('workshop_text')} = ''))
"""

_ISO = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
_SLASH = r"^\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?$"
_MON = r"^\d{1,2} [A-Za-z]{3} \d{4}$"


def _parse(col: str, alias: str) -> str:
    s = strip(col)
    return f"""
  CASE WHEN regexp_matches({s}, '{_ISO}') THEN try_strptime({s}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END
    AS {alias}_iso,
  CASE WHEN regexp_matches({s}, '{_SLASH}') THEN
    try_strptime({s}, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) END AS {alias}_df,
  CASE WHEN regexp_matches({s}, '{_SLASH}') THEN
    try_strptime({s}, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y']) END AS {alias}_mf,
  coalesce(regexp_matches({s}, '{_SLASH}'), false) AS {alias}_slash,
  CASE WHEN regexp_matches({s}, '{_MON}') THEN try_strptime({s}, '%d %b %Y') END AS {alias}_mon"""


_TIMES = f"""
p AS (SELECT source_row, form_code, {_parse('submitted_at', 'c')}, {_parse('service_date', 'k')} FROM service_forms),
st AS (
  SELECT form_code,
    count(CASE WHEN c_slash AND c_df IS NULL THEN 1 END) > 0.3 * count(CASE WHEN c_slash THEN 1 END)
      AND count(CASE WHEN c_slash AND c_mf IS NULL THEN 1 END) < count(CASE WHEN c_slash AND c_df IS NULL THEN 1 END)
      AS c_month_first,
    count(CASE WHEN k_slash AND k_df IS NULL THEN 1 END) > 0.3 * count(CASE WHEN k_slash THEN 1 END)
      AND count(CASE WHEN k_slash AND k_mf IS NULL THEN 1 END) < count(CASE WHEN k_slash AND k_df IS NULL THEN 1 END)
      AS k_month_first
  FROM p GROUP BY form_code
),
times AS (
  SELECT p.source_row, p.form_code,
    CAST(coalesce(c_iso, CASE WHEN st.c_month_first THEN c_mf ELSE c_df END, c_mon) AS TIMESTAMP) AS created_at,
    CAST(coalesce(k_iso, CASE WHEN st.k_month_first THEN k_mf ELSE k_df END, k_mon) AS TIMESTAMP) AS completed_at
  FROM p LEFT JOIN st ON st.form_code IS NOT DISTINCT FROM p.form_code
)"""

PARSE_MIXED_DATES_SQL = f"WITH {_TIMES.strip()} SELECT source_row, created_at, completed_at FROM times"

PROCESSING_WINDOW_SQL = f"""
WITH {_TIMES.strip()},
pt AS (
  SELECT source_row, CASE WHEN form_code = 'S4' AND completed_at IS NOT NULL THEN completed_at ELSE created_at END
    AS processing_time
  FROM times
)
SELECT source_row, processing_time FROM pt
WHERE processing_time IS NOT NULL
  AND processing_time >= (SELECT max(processing_time) FROM pt) - INTERVAL 2 DAY
  AND processing_time <= (SELECT max(processing_time) FROM pt)
"""

PARSE_ODOMETERS_SQL = r"""
SELECT source_row, coalesce(try_cast(nullif(regexp_replace(odometer_text, '[^0-9]', '', 'g'), '') AS BIGINT), 0)
  AS odometer
FROM service_forms
"""

NORMALIZE_PRICES_SQL = r"""
WITH v AS (
  SELECT source_row,
    coalesce(try_cast(nullif(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT), 0)
      * CASE WHEN contains(lower(price_text), 'k') THEN 1000 ELSE 1 END AS v
  FROM service_forms
)
SELECT source_row, CAST(CASE WHEN v BETWEEN 1 AND 999 THEN v * 1000 WHEN v BETWEEN 1000 AND 9999 THEN v * 10
                             ELSE v END AS BIGINT) AS total_price
FROM v
"""

_PARTS = f"""
pieces AS (
  SELECT source_row, list_filter(list_transform(flatten(list_transform(list_filter(part_cells,
    lambda x: x IS NOT NULL), lambda x: string_split(x, ','))), lambda x: {strip('x')}), lambda x: x <> '') AS p
  FROM service_forms
), uniq AS (
  SELECT source_row, list_filter(p, lambda x, i: list_position(list_transform(p, lambda y: lower(y)), lower(x)) = i)
    AS u
  FROM pieces
), lists AS (
  SELECT source_row, CASE WHEN len(u) > 0 THEN array_to_string(u, ', ') END AS part_list FROM uniq
)"""

COMBINE_PART_COLUMNS_SQL = f"WITH {_PARTS.strip()} SELECT source_row, part_list FROM lists"

EXPLODE_ITEMS_SQL = f"""
WITH {_PARTS.strip()},
items AS (
  SELECT source_row, list_filter(list_transform(
    regexp_split_to_array(part_list, ',|\\n|•|\\s+(?i:dan)\\s+|\\s+&\\s+|\\s+/\\s+'), lambda x: {strip('x')}),
    lambda x: x <> '' AND lower(x) NOT IN ('nan', 'none')) AS it
  FROM lists WHERE part_list IS NOT NULL
)
SELECT source_row, CAST(unnest(range(0, len(it))) AS INTEGER) AS item_pos, unnest(it) AS item_text
FROM items WHERE len(it) > 0
"""

NORMALIZE_PLATES_SQL = f"""
SELECT 'service_forms' AS side, source_row, {normal_plate('coalesce(plate_text, plate_alt_text)')} AS plate
FROM service_forms
UNION ALL
SELECT 'fleet_assets', source_row, {normal_plate('plate_text')} FROM fleet_assets
"""

_SERVICE_CLASS = """CASE
  WHEN x IS NULL THEN 'Repo Maintenance'
  WHEN x IN ('Periodic Check', 'Periodic Check, Rider Drop-In', 'Scheduled Service') THEN 'Regular'
  WHEN x IN ('Rider Drop-In (Problem)', 'Unit Paused', 'QC Rejected') THEN 'Urgent'
  WHEN x IN ('Field Visit (CS)', 'Roadside Tow', 'Recall Campaign') THEN 'Storing'
  WHEN x IN ('Repossession', 'Repo', 'Repo Maintenance') THEN 'Repo Maintenance'
  WHEN x IN ('Walk In', 'Offboarding Return', 'Broken Unit', 'Walk-In Maintenance') THEN 'Walk-In Maintenance'
  WHEN x IN ('Partner Service', 'Official Partner Service') THEN 'Official Partner Service'
  ELSE x END"""

MAP_SERVICE_TYPES_SQL = f"""
WITH c AS ({CONFORM_SERVICE_FORMS_SQL})
SELECT source_row, {_SERVICE_CLASS.replace('x', 'service_type')} AS service_class FROM c
"""

NORMALIZE_LABELS_SQL = f"""
WITH m AS ({MAP_SERVICE_TYPES_SQL}),
s AS (
  SELECT source_row, trim(regexp_replace(regexp_replace(lower(service_class), '[\\s,/\\-]+', ' ', 'g'),
                                        '[^a-z0-9 ]', '', 'g')) AS t
  FROM m
)
SELECT source_row, nullif(regexp_replace(t, ' +', '_', 'g'), '') AS service_code FROM s
"""

CLASSIFY_DRIVER_CATEGORY_SQL = f"""
WITH s AS (SELECT source_row, {strip('driver_category_text')} AS t FROM service_forms)
SELECT source_row, CASE
  WHEN t IS NULL OR t = '' THEN NULL
  WHEN contains(lower(t), 'b2c') THEN 'B2C'
  WHEN contains(lower(t), 'ride partner a') THEN 'Ride Partner A'
  WHEN contains(lower(t), 'ride partner b') THEN 'Ride Partner B'
  WHEN contains(lower(t), 'courier') THEN 'Courier'
  WHEN contains(lower(t), 'delivery') THEN 'Delivery'
  ELSE t END AS driver_category
FROM s
"""

FORMAT_ISO_TIMESTAMPS_SQL = f"""
WITH {_TIMES.strip()}
SELECT source_row, strftime(created_at, '%Y-%m-%dT%H:%M:%S.%g') || '+07:00' AS created_text,
       strftime(completed_at, '%Y-%m-%dT%H:%M:%S.%g') || '+07:00' AS completed_text
FROM times
"""

DERIVE_CUSTOMER_FLAGS_SQL = f"""
WITH a AS (SELECT source_row, nullif(upper({strip('rental_channel')}), '') AS t FROM fleet_assets)
SELECT source_row, CASE WHEN t = 'EKB' THEN 'OWN_USER' ELSE 'PARTNER_USER' END AS convert_customer_type,
  CASE WHEN t IS NULL OR t = 'EKB' THEN NULL WHEN t = 'GEL' THEN 'GRAB' ELSE t END AS partner_name,
  CASE WHEN t = 'GEL' THEN 'PARTNER_USER' ELSE 'OWN_USER' END AS customer_category
FROM a
"""

_ENRICHED = f"""
an AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY np ORDER BY source_row DESC) AS rn
    FROM (SELECT *, {normal_plate('plate_text')} AS np FROM fleet_assets) WHERE np IS NOT NULL)
  WHERE rn = 1
), enriched AS (
  SELECT f.source_row, f.np AS plate, a.vin, a.engine_no, a.color, a.model,
         nullif({strip('a.rental_channel')}, '') AS customer_type, a.np IS NOT NULL AS matched
  FROM (SELECT source_row, {normal_plate('coalesce(plate_text, plate_alt_text)')} AS np FROM service_forms) f
  LEFT JOIN an a ON a.np = f.np
)"""

ENRICH_BY_PLATE_SQL = f"WITH {_ENRICHED.strip()} SELECT * FROM enriched"

_READINGS = f"""{_TIMES.strip()}, {_ENRICHED.strip()},
r0 AS (
  SELECT f.source_row, e.plate, e.vin, t.created_at,
    coalesce(try_cast(nullif(regexp_replace(f.odometer_text, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS raw
  FROM service_forms f JOIN enriched e USING (source_row) JOIN times t USING (source_row)
), r1 AS (
  SELECT *, CASE WHEN plate IS NULL OR created_at IS NULL THEN NULL ELSE
    last_value(CASE WHEN raw > 0 THEN {{'t': created_at, 'v': raw}} END IGNORE NULLS) OVER (
      PARTITION BY plate, created_at IS NULL ORDER BY created_at, source_row
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS lp
  FROM r0
), readings AS (
  SELECT *, CAST(CASE WHEN raw = 0 AND lp IS NOT NULL
    THEN lp.v + 100 * floor((epoch_us(created_at) - epoch_us(lp.t)) / 86400000000.0) ELSE raw END AS BIGINT)
    AS stage1
  FROM r1
)"""

ESTIMATE_ZERO_ODOMETER_SQL = f"WITH {_READINGS} SELECT source_row, stage1 AS odometer FROM readings"

FLAG_ODOMETER_ANOMALIES_SQL = f"""
WITH {_READINGS},
l AS (
  SELECT *, lag(created_at) OVER w AS pt, lag(stage1) OVER w AS pr
  FROM readings WHERE vin IS NOT NULL AND created_at IS NOT NULL
  WINDOW w AS (PARTITION BY vin ORDER BY created_at, source_row)
), g AS (
  SELECT *, CASE WHEN pt IS NOT NULL THEN (epoch_us(created_at) - epoch_us(pt)) / 86400000000.0 END AS delta_days,
         CASE WHEN pt IS NOT NULL THEN CAST(stage1 - pr AS DOUBLE) END AS delta_odo
  FROM l
), k AS (
  SELECT *, CASE WHEN delta_days IS NOT NULL AND delta_odo IS NOT NULL AND delta_days <> 0
                 THEN delta_odo / delta_days END AS km_per_day
  FROM g
), a AS (
  SELECT *, CASE WHEN pt IS NULL THEN false ELSE coalesce(delta_odo < 0 OR km_per_day > 600
                 OR (delta_days = 0 AND delta_odo > 0), false) END AS is_anomaly
  FROM k
)
SELECT source_row, vin, delta_days, delta_odo, km_per_day, is_anomaly,
       is_anomaly OR stage1 IS NULL OR (stage1 = 0 AND pt IS NOT NULL) AS needs_impute
FROM a
"""

FLAG_IQR_OUTLIERS_SQL = f"""
WITH {_READINGS},
q AS (
  SELECT vin, count(stage1) AS n, quantile_cont(stage1, 0.25) AS p25, quantile_cont(stage1, 0.75) AS p75
  FROM readings WHERE vin IS NOT NULL AND stage1 IS NOT NULL GROUP BY vin
)
SELECT r.source_row, r.vin, coalesce(q.n >= 4 AND q.p75 - q.p25 > 0
  AND (r.stage1 < q.p25 - 3 * (q.p75 - q.p25) OR r.stage1 > q.p75 + 3 * (q.p75 - q.p25)), false) AS is_outlier
FROM readings r LEFT JOIN q USING (vin) WHERE r.vin IS NOT NULL
"""

COMPLAINT_DICTIONARY_SQL = """
WITH t AS (
  SELECT DISTINCT * FROM complaint_terms
  WHERE raw_phrase IS NOT NULL AND part IS NOT NULL AND problem IS NOT NULL AND label IS NOT NULL
    AND section IS NOT NULL
), g AS (
  SELECT label, section, arg_min(part, raw_phrase) AS part, arg_min(problem, raw_phrase) AS problem,
         list_sort(list(DISTINCT raw_phrase)) AS phrases
  FROM t GROUP BY label, section
), n AS (
  SELECT *, upper(left(trim(part), 1)) || lower(substr(trim(part), 2)) AS pp,
         replace(upper(left(trim(problem), 1)) || lower(substr(trim(problem), 2)), 'Aus(twi)', 'Aus/TWI') AS mm,
         lower(trim(section)) AS s
  FROM g
)
SELECT label, section, part, problem, phrases,
  CASE WHEN s = 'neutral' THEN pp || ' ' || mm
       WHEN s = 'front' THEN pp || ' Depan ' || mm
       WHEN s = 'rear' THEN pp || ' Belakang ' || mm
       WHEN s IN ('rear/front', 'left/right', 'all') THEN 'Semua ' || pp || ' ' || mm
       ELSE array_to_string(list_transform(string_split(label, '_'),
              lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') END AS problem_name
FROM n
"""

SPLIT_COMPLAINTS_SQL = f"""
SELECT source_row, coalesce(list_filter(list_transform(regexp_split_to_array(
    regexp_replace(lower(complaint_text), '[^a-z0-9,\\s]', '', 'g'), ',\\s*|\\n|\\s+dan\\s+'),
    lambda x: {strip('x')}), lambda x: x <> ''), []) AS phrases
FROM service_forms
"""
