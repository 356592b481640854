"""Reference SQL (DuckDB dialect) for the source-level jobs."""

_F_REC = """
WITH f_rec AS (
  SELECT isn, nullif(trim(fine_no), '') AS fine_no, nullif(trim(plate_no), '') AS plate_no, offence_date,
         nullif(trim(location), '') AS location, amount, nullif(trim(status), '') AS status,
         nullif(trim(offender_id), '') AS offender_id, offence_codes, payments
  FROM (SELECT DISTINCT * FROM fine_src)
)
"""

_VALID_DATE = ("CASE WHEN {c} BETWEEN 10000101 AND 99991231 "
               "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")

VEHICLE_CONTRACT_ROWS_SQL = """
SELECT isn, nullif(trim(reg_num), '') AS plate_no, nullif(trim(personnel_id), '') AS personnel_id,
       nullif(trim(car_details.make), '') AS make, nullif(trim(car_details.model), '') AS model,
       nullif(trim(car_details.color), '') AS color, year AS year_built, nullif(trim(vin), '') AS vin,
       nullif(trim(veh_type), '') AS veh_type, nullif(trim(fuel_desc), '') AS fuel_desc
FROM (SELECT DISTINCT * FROM vehicle_src)
"""

FINE_CONTRACT_ROWS_SQL = _F_REC + """
SELECT isn, fine_no, plate_no, CASE WHEN offence_date IS NOT NULL THEN printf('%08d', offence_date) END AS offence_yyyymmdd,
       location, CAST(amount AS VARCHAR) AS amount, status, offender_id AS offender_national_id
FROM f_rec
"""

FLATTEN_OFFENCE_CODES_SQL = _F_REC + """
SELECT f.isn AS parent_key, CAST(i AS INTEGER) AS occurrence_index, nullif(trim(f.offence_codes[i]), '') AS offence_code
FROM f_rec f, range(1, len(f.offence_codes) + 1) r(i)
"""

FLATTEN_PAYMENTS_SQL = _F_REC + """
SELECT f.isn AS parent_key, CAST(i AS INTEGER) AS occurrence_index,
       CASE WHEN f.payments[i].pay_date IS NOT NULL THEN printf('%08d', f.payments[i].pay_date) END AS paid_yyyymmdd,
       f.payments[i].pay_amt AS paid_amount, nullif(trim(f.payments[i].pay_meth), '') AS payment_method
FROM f_rec f, range(1, len(f.payments) + 1) r(i)
"""

OFFENCE_OVERFLOW_SQL = _F_REC + """
SELECT f.isn AS parent_key, f.fine_no, CAST(i AS INTEGER) AS occurrence_index,
       nullif(trim(f.offence_codes[i]), '') AS offence_code
FROM f_rec f, range(11, len(f.offence_codes) + 1) r(i)
"""

CLASSIFY_FUEL_TEXT_SQL = """
SELECT fuel_desc, letters,
  CASE
    WHEN letters LIKE '%PLUG%' OR letters LIKE '%PHEV%' THEN 'PHEV'
    WHEN letters LIKE '%HYB%' OR letters LIKE '%HEV%' THEN 'HEV'
    WHEN letters LIKE '%ELEC%' OR letters LIKE '%BATTERY%' OR letters = 'EV' THEN 'EV'
    WHEN letters LIKE '%PETROL%' OR letters LIKE '%GASOLINE%' OR letters LIKE '%BENZIN%' THEN 'PETROL'
  END AS class
FROM (SELECT fuel_desc, regexp_replace(upper(coalesce(fuel_desc, '')), '[^A-Z]', '', 'g') AS letters
      FROM (SELECT DISTINCT fuel_desc FROM vehicle_src))
"""

VEHICLE_TYPE_LOOKUP_SQL = """
SELECT r.isn, r.source_type, coalesce(m.type_code, 'UN') AS type_code
FROM (SELECT DISTINCT isn, nullif(trim(veh_type), '') AS source_type FROM vehicle_src) r
LEFT JOIN vehicle_type_map m ON m.source_type = r.source_type
"""

VIN_RULE_MATCH_SQL = """
WITH b AS (SELECT DISTINCT substring(nullif(trim(vin), ''), 1, 17) AS base_vin FROM vehicle_src
           WHERE nullif(trim(vin), '') IS NOT NULL),
hits AS (
  SELECT b.base_vin, r.rule_id, r.powertrain_code,
         row_number() OVER (PARTITION BY b.base_vin ORDER BY r.priority, r.rule_id) AS rn
  FROM b JOIN vin_powertrain_rule r ON b.base_vin LIKE r.vin_pattern
)
SELECT b.base_vin, h.rule_id, h.powertrain_code FROM b LEFT JOIN hits h ON h.base_vin = b.base_vin AND h.rn = 1
"""

REGISTRATION_NUMBERING_SQL = """
SELECT isn, substring(vin, 1, 17) AS base_vin,
       CAST(row_number() OVER (PARTITION BY substring(vin, 1, 17) ORDER BY vin, isn) AS INTEGER) AS seq
FROM (SELECT DISTINCT isn, nullif(trim(vin), '') AS vin FROM vehicle_src) WHERE vin IS NOT NULL
"""

RULE_DEFAULTS_SQL = "SELECT rule_id, coalesce(priority, 100) AS priority FROM vin_powertrain_rule"

CODE_DECODING_SQL = _F_REC + """
, uses AS (
  SELECT domain, code, count(*) AS uses FROM (
    SELECT 'FINE_STATUS' AS domain, status AS code FROM f_rec
    UNION ALL
    SELECT 'OFFENCE', nullif(trim(f.offence_codes[i]), '') FROM f_rec f, range(1, len(f.offence_codes) + 1) r(i)
    UNION ALL
    SELECT 'PAY_METHOD', nullif(trim(f.payments[i].pay_meth), '') FROM f_rec f, range(1, len(f.payments) + 1) r(i)
  ) GROUP BY domain, code
)
SELECT u.domain, u.code, coalesce(c.description, 'Unknown') AS description, u.uses
FROM uses u LEFT JOIN code_lookup c ON c.domain = u.domain AND c.code = u.code
"""

INVALID_DATES_SQL = _F_REC + """
SELECT * FROM (
  SELECT isn AS source_isn, 0 AS occurrence_index, offence_date AS raw FROM f_rec
  UNION ALL
  SELECT f.isn, CAST(i AS INTEGER), f.payments[i].pay_date FROM f_rec f, range(1, len(f.payments) + 1) r(i)
) WHERE raw IS NOT NULL AND (""" + _VALID_DATE.format(c="raw") + """) IS NULL
"""

MONTHLY_FINE_TOTALS_SQL = _F_REC + """
SELECT CAST(date_trunc('month', """ + _VALID_DATE.format(c="offence_date") + """) AS DATE) AS month, status AS status_code,
       count(*) AS fines, CAST(coalesce(sum(amount), 0) AS DECIMAL(19,2)) AS fined
FROM f_rec GROUP BY ALL
"""

OFFENCE_CODE_TREND_SQL = _F_REC + """
SELECT CAST(year(""" + _VALID_DATE.format(c="f.offence_date") + """) AS INTEGER) AS year,
       nullif(trim(f.offence_codes[i]), '') AS code, count(*) AS occurrences, count(DISTINCT f.isn) AS fines
FROM f_rec f, range(1, len(f.offence_codes) + 1) r(i)
GROUP BY ALL
"""

FINE_NO_CONFLICTS_SQL = _F_REC + """
SELECT fine_no, count(*) AS records, list_sort(list(isn)) AS isns FROM f_rec
WHERE fine_no IS NOT NULL GROUP BY fine_no HAVING count(*) >= 2
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT 'vehicle_src' AS "table", isn, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM vehicle_src GROUP BY ALL) GROUP BY isn HAVING sum(n) > 1
UNION ALL
SELECT 'fine_src', isn, CAST(sum(n) AS BIGINT), count(*) = 1
FROM (SELECT *, count(*) AS n FROM fine_src GROUP BY ALL) GROUP BY isn HAVING sum(n) > 1
"""


def _profile_sql(table: str, cols: list[tuple[str, str, bool]]) -> str:
    parts = []
    for name, expr, is_text in cols:
        blanks = f"count(*) FILTER (WHERE trim({expr}) = '')" if is_text else "0"
        parts.append(
            f"SELECT '{table}' AS \"table\", '{name}' AS \"column\", count(*) AS \"rows\", "
            f"count(*) - count({expr}) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
            f"count(DISTINCT {expr}) AS \"distinct\" FROM {table}")
    return "\nUNION ALL\n".join(parts)


SOURCE_QUALITY_PROFILE_SQL = _profile_sql("vehicle_src", [
    ("isn", "isn", False), ("reg_num", "reg_num", True), ("personnel_id", "personnel_id", True),
    ("year", "year", False), ("vin", "vin", True), ("veh_type", "veh_type", True),
    ("fuel_desc", "fuel_desc", True), ("car_details.make", "car_details.make", True),
    ("car_details.model", "car_details.model", True), ("car_details.color", "car_details.color", True),
]) + "\nUNION ALL\n" + _profile_sql("fine_src", [
    ("isn", "isn", False), ("fine_no", "fine_no", True), ("plate_no", "plate_no", True),
    ("offence_date", "offence_date", False), ("location", "location", True), ("amount", "amount", False),
    ("status", "status", True), ("offender_id", "offender_id", True),
])

DIFF_SNAPSHOTS_SQL = """
WITH b AS (SELECT DISTINCT * FROM vehicle_src), a AS (SELECT DISTINCT * FROM vehicle_src_next)
SELECT coalesce(b.isn, a.isn) AS isn,
       CASE WHEN a.isn IS NULL THEN 'removed' WHEN b.isn IS NULL THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN a.isn IS NULL OR b.isn IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
         CASE WHEN b.reg_num IS DISTINCT FROM a.reg_num THEN 'reg_num' END,
         CASE WHEN b.personnel_id IS DISTINCT FROM a.personnel_id THEN 'personnel_id' END,
         CASE WHEN b.car_details IS DISTINCT FROM a.car_details THEN 'car_details' END,
         CASE WHEN b.year IS DISTINCT FROM a.year THEN 'year' END,
         CASE WHEN b.vin IS DISTINCT FROM a.vin THEN 'vin' END,
         CASE WHEN b.veh_type IS DISTINCT FROM a.veh_type THEN 'veh_type' END,
         CASE WHEN b.fuel_desc IS DISTINCT FROM a.fuel_desc THEN 'fuel_desc' END], lambda x: x IS NOT NULL) END AS columns
FROM b FULL OUTER JOIN a ON a.isn = b.isn
WHERE a.isn IS NULL OR b.isn IS NULL
   OR b.reg_num IS DISTINCT FROM a.reg_num OR b.personnel_id IS DISTINCT FROM a.personnel_id
   OR b.car_details IS DISTINCT FROM a.car_details OR b.year IS DISTINCT FROM a.year
   OR b.vin IS DISTINCT FROM a.vin OR b.veh_type IS DISTINCT FROM a.veh_type
   OR b.fuel_desc IS DISTINCT FROM a.fuel_desc
"""

STREAM_MONTHLY_FINES_SQL = _F_REC + """
SELECT CAST(date_trunc('month', """ + _VALID_DATE.format(c="offence_date") + """) AS DATE) AS month,
       count(*) AS fines, CAST(coalesce(sum(amount), 0) AS DECIMAL(19,2)) AS fined
FROM f_rec GROUP BY ALL
"""

PLATE_HISTORY_SQL = """
WITH ranked AS (
  SELECT extract_no, nullif(trim(reg_num), '') AS plate_no, substring(vin, 1, 17) AS vin,
         CAST(row_number() OVER (PARTITION BY extract_no, substring(vin, 1, 17) ORDER BY vin, isn) AS INTEGER) AS seq
  FROM (SELECT DISTINCT 1 AS extract_no, isn, reg_num, nullif(trim(vin), '') AS vin FROM vehicle_src
        UNION ALL
        SELECT DISTINCT 2, isn, reg_num, nullif(trim(vin), '') FROM vehicle_src_next)
  WHERE vin IS NOT NULL
), found AS (
  SELECT plate_no, vin, seq, bool_or(extract_no = 1) AS in_first, bool_or(extract_no = 2) AS in_next
  FROM ranked WHERE plate_no IS NOT NULL GROUP BY ALL
)
SELECT f.*, n.vehicles FROM found f
JOIN (SELECT plate_no, count(DISTINCT vin) AS vehicles FROM found GROUP BY plate_no) n USING (plate_no)
"""

SUGGEST_VIN_RULES_SQL = """
WITH texts AS (
  SELECT trim(vin) AS vin, regexp_replace(upper(coalesce(drive_note, '')), '[^A-Z]', '', 'g') AS t
  FROM inspection_src WHERE regexp_full_match(trim(vin), '[A-Z0-9]{17}')
), notes AS (
  SELECT vin[1:3] AS maker, vin, CASE
      WHEN t LIKE '%PLUG%' OR t LIKE '%PHEV%' THEN 'PHEV'
      WHEN t LIKE '%HYB%' OR t LIKE '%HEV%' THEN 'HEV'
      WHEN t LIKE '%ELEC%' OR t LIKE '%BATTERY%' OR t = 'EV' THEN 'EV'
      WHEN t LIKE '%PETROL%' OR t LIKE '%GASOLINE%' OR t LIKE '%BENZIN%' THEN 'PETROL' END AS code
  FROM texts
), placed AS (
  SELECT maker, code, maker || repeat('_', p - 4) || vin[p:p] || repeat('_', 17 - p) AS vin_pattern
  FROM notes, range(4, 9) r(p) WHERE code IS NOT NULL
), found AS (
  SELECT maker, vin_pattern, mode(code) AS powertrain_code, count(*) AS notes FROM placed GROUP BY ALL
), counted AS (
  SELECT f.*, (SELECT count(*) FROM placed p WHERE p.vin_pattern = f.vin_pattern AND p.code = f.powertrain_code)
    AS agreeing FROM found f
)
SELECT vin_pattern, powertrain_code, notes, agreeing,
       vin_pattern IN (SELECT vin_pattern FROM vin_powertrain_rule) AS known
FROM counted c WHERE notes >= 20 AND agreeing * 100 >= notes * 80
  AND (SELECT count(*) FILTER (n.code = c.powertrain_code) * 100 < count(*) * 80
       FROM notes n WHERE n.maker = c.maker AND n.code IS NOT NULL)
"""
