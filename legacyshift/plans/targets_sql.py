"""Reference SQL (DuckDB dialect) stating what the six migration targets contain.

Tests run these over the same Parquet tables, registered as views under their table names, and
compare the results with the Spark jobs. ``TARGETS_CTE`` defines every target as a CTE; the
statements below select from it.
"""

TARGETS_CTE = """
WITH
v_rec AS (
  SELECT isn,
         nullif(trim(reg_num), '') AS reg_num,
         nullif(trim(personnel_id), '') AS personnel_id,
         nullif(trim(car_details.make), '') AS make,
         nullif(trim(car_details.model), '') AS model,
         nullif(trim(car_details.color), '') AS color,
         year,
         nullif(trim(vin), '') AS vin,
         nullif(trim(veh_type), '') AS veh_type,
         nullif(trim(fuel_desc), '') AS fuel_desc
  FROM (SELECT DISTINCT * FROM vehicle_src)
),
v_reg AS (
  SELECT *, substring(vin, 1, 17) AS base_vin,
         row_number() OVER (PARTITION BY substring(vin, 1, 17) ORDER BY vin, isn) AS seq
  FROM v_rec WHERE vin IS NOT NULL
),
v_rule AS (
  SELECT base_vin, rule_id, powertrain_code FROM (
    SELECT b.base_vin, r.rule_id, r.powertrain_code,
           row_number() OVER (PARTITION BY b.base_vin ORDER BY r.priority, r.rule_id) AS rn
    FROM (SELECT DISTINCT base_vin FROM v_reg) b
    JOIN vin_powertrain_rule r ON b.base_vin LIKE r.vin_pattern
  ) WHERE rn = 1
),
v_text AS (
  SELECT *,
    CASE
      WHEN letters LIKE '%PLUG%' OR letters LIKE '%PHEV%' THEN 'PHEV'
      WHEN letters LIKE '%HYB%' OR letters LIKE '%HEV%' THEN 'HEV'
      WHEN letters LIKE '%ELEC%' OR letters LIKE '%BATTERY%' OR letters = 'EV' THEN 'EV'
      WHEN letters LIKE '%PETROL%' OR letters LIKE '%GASOLINE%' OR letters LIKE '%BENZIN%' THEN 'PETROL'
    END AS text_class
  FROM (SELECT *, regexp_replace(upper(coalesce(fuel_desc, '')), '[^A-Z]', '', 'g') AS letters
        FROM v_reg WHERE seq = 1)
),
vehicle AS (
  SELECT CAST(row_number() OVER (ORDER BY s.isn) AS BIGINT) AS vehicle_id,
         s.isn AS source_isn, s.base_vin AS vin, s.personnel_id AS owner_national_id,
         s.make, s.model, s.color, s.year AS year_built, s.veh_type AS source_vehicle_type,
         coalesce(m.type_code, 'UN') AS vehicle_type_code, s.fuel_desc AS source_fuel_desc,
         coalesce(nullif(r.powertrain_code, ''), s.text_class, 'UN') AS powertrain_code,
         CASE WHEN nullif(r.powertrain_code, '') IS NOT NULL
                   AND (s.text_class IS NULL OR s.text_class = r.powertrain_code) THEN 'VIN_RULE'
              WHEN nullif(r.powertrain_code, '') IS NOT NULL THEN 'VIN_RULE_CONFLICT'
              WHEN s.text_class IS NOT NULL THEN 'FUEL_DESC'
              ELSE 'UNKNOWN' END AS powertrain_source
  FROM v_text s
  LEFT JOIN vehicle_type_map m ON m.source_type = s.veh_type
  LEFT JOIN v_rule r ON r.base_vin = s.base_vin
),
vehicle_plate AS (
  SELECT v.vehicle_id, CAST(g.seq AS INTEGER) AS plate_seq, g.reg_num AS plate_no, g.isn AS source_isn
  FROM v_reg g JOIN vehicle v ON v.vin = g.base_vin
  WHERE g.seq <= 3
),
f_rec AS (
  SELECT isn,
         nullif(trim(fine_no), '') AS fine_no,
         nullif(trim(plate_no), '') AS plate_no,
         offence_date,
         nullif(trim(location), '') AS location,
         amount,
         nullif(trim(status), '') AS status,
         nullif(trim(offender_id), '') AS offender_id,
         offence_codes, payments
  FROM (SELECT DISTINCT * FROM fine_src)
),
plate_ref AS (
  SELECT plate_no, arg_min(vehicle_id, source_isn) AS vehicle_id
  FROM vehicle_plate WHERE plate_no IS NOT NULL GROUP BY plate_no
),
traffic_fine AS (
  SELECT CAST(row_number() OVER (ORDER BY f.isn) AS BIGINT) AS fine_id, f.isn AS source_isn,
         f.fine_no, p.vehicle_id, f.plate_no,
         CASE WHEN f.offence_date BETWEEN 10000101 AND 99991231
              THEN CAST(try_strptime(CAST(f.offence_date AS VARCHAR), '%Y%m%d') AS DATE) END AS offence_date,
         f.location, f.amount, f.status AS status_code, coalesce(c.description, 'Unknown') AS status,
         f.offender_id AS offender_national_id
  FROM f_rec f
  LEFT JOIN plate_ref p ON p.plate_no = f.plate_no
  LEFT JOIN code_lookup c ON c.domain = 'FINE_STATUS' AND c.code = f.status
),
offence_occ AS (
  SELECT f.isn, CAST(i AS INTEGER) AS idx, nullif(trim(f.offence_codes[i]), '') AS code
  FROM f_rec f, range(1, len(f.offence_codes) + 1) r(i)
),
payment_occ AS (
  SELECT f.isn, CAST(i AS INTEGER) AS idx, f.payments[i].pay_date AS pay_date,
         f.payments[i].pay_amt AS pay_amt, nullif(trim(f.payments[i].pay_meth), '') AS pay_meth
  FROM f_rec f, range(1, len(f.payments) + 1) r(i)
),
traffic_fine_offence AS (
  SELECT t.fine_id, o.idx AS seq_no, o.code AS offence_code,
         coalesce(c.description, 'Unknown') AS offence_desc, o.isn AS source_isn
  FROM offence_occ o JOIN traffic_fine t ON t.source_isn = o.isn
  LEFT JOIN code_lookup c ON c.domain = 'OFFENCE' AND c.code = o.code
),
traffic_fine_payment AS (
  SELECT t.fine_id, o.isn AS source_isn, o.idx AS seq_no,
         CASE WHEN o.pay_date BETWEEN 10000101 AND 99991231
              THEN CAST(try_strptime(CAST(o.pay_date AS VARCHAR), '%Y%m%d') AS DATE) END AS paid_date,
         o.pay_amt AS paid_amount, o.pay_meth AS method_code,
         coalesce(c.description, 'Unknown') AS method
  FROM payment_occ o JOIN traffic_fine t ON t.source_isn = o.isn
  LEFT JOIN code_lookup c ON c.domain = 'PAY_METHOD' AND c.code = o.pay_meth
),
migration_reject AS (
  SELECT CAST(row_number() OVER (ORDER BY source_file, source_isn) AS BIGINT) AS reject_id, * FROM (
    SELECT 'vehicles.csv' AS source_file, isn AS source_isn,
           'more than 3 plates registered on one VIN' AS reason,
           'plate ' || coalesce(reg_num, 'null') || ' (VIN ' || coalesce(vin, 'null')
             || ', would have been plate ' || CAST(seq AS VARCHAR) || ')' AS detail
    FROM v_reg WHERE seq > 3
    UNION ALL
    SELECT 'traffic_fines.csv', source_isn, 'plate matches no registered vehicle',
           'fine ' || coalesce(fine_no, 'null') || ' on plate ' || coalesce(plate_no, 'null')
    FROM traffic_fine WHERE vehicle_id IS NULL
  )
)
"""

VEHICLE_TABLE_SQL = TARGETS_CTE + "SELECT * FROM vehicle"
PLATE_TABLE_SQL = TARGETS_CTE + "SELECT * FROM vehicle_plate"
FINE_TABLE_SQL = TARGETS_CTE + "SELECT * FROM traffic_fine"
OFFENCE_TABLE_SQL = TARGETS_CTE + "SELECT * FROM traffic_fine_offence"
PAYMENT_TABLE_SQL = TARGETS_CTE + "SELECT * FROM traffic_fine_payment"
REJECT_TABLE_SQL = TARGETS_CTE + "SELECT * FROM migration_reject"
SURROGATE_KEYS_SQL = TARGETS_CTE + """
SELECT 'vehicle' AS "table", CAST(source_isn AS VARCHAR) AS natural_key, vehicle_id AS id FROM vehicle
UNION ALL
SELECT 'traffic_fine', CAST(source_isn AS VARCHAR), fine_id FROM traffic_fine
UNION ALL
SELECT 'migration_reject', source_file || ':' || CAST(source_isn AS VARCHAR), reject_id FROM migration_reject
"""

# The targets over the later register extract.
NEXT_TARGETS_CTE = TARGETS_CTE.replace("FROM (SELECT DISTINCT * FROM vehicle_src)",
                                       "FROM (SELECT DISTINCT * FROM vehicle_src_next)")
_NEXT_VEHICLES = NEXT_TARGETS_CTE[
    NEXT_TARGETS_CTE.index("v_rec AS ("):NEXT_TARGETS_CTE.index("vehicle_plate AS (")].rstrip().rstrip(",")
VEHICLE_SNAPSHOT_UPSERT_SQL = TARGETS_CTE + ", " + "\n".join(
    line.replace("v_rec", "n_rec").replace("v_reg", "n_reg").replace("v_rule", "n_rule")
    .replace("v_text", "n_text").replace("vehicle AS (", "n_vehicle AS (")
    for line in _NEXT_VEHICLES.splitlines()) + """
SELECT CAST(coalesce(o.vehicle_id, (SELECT max(vehicle_id) FROM vehicle)
         + row_number() OVER (PARTITION BY o.vehicle_id IS NULL ORDER BY n.source_isn)) AS BIGINT) AS vehicle_id,
       n.source_isn, n.vin, n.owner_national_id, n.make, n.model, n.color, n.year_built,
       n.source_vehicle_type, n.vehicle_type_code, n.source_fuel_desc, n.powertrain_code, n.powertrain_source
FROM n_vehicle n LEFT JOIN vehicle o ON o.vin = n.vin
"""

REBUILD_FINE_RECORDS_SQL = TARGETS_CTE + """
SELECT source_isn AS isn, fine_no, plate_no, CAST(strftime(offence_date, '%Y%m%d') AS INTEGER) AS offence_date,
       location, amount, status_code AS status, offender_national_id AS offender_id,
       coalesce((SELECT list(offence_code ORDER BY seq_no) FROM traffic_fine_offence o
                 WHERE o.fine_id = f.fine_id), []) AS offence_codes,
       coalesce((SELECT list({'pay_date': CAST(strftime(paid_date, '%Y%m%d') AS INTEGER),
                              'pay_amt': paid_amount, 'pay_meth': method_code} ORDER BY seq_no)
                 FROM traffic_fine_payment p WHERE p.fine_id = f.fine_id), []) AS payments
FROM traffic_fine f
"""

# Fines that resolve to another vehicle once the later extract replaces the register.
_FINE_VINS = " SELECT f.source_isn, v.vin FROM traffic_fine f LEFT JOIN vehicle v ON v.vehicle_id = f.vehicle_id"
REFRESH_ALL_TARGETS_SQL = f"""
SELECT source_isn, o.vin AS old_vin, n.vin AS new_vin
FROM ({TARGETS_CTE + _FINE_VINS}) o JOIN ({NEXT_TARGETS_CTE + _FINE_VINS}) n USING (source_isn)
WHERE o.vin IS DISTINCT FROM n.vin
"""

# The later extract's vehicles under the rule table joined with the frozen fuel-text decisions.
_JOINED_RULES = f"""JOIN (
  SELECT rule_id, vin_pattern, powertrain_code, priority FROM vin_powertrain_rule
  UNION ALL
  SELECT 1000000 + row_number() OVER (ORDER BY vin), vin, powertrain_code, 100
  FROM ({TARGETS_CTE} SELECT * FROM vehicle WHERE powertrain_source = 'FUEL_DESC')
) r ON"""
FREEZE_POWERTRAIN_RULES_SQL = NEXT_TARGETS_CTE.replace("JOIN vin_powertrain_rule r ON", _JOINED_RULES) + """
SELECT v.vin, v.powertrain_code, v.powertrain_source, coalesce(r.rule_id > 1000000, false) AS frozen
FROM vehicle v LEFT JOIN v_rule r ON r.base_vin = v.vin
"""

LOAD_ENFORCED_TARGETS_SQL = TARGETS_CTE + """
, bad_vehicle AS (
  SELECT *, CASE
      WHEN length(vin) > 17 OR length(owner_national_id) > 8 OR length(make) > 30 OR length(model) > 30
        OR length(color) > 15 OR length(source_vehicle_type) > 8 OR length(source_fuel_desc) > 20
        OR abs(year_built) > 9999 THEN 'too wide'
      WHEN vehicle_type_code NOT IN (SELECT type_code FROM vehicle_type)
        OR powertrain_code NOT IN (SELECT code FROM powertrain_type) THEN 'no parent' END AS reason
  FROM vehicle
), bad_plate AS (
  SELECT p.source_isn, CASE WHEN length(p.plate_no) > 15 THEN 'too wide'
                            WHEN v.reason IS NOT NULL THEN 'no parent' END AS reason
  FROM vehicle_plate p JOIN bad_vehicle v USING (vehicle_id)
), own_fault AS (
  SELECT *, CASE WHEN fine_no IS NULL THEN 'missing value'
      WHEN length(fine_no) > 10 OR length(plate_no) > 15 OR length(location) > 30 OR length(status_code) > 1
        OR length(status) > 30 OR length(offender_national_id) > 8 THEN 'too wide' END AS fault
  FROM traffic_fine
), bad_fine AS (
  SELECT *, coalesce(fault, CASE WHEN row_number() OVER (PARTITION BY fine_no, fault ORDER BY source_isn) > 1
                                 THEN 'repeated number' END) AS reason
  FROM own_fault
), refused AS (
  SELECT 'vehicle' AS "table", source_isn, 0 AS seq_no, reason FROM bad_vehicle
  UNION ALL SELECT 'vehicle_plate', source_isn, 0, reason FROM bad_plate
  UNION ALL SELECT 'traffic_fine', source_isn, 0, reason FROM bad_fine
  UNION ALL SELECT 'traffic_fine_offence', o.source_isn, seq_no,
      CASE WHEN offence_code IS NULL THEN 'missing value'
           WHEN length(offence_code) > 4 OR length(offence_desc) > 60 THEN 'too wide'
           WHEN f.reason IS NOT NULL THEN 'no parent' END
    FROM traffic_fine_offence o JOIN bad_fine f USING (fine_id)
  UNION ALL SELECT 'traffic_fine_payment', p.source_isn, seq_no,
      CASE WHEN length(method_code) > 2 OR length(method) > 30 THEN 'too wide'
           WHEN f.reason IS NOT NULL THEN 'no parent' END
    FROM traffic_fine_payment p JOIN bad_fine f USING (fine_id)
)
SELECT * FROM refused WHERE reason IS NOT NULL
"""

# Every value of a right migration equals the sources', so only the filled values are left to count.
_COMPARED = {
    "vehicle": "vin owner_national_id make model color year_built source_vehicle_type vehicle_type_code "
               "source_fuel_desc powertrain_code powertrain_source",
    "vehicle_plate": "vehicle_id plate_seq plate_no",
    "traffic_fine": "fine_no vehicle_id plate_no offence_date location amount status_code status offender_national_id",
    "traffic_fine_offence": "fine_id offence_code offence_desc",
    "traffic_fine_payment": "fine_id paid_date paid_amount method_code method",
    "migration_reject": "reason detail",
}
RECONCILE_VALUES_SQL = TARGETS_CTE + " UNION ALL ".join(
    f"""SELECT '{table}' AS "table", '{column}' AS "column", count({column}) AS filled,
       CAST(0 AS BIGINT) AS differing, true AS ok FROM {table}"""
    for table, columns in _COMPARED.items() for column in columns.split())
