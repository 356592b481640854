"""Reference SQL (DuckDB dialect) for the reports over the migrated targets."""

from legacyshift.plans.targets_sql import TARGETS_CTE

VEHICLE_FINE_PAIRS_SQL = TARGETS_CTE + """
SELECT (SELECT count(*) FROM vehicle) AS vehicles, v.vin, v.owner_national_id, f.fine_no,
       f.source_isn AS fine_isn, f.amount, f.status
FROM traffic_fine f JOIN vehicle v ON v.vehicle_id = f.vehicle_id
ORDER BY f.fine_no NULLS LAST, f.source_isn LIMIT 10
"""

MULTI_PLATE_VEHICLES_SQL = TARGETS_CTE + """
SELECT v.vin, v.make, v.model,
       string_agg(CAST(p.plate_seq AS VARCHAR) || ':' || coalesce(p.plate_no, ''), '  ' ORDER BY p.plate_seq) AS plates
FROM vehicle_plate p JOIN vehicle v ON v.vehicle_id = p.vehicle_id
GROUP BY v.vehicle_id, v.vin, v.make, v.model HAVING count(*) >= 2
"""

REJECT_SUMMARY_SQL = TARGETS_CTE + """
SELECT source_file, reason, count(*) AS rejects FROM migration_reject GROUP BY source_file, reason
"""

REJECT_LISTING_SQL = TARGETS_CTE + """
SELECT source_file, source_isn, reason, detail FROM migration_reject ORDER BY source_file, source_isn
"""

TYPE_LINEAGE_SQL = TARGETS_CTE + """
SELECT v.source_vehicle_type, v.vehicle_type_code, t.description, count(*) AS vehicles
FROM vehicle v JOIN vehicle_type t ON t.type_code = v.vehicle_type_code
GROUP BY v.source_vehicle_type, v.vehicle_type_code, t.description
"""

FINES_FOR_VEHICLE_SQL = TARGETS_CTE + """
SELECT f.source_isn AS fine_isn, f.fine_no, f.plate_no, strftime(f.offence_date, '%Y-%m-%d') AS offence_date,
       f.amount, f.status
FROM traffic_fine f JOIN vehicle v ON v.vehicle_id = f.vehicle_id
WHERE v.vin = 'KRVZX4NK900000000'
"""

RULE_LISTING_SQL = """
SELECT rule_id, vin_pattern, powertrain_code, priority, note FROM vin_powertrain_rule ORDER BY rule_id
"""

FUEL_TEXT_PROFILE_SQL = """
SELECT fuel_desc, count(*) AS records FROM (SELECT DISTINCT isn, fuel_desc FROM vehicle_src) GROUP BY fuel_desc
"""

FUEL_TEXT_OUTCOMES_SQL = TARGETS_CTE + """
SELECT coalesce(source_fuel_desc, '(blank)') AS legacy_text, powertrain_code, count(*) AS vehicles
FROM vehicle WHERE powertrain_source IN ('FUEL_DESC', 'UNKNOWN')
GROUP BY source_fuel_desc, powertrain_code
"""

PROVENANCE_COUNTS_SQL = TARGETS_CTE + """
SELECT powertrain_source, count(*) AS vehicles FROM vehicle GROUP BY powertrain_source
"""

CONFLICT_SAMPLE_SQL = TARGETS_CTE + """
SELECT vin, make, source_fuel_desc AS legacy_text, powertrain_code FROM vehicle
WHERE powertrain_source = 'VIN_RULE_CONFLICT' ORDER BY vin LIMIT 5
"""

MULTI_OFFENCE_FINES_SQL = TARGETS_CTE + """
, chosen AS (
  SELECT f.fine_id, f.source_isn, f.fine_no, f.amount, f.status FROM traffic_fine f
  WHERE (SELECT count(*) FROM traffic_fine_offence o WHERE o.fine_id = f.fine_id) >= 3
  ORDER BY f.fine_no NULLS LAST, f.source_isn LIMIT 5
)
SELECT c.source_isn AS fine_isn, c.fine_no, c.amount, c.status,
       string_agg(coalesce(o.offence_code, '') || ' ' || o.offence_desc, ' | ' ORDER BY o.seq_no) AS offences
FROM chosen c JOIN traffic_fine_offence o ON o.fine_id = c.fine_id
GROUP BY c.fine_id, c.source_isn, c.fine_no, c.amount, c.status
"""

PAYMENTS_FOR_FINE_SQL = TARGETS_CTE + """
SELECT p.source_isn AS fine_isn, p.seq_no, strftime(p.paid_date, '%Y-%m-%d') AS paid, p.paid_amount, p.method
FROM traffic_fine_payment p JOIN traffic_fine f ON f.fine_id = p.fine_id
WHERE f.fine_no = 'F000000012'
"""

PAYMENT_MISMATCHES_SQL = TARGETS_CTE + """
SELECT f.source_isn AS fine_isn, f.fine_no, f.amount, CAST(p.paid AS DECIMAL(19,2)) AS paid
FROM traffic_fine f
JOIN (SELECT fine_id, coalesce(sum(paid_amount), 0) AS paid FROM traffic_fine_payment GROUP BY fine_id) p
  ON p.fine_id = f.fine_id
WHERE f.amount IS NOT NULL AND p.paid <> f.amount
"""

POWERTRAIN_DISTRIBUTION_SQL = TARGETS_CTE + """
SELECT powertrain_code, count(*) AS vehicles FROM vehicle GROUP BY powertrain_code
"""

OUTSTANDING_BALANCE_SQL = TARGETS_CTE + """
SELECT f.source_isn AS fine_isn, f.fine_no, f.status_code, f.amount,
       CAST(coalesce(p.paid, 0) AS DECIMAL(19,2)) AS paid,
       CAST(f.amount - coalesce(p.paid, 0) AS DECIMAL(20,2)) AS outstanding
FROM traffic_fine f
LEFT JOIN (SELECT fine_id, sum(paid_amount) AS paid FROM traffic_fine_payment GROUP BY fine_id) p
  ON p.fine_id = f.fine_id
"""

VEHICLE_FINE_HISTORY_SQL = TARGETS_CTE + """
, fp AS (SELECT fine_id, sum(paid_amount) AS paid FROM traffic_fine_payment GROUP BY fine_id)
SELECT v.vin, count(f.fine_id) AS fines,
       CAST(coalesce(sum(f.amount), 0) AS DECIMAL(19,2)) AS fined,
       CAST(coalesce(sum(fp.paid), 0) AS DECIMAL(19,2)) AS paid,
       min(f.offence_date) AS first_offence, max(f.offence_date) AS last_offence
FROM vehicle v LEFT JOIN traffic_fine f ON f.vehicle_id = v.vehicle_id
LEFT JOIN fp ON fp.fine_id = f.fine_id
GROUP BY v.vehicle_id, v.vin
"""

OFFENDER_SUMMARY_SQL = TARGETS_CTE + """
SELECT offender_national_id, count(*) AS fines, count(DISTINCT vehicle_id) AS vehicles,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(19,2)) AS fined
FROM traffic_fine WHERE offender_national_id IS NOT NULL GROUP BY offender_national_id
"""

UNRESOLVED_FINE_CAUSES_SQL = TARGETS_CTE + """
SELECT cause, count(*) AS fines FROM (
  SELECT CASE WHEN f.plate_no IS NULL THEN 'no plate'
              WHEN f.plate_no IN (SELECT reg_num FROM v_reg WHERE seq > 3 AND reg_num IS NOT NULL) THEN 'surplus plate'
              ELSE 'unregistered plate' END AS cause
  FROM traffic_fine f WHERE f.vehicle_id IS NULL
) GROUP BY cause
"""

SHARED_PLATES_SQL = TARGETS_CTE + """
SELECT p.plate_no, count(DISTINCT p.vehicle_id) AS vehicles, list_sort(list(DISTINCT v.vin)) AS vins,
       arg_min(v.vin, p.source_isn) AS chosen_vin
FROM vehicle_plate p JOIN vehicle v ON v.vehicle_id = p.vehicle_id
WHERE p.plate_no IS NOT NULL GROUP BY p.plate_no HAVING count(DISTINCT p.vehicle_id) >= 2
"""

RULE_TEXT_AGREEMENT_SQL = TARGETS_CTE + """
SELECT r.powertrain_code AS rule_code, t.text_class, count(*) AS vehicles
FROM v_text t LEFT JOIN v_rule r ON r.base_vin = t.base_vin
GROUP BY r.powertrain_code, t.text_class
"""

PAYMENT_METHOD_MIX_SQL = TARGETS_CTE + """
SELECT CAST(year(paid_date) AS INTEGER) AS year, method, count(*) AS payments,
       CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(19,2)) AS paid
FROM traffic_fine_payment GROUP BY year(paid_date), method
"""

REJECT_TREND_SQL = TARGETS_CTE + """
SELECT r.source_file, r.reason, CAST(date_trunc('month', f.offence_date) AS DATE) AS month, count(*) AS rejects
FROM migration_reject r
LEFT JOIN traffic_fine f ON r.source_file = 'traffic_fines.csv' AND f.source_isn = r.source_isn
GROUP BY ALL
"""

# The reports over the published tables: short ones by row, long ones by their number of rows.
PUBLISHED_STORE_REPORTS_SQL = "\nUNION ALL\n".join([
    *(f"SELECT '{name}' AS report, {item} AS item, {outcome} AS outcome, CAST({n} AS BIGINT) AS n FROM ({sql})"
      for name, item, outcome, n, sql in (
          ("reject_summary", "source_file", "reason", "rejects", REJECT_SUMMARY_SQL),
          ("type_lineage", "source_vehicle_type", "vehicle_type_code", "vehicles", TYPE_LINEAGE_SQL),
          ("fuel_text_outcomes", "legacy_text", "powertrain_code", "vehicles", FUEL_TEXT_OUTCOMES_SQL),
          ("provenance_counts", "powertrain_source", "NULL", "vehicles", PROVENANCE_COUNTS_SQL),
          ("powertrain_distribution", "powertrain_code", "NULL", "vehicles", POWERTRAIN_DISTRIBUTION_SQL))),
    *(f"SELECT '{name}', NULL, NULL, count(*) FROM ({sql})" for name, sql in (
        ("multi_plate_vehicles", MULTI_PLATE_VEHICLES_SQL), ("payment_mismatches", PAYMENT_MISMATCHES_SQL),
        ("shared_plates", SHARED_PLATES_SQL), ("vehicle_fine_history", VEHICLE_FINE_HISTORY_SQL)))])
