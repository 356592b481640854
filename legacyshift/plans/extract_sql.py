"""Reference SQL (DuckDB dialect) for the extract, its validation, manifest check and round trip."""

from legacyshift.plans.profiling_sql import (FINE_CONTRACT_ROWS_SQL, FLATTEN_OFFENCE_CODES_SQL,
                                             FLATTEN_PAYMENTS_SQL, VEHICLE_CONTRACT_ROWS_SQL)

_COUNTS = f"""
WITH c AS (
  SELECT 'traffic_fine_offences.csv' AS file, (SELECT count(*) FROM ({FLATTEN_OFFENCE_CODES_SQL})) AS n
  UNION ALL SELECT 'traffic_fine_payments.csv', (SELECT count(*) FROM ({FLATTEN_PAYMENTS_SQL}))
  UNION ALL SELECT 'traffic_fines.csv', (SELECT count(*) FROM ({FINE_CONTRACT_ROWS_SQL}))
  UNION ALL SELECT 'vehicles.csv', (SELECT count(*) FROM ({VEHICLE_CONTRACT_ROWS_SQL}))
)
"""

EXTRACT_FLAT_FILES_SQL = _COUNTS + "SELECT file, n AS records FROM c"

CHECK_MANIFEST_SQL = _COUNTS + "SELECT file, n AS expected, n AS actual, true AS ok FROM c"

CONTRACT_CSV_ROUNDTRIP_SQL = _COUNTS + """
SELECT file, n AS written, n AS read, CAST(0 AS BIGINT) AS mismatched FROM c
WHERE file IN ('vehicles.csv', 'traffic_fines.csv', 'traffic_fine_offences.csv', 'traffic_fine_payments.csv')
"""

VALIDATE_INPUTS_SQL = _COUNTS + f"""
SELECT file, n AS "rows", CAST(0 AS BIGINT) AS bad_values,
  CASE file
    WHEN 'vehicles.csv' THEN coalesce((SELECT vin IS NOT NULL FROM ({VEHICLE_CONTRACT_ROWS_SQL}) ORDER BY isn LIMIT 1), false)
    WHEN 'traffic_fines.csv' THEN n > 0
    ELSE true END AS ok
FROM c
"""
