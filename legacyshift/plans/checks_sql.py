"""Reference SQL (DuckDB dialect) for the reconciliation and constraint checks."""

from legacyshift.plans.targets_sql import TARGETS_CTE

_EXPECT = """
, e_rec AS (
  SELECT isn, nullif(trim(vin), '') AS vin, nullif(trim(reg_num), '') AS reg_num,
         nullif(trim(veh_type), '') AS veh_type, substring(nullif(trim(vin), ''), 1, 17) AS base
  FROM (SELECT DISTINCT isn, vin, reg_num, veh_type FROM vehicle_src) WHERE nullif(trim(vin), '') IS NOT NULL
),
e_groups AS (SELECT base, count(*) AS n FROM e_rec GROUP BY base),
e_kept AS (
  SELECT DISTINCT reg_num FROM (
    SELECT reg_num, row_number() OVER (PARTITION BY base ORDER BY vin, isn) AS r FROM e_rec
  ) WHERE r <= 3 AND reg_num IS NOT NULL
),
e_fines AS (
  SELECT isn, nullif(trim(plate_no), '') AS plate, len(offence_codes) AS o, len(payments) AS p
  FROM (SELECT DISTINCT isn, plate_no, offence_codes, payments FROM fine_src)
),
e_resolved AS (SELECT count(*) AS n FROM e_fines WHERE plate IN (SELECT reg_num FROM e_kept))
"""


def _one(name: str, expected: str, actual: str) -> str:
    return (f"SELECT '{name}' AS \"check\", CAST(({expected}) AS BIGINT) AS expected, "
            f"CAST(({actual}) AS BIGINT) AS actual, "
            f"coalesce(CAST(({expected}) AS BIGINT) = CAST(({actual}) AS BIGINT), false) AS ok")


_CHECKS = {
    "vehicles": ("SELECT count(*) FROM e_groups", "SELECT count(*) FROM vehicle"),
    "plates": ("SELECT coalesce(sum(least(n, 3)), 0) FROM e_groups", "SELECT count(*) FROM vehicle_plate"),
    "conservation": ("SELECT count(*) FROM e_rec",
                     "SELECT (SELECT count(*) FROM vehicle_plate) + "
                     "(SELECT count(*) FROM migration_reject WHERE source_file = 'vehicles.csv')"),
    "type_mapped": ("SELECT count(*) FROM (SELECT veh_type, row_number() OVER (PARTITION BY base ORDER BY vin, isn) AS r FROM e_rec) s "
                    "WHERE s.r = 1 AND s.veh_type IN (SELECT source_type FROM vehicle_type_map WHERE type_code <> 'UN')",
                    "SELECT count(*) FROM vehicle WHERE vehicle_type_code <> 'UN'"),
    "classified": ("SELECT count(*) FROM e_groups", "SELECT count(*) FROM vehicle WHERE powertrain_code IS NOT NULL"),
    "from_vin": ("SELECT count(*) FROM e_groups g WHERE EXISTS "
                 "(SELECT 1 FROM vin_powertrain_rule r WHERE g.base LIKE r.vin_pattern)",
                 "SELECT count(*) FROM vehicle WHERE powertrain_source LIKE 'VIN_RULE%'"),
    "fines": ("SELECT count(*) FROM e_fines", "SELECT count(*) FROM traffic_fine"),
    "offences": ("SELECT coalesce(sum(o), 0) FROM e_fines", "SELECT count(*) FROM traffic_fine_offence"),
    "payments": ("SELECT coalesce(sum(p), 0) FROM e_fines", "SELECT count(*) FROM traffic_fine_payment"),
    "fines_resolved": ("SELECT n FROM e_resolved", "SELECT count(*) FROM traffic_fine WHERE vehicle_id IS NOT NULL"),
    "rejects": ("SELECT (SELECT coalesce(sum(greatest(n - 3, 0)), 0) FROM e_groups) + "
                "(SELECT count(*) FROM e_fines) - (SELECT n FROM e_resolved)",
                "SELECT count(*) FROM migration_reject"),
}

CHECK_VEHICLE_COUNT_SQL = TARGETS_CTE + _EXPECT + _one("vehicles", *_CHECKS["vehicles"])
CHECK_PLATE_COUNT_SQL = TARGETS_CTE + _EXPECT + _one("plates", *_CHECKS["plates"])
CHECK_PLATE_CONSERVATION_SQL = TARGETS_CTE + _EXPECT + _one("conservation", *_CHECKS["conservation"])
CHECK_TYPE_MAPPED_SQL = TARGETS_CTE + _EXPECT + _one("type_mapped", *_CHECKS["type_mapped"])
CHECK_CLASSIFIED_SQL = TARGETS_CTE + _EXPECT + _one("classified", *_CHECKS["classified"])
CHECK_VIN_RULE_COUNT_SQL = TARGETS_CTE + _EXPECT + _one("from_vin", *_CHECKS["from_vin"])
CHECK_FINE_COUNT_SQL = TARGETS_CTE + _EXPECT + _one("fines", *_CHECKS["fines"])
CHECK_OFFENCE_COUNT_SQL = TARGETS_CTE + _EXPECT + _one("offences", *_CHECKS["offences"])
CHECK_PAYMENT_COUNT_SQL = TARGETS_CTE + _EXPECT + _one("payments", *_CHECKS["payments"])
CHECK_FINES_RESOLVED_SQL = TARGETS_CTE + _EXPECT + _one("fines_resolved", *_CHECKS["fines_resolved"])
CHECK_REJECT_COUNT_SQL = TARGETS_CTE + _EXPECT + _one("rejects", *_CHECKS["rejects"])

RECONCILE_VERDICT_SQL = TARGETS_CTE + _EXPECT + """
, checks AS (""" + "\nUNION ALL\n".join(_one(n, *q) for n, q in _CHECKS.items()) + """),
refs AS (
  SELECT (SELECT count(*) FROM code_lookup) = 16 AND (SELECT count(*) FROM vehicle_type) = 7
     AND (SELECT count(*) FROM vehicle_type_map) = 16 AND (SELECT count(*) FROM powertrain_type) = 5
     AND (SELECT count(*) FROM vin_powertrain_rule) = 11 AS ok
)
SELECT count(*) FILTER (WHERE ok) AS passed, count(*) AS total,
       CASE WHEN count(*) FILTER (WHERE ok) = count(*) AND (SELECT ok FROM refs) THEN 'VERIFIED' ELSE 'FAILED' END AS verdict
FROM checks
"""

CHECK_VIN_LENGTH_SQL = """
SELECT count(*) FILTER (WHERE v IS NULL OR length(v) < 17) AS short_vins,
       min(isn) FILTER (WHERE v IS NULL OR length(v) < 17) AS first_isn,
       count(*) FILTER (WHERE v IS NULL OR length(v) < 17) = 0 AS ok
FROM (SELECT DISTINCT isn, nullif(trim(vin), '') AS v FROM vehicle_src)
"""

REFERENCE_TABLE_COUNTS_SQL = """
SELECT 'code_lookup' AS "table", 16 AS expected, count(*) AS actual, count(*) = 16 AS ok FROM code_lookup
UNION ALL SELECT 'vehicle_type', 7, count(*), count(*) = 7 FROM vehicle_type
UNION ALL SELECT 'vehicle_type_map', 16, count(*), count(*) = 16 FROM vehicle_type_map
UNION ALL SELECT 'powertrain_type', 5, count(*), count(*) = 5 FROM powertrain_type
UNION ALL SELECT 'vin_powertrain_rule', 11, count(*), count(*) = 11 FROM vin_powertrain_rule
"""

_NOT_NULL = {
    "vehicle": ["vehicle_id", "source_isn", "vin"],
    "vehicle_plate": ["vehicle_id", "plate_seq", "source_isn"],
    "traffic_fine": ["fine_id", "source_isn", "fine_no"],
    "traffic_fine_offence": ["fine_id", "seq_no", "offence_code"],
    "traffic_fine_payment": ["fine_id", "seq_no"],
    "migration_reject": ["reject_id", "source_file", "source_isn", "reason"],
}
CHECK_NOT_NULL_SQL = TARGETS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"constraint\", count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
    for t, cols in _NOT_NULL.items() for c in cols)

_UNIQUE = {
    "vehicle": [["vehicle_id"], ["source_isn"], ["vin"]],
    "vehicle_plate": [["vehicle_id", "plate_seq"], ["source_isn"]],
    "traffic_fine": [["fine_id"], ["source_isn"], ["fine_no"]],
    "traffic_fine_offence": [["fine_id", "seq_no"]],
    "traffic_fine_payment": [["fine_id", "seq_no"]],
    "migration_reject": [["reject_id"]],
}
CHECK_UNIQUE_KEYS_SQL = TARGETS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{','.join(k)}' AS \"constraint\", "
    f"CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations "
    f"FROM (SELECT count(*) AS n FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)} GROUP BY {', '.join(k)})"
    for t, keys in _UNIQUE.items() for k in keys)

_FK = [("vehicle", "vehicle_type_code", "vehicle_type", "type_code"),
       ("vehicle", "powertrain_code", "powertrain_type", "code"),
       ("vehicle_plate", "vehicle_id", "vehicle", "vehicle_id"),
       ("traffic_fine", "vehicle_id", "vehicle", "vehicle_id"),
       ("traffic_fine_offence", "fine_id", "traffic_fine", "fine_id"),
       ("traffic_fine_payment", "fine_id", "traffic_fine", "fine_id")]
CHECK_FOREIGN_KEYS_SQL = TARGETS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"constraint\", count(*) AS violations FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for t, c, p, pc in _FK)

CHECK_PLATE_SEQ_RULE_SQL = TARGETS_CTE + """
SELECT count(*) FILTER (WHERE plate_seq < 1 OR plate_seq > 3) AS violations FROM vehicle_plate
"""

_WIDTHS = {
    "vehicle": {"vin": 17, "owner_national_id": 8, "make": 30, "model": 30, "color": 15,
                "source_vehicle_type": 8, "vehicle_type_code": 2, "source_fuel_desc": 20,
                "powertrain_code": 6, "powertrain_source": 20},
    "vehicle_plate": {"plate_no": 15},
    "traffic_fine": {"fine_no": 10, "plate_no": 15, "location": 30, "status_code": 1, "status": 30,
                     "offender_national_id": 8},
    "traffic_fine_offence": {"offence_code": 4, "offence_desc": 60},
    "traffic_fine_payment": {"method_code": 2, "method": 30},
    "migration_reject": {"source_file": 30, "reason": 60, "detail": 200},
}
CHECK_WIDTHS_SQL = TARGETS_CTE + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS \"table\", '{c}' AS \"constraint\", count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {t}"
     for t, cols in _WIDTHS.items() for c, n in cols.items()]
    + ["SELECT 'vehicle', 'year_built', count(*) FILTER (WHERE abs(year_built) >= 10000) FROM vehicle"])
