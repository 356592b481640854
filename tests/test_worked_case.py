"""Nine register records and seven fines, migrated into six tables whose rows were worked out by hand.

All people, plates, VINs and fines here are made up for the test.
"""

from __future__ import annotations

import dataclasses
import datetime
from decimal import Decimal

import pytest

from legacyshift.plans import checks, values
from legacyshift.plans.load import WrittenTargets
from legacyshift.plans.sources import read_fleet_sources
from legacyshift.session import work_dir
from legacyshift.sources.store import TableStore

OCTA, KORV, VOLT, LADE = "OCTZZ1JZW00000201", "KRVZY1JZW00000202", "VOLZZ1JZW00000203", "LADZZ1JZW00000204"
CAR = ("Make", "Model", "RED")
REGISTER = [
    (201, "123ABC", "11111111", CAR, 2001, OCTA, "SEDAN", "PLUG-IN HYBRID"),
    (202, " 456DEF ", "22222222", CAR, 2002, KORV, "HATCH", "PETROL"),
    (203, "789GHI", "33333333", CAR, 2003, VOLT, "ESTATE", "N/A"),
    (204, "321XYZ", " ", CAR, 2004, LADE, "X-OLD", "BENZIN"),
    (205, "90000201", "11111111", CAR, 2001, OCTA + "1", "COACH", "PETROL"),
    (206, "90000202", "11111111", CAR, 2001, OCTA + "2", "SEDAN", None),
    (207, "90000203", "33333333", CAR, 2003, VOLT + "1", "ESTATE", None),
    (208, "90000204", "33333333", CAR, 2003, VOLT + "2", "ESTATE", None),
    (209, "90000205", "33333333", CAR, 2003, VOLT + "3", "ESTATE", None),
]
FINES = [
    (301, "F301", "123ABC", 20240115, 'Main St, "North"', 25, "P", "4", ["SPDA"], [(20240120, 25, "CA")]),
    (302, "F302", "456DEF", 20240220, "Main St", 40, "I", "4", ["SPDB", "PHON"], []),
    (303, "F303", "789GHI", 20240305, "Main St", 55, "P", "4", ["SGNL"], [(20240310, 30, "CC"), (20240231, 25, "??")]),
    (304, "F304", "321XYZ", 0, "Main St", 70, "C", "4", ["PRKG"], []),
    (305, "F305", "90000202", 20240512, "Main St", 85, "A", "4", ["BELT", "none", "SPDA"], []),
    (306, "F306", "90000205", 20240618, "Main St", 100, "I", "4", ["SPDA"], []),
    (307, "F307", "FGN00001", 20240722, "Main St", 115, "X", "4", ["SPDB"], [(20240801, 115, "BT")]),
]


def date(month: int, day: int) -> datetime.date:
    return datetime.date(2024, month, day)


VEHICLES = [
    (1, 201, OCTA, "11111111", *CAR, 2001, "SEDAN", "PC", "PLUG-IN HYBRID", "PHEV", "FUEL_DESC"),
    (2, 202, KORV, "22222222", *CAR, 2002, "HATCH", "PC", "PETROL", "HEV", "VIN_RULE_CONFLICT"),
    (3, 203, VOLT, "33333333", *CAR, 2003, "ESTATE", "PC", "N/A", "UN", "UNKNOWN"),
    (4, 204, LADE, None, *CAR, 2004, "X-OLD", "UN", "BENZIN", "PETROL", "FUEL_DESC"),
]
PLATES = [(1, 1, "123ABC", 201), (2, 1, "456DEF", 202), (3, 1, "789GHI", 203), (4, 1, "321XYZ", 204),
          (1, 2, "90000201", 205), (1, 3, "90000202", 206), (3, 2, "90000203", 207), (3, 3, "90000204", 208)]
LOADED_FINES = [
    (1, 301, "F301", 1, "123ABC", date(1, 15), 'Main St, "North"', Decimal(25), "P", "Paid", "4"),
    (2, 302, "F302", 2, "456DEF", date(2, 20), "Main St", Decimal(40), "I", "Issued", "4"),
    (3, 303, "F303", 3, "789GHI", date(3, 5), "Main St", Decimal(55), "P", "Paid", "4"),
    (4, 304, "F304", 4, "321XYZ", None, "Main St", Decimal(70), "C", "Cancelled", "4"),
    (5, 305, "F305", 1, "90000202", date(5, 12), "Main St", Decimal(85), "A", "Appealed", "4"),
    (6, 306, "F306", None, "90000205", date(6, 18), "Main St", Decimal(100), "I", "Issued", "4"),
    (7, 307, "F307", None, "FGN00001", date(7, 22), "Main St", Decimal(115), "X", "Unknown", "4"),
]
OFFENCES = [(1, 1, "SPDA", 301), (2, 1, "SPDB", 302), (2, 2, "PHON", 302), (3, 1, "SGNL", 303), (4, 1, "PRKG", 304),
            (5, 1, "BELT", 305), (5, 2, "none", 305), (5, 3, "SPDA", 305), (6, 1, "SPDA", 306), (7, 1, "SPDB", 307)]
PAYMENTS = [(1, 301, 1, date(1, 20), Decimal(25), "CA", "Cash"), (3, 303, 1, date(3, 10), Decimal(30), "CC", "Card"),
            (3, 303, 2, None, Decimal(25), "??", "Unknown"), (7, 307, 1, date(8, 1), Decimal(115), "BT", "Bank transfer")]
REJECTS = [
    (1, "traffic_fines.csv", 306, "plate matches no registered vehicle", "fine F306 on plate 90000205"),
    (2, "traffic_fines.csv", 307, "plate matches no registered vehicle", "fine F307 on plate FGN00001"),
    (3, "vehicles.csv", 209, "more than 3 plates registered on one VIN",
     f"plate 90000205 (VIN {VOLT}3, would have been plate 4)"),
]
COUNTS = {"vehicles": 4, "plates": 8, "conservation": 9, "type_mapped": 3, "classified": 4, "from_vin": 1,
          "fines": 7, "offences": 10, "payments": 4, "fines_resolved": 5, "rejects": 3}


@pytest.fixture(scope="module")
def written(spark, sf_tiny):
    sources = read_fleet_sources(spark, sf_tiny)
    fines = [(*row[:5], Decimal(row[5]), *row[6:9], [(day, Decimal(paid), how) for day, paid, how in row[9]]) for row in FINES]
    # every record is delivered twice
    sources = dataclasses.replace(
        sources, vehicle_src=spark.createDataFrame(REGISTER * 2, sources.vehicle_src.schema),
        fine_src=spark.createDataFrame(fines * 2, sources.fine_src.schema))
    return WrittenTargets(TableStore(spark, work_dir(spark, "worked-case")), "run", sources)


@pytest.mark.parametrize("table,rows", [
    ("vehicle", VEHICLES), ("vehicle_plate", PLATES), ("traffic_fine", LOADED_FINES), ("traffic_fine_payment", PAYMENTS),
    ("migration_reject", REJECTS)])
def test_table_holds_the_rows_worked_out(written, table, rows):
    assert sorted(map(tuple, written[table].collect()), key=repr) == sorted(rows, key=repr)


def test_offences(written):
    found = written["traffic_fine_offence"]
    assert sorted(map(tuple, found.drop("offence_desc").collect())) == OFFENCES
    assert [r["source_isn"] for r in found.filter("offence_desc = 'Unknown'").collect()] == [305]


def test_checks_agree(written):
    sources = written.migration.sources
    found = {r["check"]: (r["expected"], r["actual"]) for r in checks.reconcile_checks(sources, written).collect()}
    assert found == {name: (n, n) for name, n in COUNTS.items()}
    assert values.reconcile_values(sources, written, lambda _, df: df.cache()).filter("NOT ok").isEmpty()
