"""JSON exports load; each record that can't be read is a reject. All records are made up for the test."""

from __future__ import annotations
from legacyshift.plans.sources import FINE_RECORD
from legacyshift.session import work_dir
from legacyshift.sources.files import write_text
from legacyshift.sources.json_records import NOT_JSON, WRONG_TYPE, read_json_records

VEHICLES = '''{"isn":1,"reg_num":"AB 1","vin":"MADEUPVIN00000001","car_details":{"make":"M"}}
{"isn":2,"reg_num":"AB 2","vin":"MADEUPVIN00000002"
'''
FINES = '''{"isn":10,"fine_no":"F1","plate_no":"AB 1","amount":25.00,"location":"a\\nb","offence_codes":["X",null],"extra":1}

{"isn": 11, "fine_no":"F2","plate_no":"AB 2","payments":[{"pay_date":20240101,"pay_amt":5.5}]}
{"isn":12,"amount":"n/a"}
{"isn":13,"offence_codes":"X"}
no record
'''


def test_faulty_lines_are_rejected_with_their_key(spark):
    path = f"{work_dir(spark, 'json-test')}/fines.json"
    write_text(spark, path, FINES)
    sound, faulty = read_json_records(spark, path, FINE_RECORD, "isn", "fines")
    assert sorted((r.isn, r.location, r.offence_codes) for r in sound.collect()) == [(10, "a\nb", ["X", None]), (11, None, None)]
    assert sorted(((r.source_isn, r.reason) for r in faulty.collect()), key=str) == [
        (12, WRONG_TYPE), (13, WRONG_TYPE), (None, NOT_JSON)]
