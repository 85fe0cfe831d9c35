"""Loading raw exports: odd rows written by hand come back typed and unchanged."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from forkcast.sources.raw import clean_names, load_json_exports, read_inspection_csv


def test_names_are_cleaned_and_kept_apart():
    headings = ["Restaurant Name", "Owner's  (No.)", "Grade", "grade ", "Grade 1", "GRADE", "_Zip_"]
    assert clean_names(headings) == ["restaurant_name", "owners_no", "grade", "grade_1", "grade_1_1", "grade_2", "zip"]


def test_inspection_csv(spark, tmp_path):
    # Made-up rows with every kind of field that a reader may get wrong.
    (tmp_path / "a.csv").write_text(
        'Serial Number,Zip,Demerits,Grade,Demerits,Grade,Inspection Date\n'
        '1,00123,3,A,,"",07/04/2016 12:00:00 AM\n'
        '2," x ",,"a ""b"", c\nd",5,B,02/30/2015 12:00:00 AM\n'
        '3,,0,\\N,1,,\n', encoding="utf-8")
    got = read_inspection_csv(spark, str(tmp_path))
    assert got.columns == ["serial_number", "zip", "demerits", "grade", "demerits_1", "grade_1", "inspection_date"]
    assert sorted(map(tuple, got.collect())) == [
        ("1", "00123", 3, "A", None, "", dt.date(2016, 7, 4)),
        ("2", " x ", None, 'a "b", c\nd', 5, "B", None),
        ("3", None, 0, "\\N", 1, None, None)]


def test_json_exports(spark, tmp_path):
    business = {"business_id": ["b1"], "name": ["12"], "address": [" \"a\\b\"\né "], "city": [""], "state": None, "stars": [3.5],
                "review_count": [7], "is_open": [1], "type": ["business"], "attributes": ["one"], "categories": [], "hours": None}
    tip = {"text": ["01"], "date": None, "likes": [2], "business_id": ["b1"], "user_id": ["u"]}
    files = {"business": [business], "tips": [tip, tip], "checkins": [{"business_id": ["b1"], "time": ["Mon-1:2"], "type": ["checkin"]}]}
    for name, rows in files.items():
        (tmp_path / f"{name}.json").write_text("".join(json.dumps(r) + "\n" for r in rows), encoding="utf-8")
    tables = load_json_exports(spark, str(tmp_path), str(tmp_path / "typed"))
    row = tables.business.first().asDict()
    assert {k: row[k] for k in business} == {k: v[0] if isinstance(v, list) and k not in ("attributes", "categories") else v for k, v in business.items()}
    assert [tuple(r) for r in tables.tips.collect()] == [("01", None, 2, "b1", "u")] * 2
    assert [tuple(r) for r in tables.checkins.collect()] == [("b1", ["Mon-1:2"], "checkin")]
    with pytest.raises(Exception, match="already exists"):
        load_json_exports(spark, str(tmp_path), str(tmp_path / "typed"))
