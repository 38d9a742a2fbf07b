"""Held sessions, placements against marks, folded answers and one-scan checks, on feeds made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rollcall import jobs
from rollcall.sources.schemas import FEED_SCHEMAS


def at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2026, month, day, 12, tzinfo=dt.timezone.utc)


def form(kind: str, key: str, session: str, mark: str = "TRUE", volunteer: int = 1, child: int | None = None, class_id: int = 5, **answers) -> dict:
    """A submission in the form store's layout, invented for the test."""
    main = {f"{kind}_attendance": {"value": mark}, f"{kind}_start_date": f"{session}T10:00:00", f"{kind}_entryLastUpdatedDate": f"{session}T12:00:00"}
    ids = {"partnerId": 1, "slotClassSectionId": class_id, "volunteerId": volunteer, "childId": child}
    return {"id": key, "collection": kind, "main": json.dumps(main | {f"{kind}_{q}": a for q, a in answers.items()}),
            "tags": json.dumps({tag: {"data": [{"tagId": i}]} for tag, i in ids.items() if i is not None})}


@pytest.fixture
def root(spark, tmp_path):
    """One school with a class on Mondays that changed its subject and then stopped."""
    times = {c: at(1, 1) for c in ("created_date", "modified_date", "_airbyte_extracted_at")}
    keep = {"is_removed": False, "is_active": True}
    section = {"class_name": "Class 5", "school_id": "s", "school_academic_year_id": "sy", "academic_year": "y"} | keep
    version = {"_id": "c", "slot_class_section_id": 5, "slot_id": "t", "class_section_id": "x", "created_date": at(1, 10)} | keep
    people = {1: "Asha", 2: "Bina"}
    rows = {
        "academic_years": [{"_id": "y", "academic_year_id": 1, "label": "2025-2026", "is_active": True}],
        "schools": [{"_id": "s", "partner_id": 1, "partner_name": "Hill", "is_removed": False}],
        "school_years": [{"_id": "sy", "school_academic_year_id": 1, "school_id": "s", "academic_year_id": "y"} | keep],
        "sections": [{"_id": "x", "class_section_id": 1, "section_name": "A"} | section, {"_id": "z", "class_section_id": 2, "section_name": "B"} | section],
        "slots": [{"_id": "t", "slot_id": 1, "slot_name": "M", "day_of_week": "Monday", "school_id": "s", "school_academic_year_id": "sy"} | keep],
        "scheduled_classes": [version | {"modified_date": at(1, 20), "subject_name": " ART"},
                              version | {"modified_date": at(2, 2), "subject_name": "music"},
                              version | {"modified_date": at(3, 1), "subject_name": "music", "is_active": False}],
        "stints": [{"_id": "a", "slot_class_section_volunteer_id": 1, "slot_class_section_id": "c", "volunteer_id": "u1", "created_date": at(1, 10),
                    "modified_date": at(2, 5), "is_removed": False, "is_active": False},
                   {"_id": "b", "slot_class_section_volunteer_id": 2, "slot_class_section_id": "c", "volunteer_id": "u2", "created_date": at(2, 16)} | keep],
        "volunteers": [{"_id": f"u{i}", "user_id_number": i, "user_display_name": name, "city": "Rampur"} for i, name in people.items()],
        "children": [{"_id": f"k{i}", "child_id": i, "school_id": "s"} | keep for i in (1, 2)],
        "enrolments": [{"_id": f"e{i}", "child_class_section_id": i, "child_id": f"k{i}", "class_section_id": "x"} | keep for i in (1, 2)],
        "attendance_forms": [
            # Mondays: before the class existed, in its first state, on the day of a change, between mentors and after its end.
            *[form("volunteerAttendance", f"v{i}", day) for i, day in enumerate(["2026-01-05", "2026-01-12", "2026-02-02", "2026-02-09", "2026-03-02"])],
            form("childAttendance", "c1", "2026-02-02", child=1), form("childAttendance", "c2", "2026-02-02", "FALSE", child=1),
            form("childAttendance", "c3", "2026-02-09", child=9), form("childAttendance", "c4", "2026-02-09", child=1, class_id=None),
            form("volunteerAttendance", "w1", "2026-02-02", volunteer=2, q5="good", q1_1="yes", q2_2="unused"),
            form("volunteerAttendance", "w2", "2026-02-02", volunteer=2, q5="better")]}
    for name, found in rows.items():
        schema = FEED_SCHEMAS[name]
        data = [tuple((times | row).get(c) for c in schema.names) for row in found]
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_sessions_have_the_class_as_it_was_on_the_day(spark, root):
    found = {str(r.session_day)[5:]: r for r in jobs.class_sessions(spark, root).collect()}
    assert {day: (r.subject_name, r.class_state, r.mentor_name, r.stand_in_id, r.children_present) for day, r in found.items()} == {
        "01-05": (None, None, None, None, 0), "01-12": ("Art", "active", "Asha", None, 0), "02-02": ("Music", "active", "Asha", None, 1),
        "02-09": ("Music", "active", None, None, 1), "03-02": ("Music", "inactive", "Bina", 1, 0)}
    assert {(r.city, r.school_name) for r in found.values()} == {("Rampur", "Hill")}


def test_placements_are_compared_with_marks(spark, root):
    day = lambda n: dt.date(2026, 2, n)
    assert sorted(map(str, map(tuple, jobs.enrollment_reconciliation(spark, root).collect()))) == sorted(map(str, [
        (1, 5, True, True, 2, day(2), day(2)), (2, 5, True, False, 0, None, None), (9, 5, False, True, 1, day(9), day(9)),
        (1, None, False, True, 1, day(9), day(9))]))


def test_roster_has_the_newest_answers_of_the_session(spark, root):
    found = {(str(r.session_day)[5:], r.child_id): r for r in jobs.roster_attendance(spark, root).collect()}
    assert {k: (r.is_marked, r.attended, r.answer_q5, r.answer_q1_1, r.answer_q2_1) for k, r in found.items()} == {
        ("02-02", 1): (True, True, "better", "yes", None), ("02-02", 2): (False, None, "better", "yes", None),
        ("02-09", 1): (False, None, None, None, None), ("02-09", 2): (False, None, None, None, None)}


def test_each_feed_is_scanned_once_for_all_its_checks(spark, small_dir):
    found = jobs.column_checks(spark, small_dir)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == len(FEED_SCHEMAS)
    rows = {(r.table_name, r.column_name, r.check_name): (r.violations, r.rows) for r in found.collect()}
    slots = spark.read.parquet(f"{small_dir}/slots.parquet")
    assert rows["slots", "end_time", "not null"] == (slots.where("end_time is null").count(), slots.count())
    assert {t for t, *_ in rows} == set(FEED_SCHEMAS)
