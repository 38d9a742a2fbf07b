"""Data-quality audits of the raw ops feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import weekday_number
from rollcall.operators import (check_freshness as freshness_of, check_has_child,
                                check_key_collisions, check_relationships, count_violations, validate_rows)
from rollcall.plans.entities import Ops, live
from rollcall.sources import BUSINESS_KEYS, RAW_TABLES

# Tables whose business ids are audited for collisions, with the id column.
COLLISION_KEYS = [
    ("enrolments", "child_class_section_id"), ("holidays", "school_holiday_id"),
    ("sections", "class_section_id"), ("slots", "slot_id"),
    ("scheduled_classes", "slot_class_section_id"),
    ("stints", "slot_class_section_volunteer_id"),
    ("school_years", "school_academic_year_id"), ("children", "child_id"),
]

# Opaque parent references checked for orphans: (table, column, parent table).
PARENT_REFERENCES = [
    ("stints", "slot_class_section_id", "scheduled_classes"),
    ("stints", "volunteer_id", "volunteers"),
    ("scheduled_classes", "slot_id", "slots"),
    ("scheduled_classes", "class_section_id", "sections"),
    ("enrolments", "child_id", "children"),
    ("enrolments", "class_section_id", "sections"),
    ("sections", "school_academic_year_id", "school_years"),
    ("slots", "school_academic_year_id", "school_years"),
    ("children", "school_id", "schools"),
    ("holidays", "school_id", "schools"),
    ("school_years", "school_id", "schools"),
]

#: What each feed's columns must keep, beside its key and times, which are never missing.
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
CRM_ENTITIES = ["applications", "cities", "donations", "meetings", "mous", "partner_agreements", "partner_cos", "partners", "poc_partners", "pocs", "states"]
COLUMN_RULES = {
    "academic_years": {"not_null": ["label", "is_active"]},
    "schools": {"not_null": ["partner_name", "city", "is_removed"], "ranges": {"confirmed_child_count": (0, 5000)}},
    "school_years": {"not_null": ["school_id", "academic_year_id", "is_active"]},
    "sections": {"not_null": ["school_id", "school_academic_year_id", "is_removed"]},
    "slots": {"not_null": ["school_id", "start_time", "end_time"], "accepted": {"day_of_week": WEEKDAYS}},
    "scheduled_classes": {"not_null": ["slot_id", "class_section_id", "subject_name"]},
    "stints": {"not_null": ["slot_class_section_id", "volunteer_id"]},
    "volunteers": {"not_null": ["user_display_name", "user_role", "city"], "ranges": {"contact_number": (1_000_000_000, None)}},
    "children": {"not_null": ["first_name", "last_name", "school_id"], "accepted": {"gender": ["Male", "Female", "Other"]}, "ranges": {"age": (3, 20)}},
    "enrolments": {"not_null": ["child_id", "class_section_id"]},
    "holidays": {"not_null": ["school_id", "start_date", "end_date"]},
    "attendance_forms": {"accepted": {"collection": ["childAttendance", "volunteerAttendance"]}},
    "crm_records": {"accepted": {"entity": CRM_ENTITIES}, "ranges": {"donation_amount": (0, None), "tip_amount": (0, None), "confirmed_child_count": (0, 5000)}},
    "chapter_sheet": {"not_null": ["chapter_id", "engine", "chapter_status"], "unique": ["row_id"], "accepted": {"engine": ["E1", "E2"]}},
    "removals": {"not_null": ["child_id", "removal_reason"]},
    "recruits": {"not_null": ["school_id", "volunteer_id", "academic_year"]},
}

FRESHNESS_WARN_HOURS = 12
FRESHNESS_FAIL_HOURS = 24


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_has_volunteer(ops: Ops) -> DataFrame:
    """Live scheduled classes with no stint row at all (any version, removed or not)."""
    cls = ops.scheduled_classes.where(live())
    bare = check_has_child(cls, "scheduled_class_uid", ops.raw("stints"), "slot_class_section_id")
    return bare.select("scheduled_class_id", "scheduled_class_uid")


def key_collisions(ops: Ops) -> DataFrame:
    """Business ids shared by two or more records, per table."""
    return _union([check_key_collisions(ops.raw(t), t, k) for t, k in COLLISION_KEYS])


def duplicate_contacts(ops: Ops) -> DataFrame:
    """Ops users sharing the last ten digits of a phone number, with the group size.

    The group size is a grouped count joined back on the phone key, not a
    window, so one very common number does not gather its users into one task.
    """
    v = ops.latest_volunteers.where(F.col("phone").isNotNull())
    digits = F.regexp_replace(F.col("phone").cast("string"), r"[^0-9]", "")
    v = v.withColumn("phone_key", F.substring(digits, -10, 10))
    sizes = v.groupBy(F.col("phone_key").alias("_k")).agg(
        F.count_distinct("volunteer_uid").alias("group_size")).where(F.col("group_size") >= 2)
    return v.join(sizes, v["phone_key"] == sizes["_k"], "inner").select(
        "volunteer_uid", "volunteer_id", "phone_key", "group_size")


def orphan_references(ops: Ops) -> DataFrame:
    """Opaque parent ids that match no record of the parent table (any version)."""
    return _union([check_relationships(ops.raw(t), c, ops.raw(p), "_id", t)
                   for t, c, p in PARENT_REFERENCES])


def check_freshness(ops: Ops, as_of) -> DataFrame:
    """Per raw table, age in hours of the newest load against the warn and fail thresholds."""
    return _union([freshness_of(ops.raw(t), t, "_airbyte_extracted_at", as_of,
                                FRESHNESS_WARN_HOURS, FRESHNESS_FAIL_HOURS) for t in RAW_TABLES])


def validate_slots(ops: Ops) -> DataFrame:
    """Annotate every latest slot with data-quality messages, a count and a pass flag."""
    s = ops.latest("slots")
    sy = ops.uid_map("school_years").select(F.col("uid").alias("_sy"), F.col("id").alias("_sy_id"))
    s = s.join(sy, s["school_academic_year_id"] == sy["_sy"], "left")
    names = (s.groupBy(F.col("school_academic_year_id").alias("_g"), F.col("slot_name").alias("_n"))
             .agg(F.count("*").alias("_same")))
    s = s.join(names, (s["school_academic_year_id"].eqNullSafe(names["_g"]))
               & (s["slot_name"].eqNullSafe(names["_n"])), "left")
    rules = [
        ("bad weekday", weekday_number("day_of_week").isNull()),
        ("no end time", F.col("end_time").isNull()),
        ("end before start", F.col("end_time") <= F.col("start_time")),
        ("unknown school year", F.col("_sy_id").isNull()),
        ("duplicate name", F.col("_same") > 1),
    ]
    return validate_rows(s, rules).select("slot_id", "issues", "n_issues", "is_valid")


def column_checks(ops: Ops) -> DataFrame:
    """Count, for every feed, the rows that break a rule of one of its columns. Each feed is read once."""
    times = ["created_date", "modified_date"]
    parts = []
    for table, rules in COLUMN_RULES.items():
        rows = ops.raw(table)
        key = [BUSINESS_KEYS[table]] if table in BUSINESS_KEYS else []
        required = [*key, *[c for c in times if c in rows.columns], "_airbyte_extracted_at", *rules.get("not_null", [])]
        parts.append(count_violations(rows, table, **{**rules, "not_null": required}))
    return _union(parts)
