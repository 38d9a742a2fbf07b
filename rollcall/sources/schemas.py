"""Declared schemas of the raw operational feeds, as the loader lands them.

Every feed keeps one row per record *version*. Opaque ids (``_id`` and every
string ``*_id`` column) are text; integer business ids are ``long``;
instants are UTC ``timestamp``; ``_airbyte_extracted_at`` is the load time.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

S, L, B, T, I = StringType(), LongType(), BooleanType(), TimestampType(), IntegerType()
D, N = DateType(), DoubleType()


def _schema(*fields) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


_AUDIT = (("created_date", T), ("modified_date", T), ("_airbyte_extracted_at", T))

OPS_SCHEMAS: dict[str, StructType] = {
    "academic_years": _schema(
        ("_id", S), ("academic_year_id", L), ("label", S), ("is_active", B),
        ("created_by", S), *_AUDIT),
    "schools": _schema(
        ("_id", S), ("partner_id", L), ("partner_name", S), ("city", S), ("state", S),
        ("co_id", S), ("converted", B), ("confirmed_child_count", I),
        ("mou_start_date", T), ("mou_end_date", T), ("is_removed", B), *_AUDIT),
    "school_years": _schema(
        ("_id", S), ("school_academic_year_id", L), ("school_id", S),
        ("academic_year_id", S), ("is_removed", B), ("is_active", B),
        ("created_by", S), *_AUDIT),
    "sections": _schema(
        ("_id", S), ("class_section_id", L), ("section_name", S), ("class_name", S),
        ("school_id", S), ("school_academic_year_id", S), ("academic_year", S),
        ("is_active", B), ("is_removed", B), *_AUDIT),
    "slots": _schema(
        ("_id", S), ("slot_id", L), ("slot_name", S), ("academic_year", S),
        ("day_of_week", S), ("start_time", T), ("end_time", T), ("is_recurring", B),
        ("school_id", S), ("school_academic_year_id", S), ("is_active", B),
        ("is_removed", B), *_AUDIT),
    "scheduled_classes": _schema(
        ("_id", S), ("slot_class_section_id", L), ("slot_id", S),
        ("class_section_id", S), ("subject_name", S), ("academic_year", S),
        ("is_active", B), ("is_removed", B), *_AUDIT),
    "stints": _schema(
        ("_id", S), ("slot_class_section_volunteer_id", L), ("slot_class_section_id", S),
        ("volunteer_id", S), ("academic_year", S), ("is_active", B), ("is_removed", B),
        *_AUDIT),
    "volunteers": _schema(
        ("_id", S), ("user_id_number", L), ("user_display_name", S), ("user_role", S),
        ("contact_number", DecimalType(20, 0)), ("user_login", S), ("city", S),
        ("state", S), ("reporting_manager_user_id", L), ("is_active", B), *_AUDIT),
    "children": _schema(
        ("_id", S), ("child_id", L), ("first_name", S), ("last_name", S), ("gender", S),
        ("dob", T), ("date_of_enrollment", T), ("age", I), ("school_id", S),
        ("is_active", B), ("is_removed", B), *_AUDIT),
    "enrolments": _schema(
        ("_id", S), ("child_class_section_id", L), ("child_id", S),
        ("class_section_id", S), ("academic_year", S), ("is_active", B),
        ("is_removed", B), *_AUDIT),
    "holidays": _schema(
        ("_id", S), ("school_holiday_id", L), ("school_id", S), ("holiday_reason", S),
        ("holiday_description", S), ("start_date", T), ("end_date", T),
        ("is_active", B), ("is_removed", B), *_AUDIT),
    "attendance_forms": _schema(
        ("id", S), ("collection", S), ("v", DecimalType(20, 0)), ("main", S),
        ("tags", S), ("meta", S), ("last_activity", S), ("kp_date_created", S),
        ("kp_date_last_saved", S), ("kp_published_status", S),
        ("_airbyte_extracted_at", T)),
}

# Business id column of each versioned ops entity.
BUSINESS_KEYS: dict[str, str] = {
    "academic_years": "academic_year_id",
    "schools": "partner_id",
    "school_years": "school_academic_year_id",
    "sections": "class_section_id",
    "slots": "slot_id",
    "scheduled_classes": "slot_class_section_id",
    "stints": "slot_class_section_volunteer_id",
    "volunteers": "user_id_number",
    "children": "child_id",
    "enrolments": "child_class_section_id",
    "holidays": "school_holiday_id",
    "removals": "child_removal_log_id",
    "recruits": "school_volunteer_id",
}

RAW_TABLES = list(OPS_SCHEMAS)

# Feeds beside the ops application: partner relations, the chapters' hand-kept sheet, and the logs
# of children who left and of volunteers recruited for a school.
FEED_SCHEMAS: dict[str, StructType] = OPS_SCHEMAS | {
    "crm_records": _schema(
        ("entity", S), ("record_id", L), ("partner_id", L), ("is_removed", B), ("state_name", S),
        ("state_id", L), ("city_name", S), ("partner_name", S), ("city_id", L), ("pincode", I),
        ("interested", B), ("lead_source", S), ("school_type", S), ("partner_affiliation_type", S),
        ("address_line_1", S), ("total_child_count", I), ("low_income_resource", B), ("classes", S),
        ("created_by", L), ("conversion_stage", S), ("agreement_drop_date", D),
        ("non_conversion_reason", S), ("potential_child_count", I), ("expected_conversion_day", I),
        ("co_id", L), ("mou_url", S), ("mou_status", S), ("mou_sign_date", D), ("mou_start_date", D),
        ("mou_end_date", D), ("confirmed_child_count", I), ("poc_name", S), ("poc_email", S),
        ("poc_contact", S), ("poc_designation", S), ("poc_id", L), ("user_id", L),
        ("meeting_date", D), ("follow_up_meeting_date", D), ("follow_up_meeting_scheduled", B),
        ("opportunity_id", L), ("opportunity_type", S), ("opportunity_sub_type", S),
        ("application_status", S), ("code_of_conduct", S), ("child_protection", S),
        ("applied_at", T), ("attendance_marked_at", T), ("gateway_subscription_id", S),
        ("fundraiser_id", L), ("donor_name", S), ("donor_email", S), ("campaign_name", S),
        ("payment_status", S), ("donation_type", S), ("donation_amount", N), ("tip_amount", N),
        ("payment_date", T), ("created_at", T), ("updated_at", T), ("_airbyte_extracted_at", T)),
    "chapter_sheet": _schema(
        *[(name, S) for name in ("row_id", "city_name", "state", "co_id", "chapter_id", "chapter_name",
                                 "worknode_id", "cho_id", "engine", "chapter_status",
                                 "sourcing_campaign_code", "fundraiser_id", "fundraiser_name")],
        ("_airbyte_extracted_at", T)),
    "removals": _schema(
        ("_id", S), ("child_removal_log_id", L), ("child_id", S), ("school_id", S), ("co_id", S),
        ("removal_reason", S), ("other_details", S), ("is_active", B), ("is_removed", B), *_AUDIT),
    "recruits": _schema(
        ("_id", S), ("school_volunteer_id", L), ("school_id", S), ("volunteer_id", S),
        ("worknode_id", L), ("academic_year", S), ("is_active", B), ("is_removed", B), *_AUDIT),
}
