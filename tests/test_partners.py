"""Partner, donation and chapter jobs on small feeds made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rollcall import jobs
from rollcall.sources.schemas import FEED_SCHEMAS


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)


@pytest.fixture
def land(spark, tmp_path):
    """Write rows, given as dicts of the columns that matter, as a raw feed."""
    def write(name: str, *rows: dict) -> str:
        schema = FEED_SCHEMAS[name]
        times = {c: at(1) for c in ("created_at", "updated_at", "created_date", "modified_date", "_airbyte_extracted_at")}
        data = [tuple((times | row).get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def test_paid_donations_keep_one_payment_per_subscription(spark, land):
    paid = {"entity": "donations", "payment_status": "paid", "donation_amount": 100.0, "payment_date": at(2)}
    root = land(
        "crm_records",
        paid | {"record_id": 1, "gateway_subscription_id": "s"},
        paid | {"record_id": 2, "gateway_subscription_id": "s", "payment_date": at(3), "tip_amount": 2.5},
        paid | {"record_id": 3}, paid | {"record_id": 4, "gateway_subscription_id": " "},
        paid | {"record_id": 5, "payment_status": "PAYMENT_STATUS.FAILED"},
        paid | {"record_id": 6, "payment_date": dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)},
        paid | {"record_id": 7, "payment_status": None},
        # A later version takes a payment back.
        paid | {"record_id": 8}, paid | {"record_id": 8, "payment_status": "PENDING", "updated_at": at(9)})
    got = {r.donation_id: r.total for r in jobs.paid_donations(spark, root).collect()}
    assert got == {2: Decimal("102.50"), 3: Decimal(100), 4: Decimal(100)}


def test_validated_mapping_names_each_failed_check(spark, land):
    good = {"chapter_id": "7", "cho_id": " 5 ", "worknode_id": "1", "fundraiser_id": "9", "engine": "E2", "chapter_status": "Active"}
    land("volunteers", {"_id": "u", "user_id_number": 5})
    root = land(
        "chapter_sheet", good | {"row_id": "good"},
        good | {"row_id": "lead", "chapter_id": "8", "cho_id": "6", "fundraiser_id": "x1"},
        {"row_id": "empty"},
        good | {"row_id": "twin a", "chapter_id": "3", "fundraiser_id": "4"},
        good | {"row_id": "twin b", "chapter_id": "3", "fundraiser_id": "4 ", "worknode_id": " "})
    got = {r.row_id: r.issues for r in jobs.validated_mapping(spark, root).collect()}
    assert got == {
        "good": None, "lead": "fundraiser is not a number; unknown lead", "empty": "unknown engine; unknown status",
        "twin a": "chapter and lead repeat; fundraiser repeats",
        "twin b": "active without worknode_id; chapter and lead repeat; fundraiser repeats"}


def test_reconciliation_shows_schools_of_either_side(spark, land):
    land("schools", *[{"_id": f"s{i}", "partner_id": i, "partner_name": f"School {i}", "is_removed": False} for i in (1, 2)])
    land("children", *[{"_id": f"c{i}", "child_id": i, "school_id": "s1", "is_active": i > 1, "is_removed": False} for i in (1, 2, 3)])
    land("removals", {"_id": "r", "child_removal_log_id": 1, "school_id": "s1", "removal_reason": "Inactive", "is_removed": False},
         {"_id": "t", "child_removal_log_id": 2, "school_id": "s1", "removal_reason": "Inactive", "is_removed": True})
    partner = {"entity": "partners", "is_removed": False, "partner_name": "P"}
    agreement = {"entity": "partner_agreements", "is_removed": False, "conversion_stage": "converted"}
    root = land("crm_records", *[partner | {"record_id": i} for i in (1, 3, 4)],
                agreement | {"record_id": 1, "partner_id": 1}, agreement | {"record_id": 2, "partner_id": 3},
                agreement | {"record_id": 3, "partner_id": 4}, agreement | {"record_id": 4, "partner_id": 4, "conversion_stage": "dropped"},
                {"entity": "mous", "record_id": 1, "partner_id": 1, "mou_status": "active", "confirmed_child_count": 4})
    got = {r.school_id: r[2:] for r in jobs.school_reconciliation(spark, root).collect()}
    assert got == {1: ("both", "ACTIVE", 4, 2, 50.0, "inactive: 1"), 2: ("ops", "NOT_CONVERTED", None, 0, None, None),
                   3: ("crm", "ACTIVE", None, 0, None, None), 4: ("crm", "DROPPED_AFTER_CONVERSION", None, 0, None, None)}


def test_fundraising_lists_recruits_who_raised_nothing(spark, land):
    land("volunteers", *[{"_id": f"u{i}", "user_id_number": i, "user_display_name": f"User {i}"} for i in (1, 2, 3)])
    land("recruits", {"_id": "a", "school_volunteer_id": 1, "volunteer_id": "u1", "is_removed": False},
         {"_id": "b", "school_volunteer_id": 2, "volunteer_id": "u2", "is_removed": False},
         {"_id": "c", "school_volunteer_id": 3, "volunteer_id": "u3", "is_removed": True})
    paid = {"entity": "donations", "payment_status": "paid", "payment_date": at(2)}
    root = land("crm_records", paid | {"record_id": 1, "fundraiser_id": 2, "donation_amount": 500.0},
                paid | {"record_id": 2, "fundraiser_id": 9, "donation_amount": 20.0, "tip_amount": 1.0})
    got = {r.user_id: (r.name, r.is_recruit, r.donations, r.raised, r.reached) for r in jobs.fundraising_summary(spark, root).collect()}
    assert got == {1: ("User 1", True, 0, Decimal(0), False), 2: ("User 2", True, 1, Decimal(500), True), 9: (None, False, 1, Decimal(21), False)}


def test_chapter_feeds_compare_fundraisers_as_text(spark, land):
    land("crm_records", {"entity": "partners", "record_id": 7})
    row = {"chapter_status": " Active", "chapter_id": "7"}
    root = land("chapter_sheet", row | {"row_id": "a", "fundraiser_id": "9"}, row | {"row_id": "b", "fundraiser_id": "10 "}, row | {"row_id": "c"},
                {"row_id": "d", "chapter_id": "7", "chapter_status": "Closed", "fundraiser_id": "1"},
                row | {"row_id": "e", "chapter_id": "E1_3", "fundraiser_id": "5"}, {"row_id": "f"})
    got = {(r.feed, r.row_id) for r in jobs.chapter_feeds(spark, root).collect()}
    assert got == {("mapping", x) for x in "abcd"} | {("chapters", "b"), ("chapters", "e")}


def test_mapping_dimension_has_removed_schools_and_the_best_row(spark, land):
    land("schools", {"_id": "s1", "partner_id": 1, "partner_name": "One", "city": "Rampur", "is_removed": True},
         {"_id": "s2", "partner_id": 2, "partner_name": "Two", "is_removed": None})
    lead = {"user_role": "ROLE_CODE.CHO", "is_active": True, "city": " Rampur "}
    land("volunteers", lead | {"_id": "a", "user_id_number": 5}, lead | {"_id": "b", "user_id_number": 6, "created_date": at(5)},
         lead | {"_id": "c", "user_id_number": 7, "created_date": at(9), "is_active": False})
    root = land("chapter_sheet", {"row_id": "1", "chapter_id": "1", "chapter_status": "Closed", "fundraiser_id": "1", "engine": "E1"},
                {"row_id": "2", "chapter_id": "1", "chapter_status": "Active", "fundraiser_id": "8", "engine": "E2"},
                {"row_id": "3", "chapter_id": "1", "chapter_status": "active", "fundraiser_id": "9", "engine": "E3"})
    got = {r.school_id: (r.is_removed, r.engine, r.lead_id) for r in jobs.chapter_mapping_dimension(spark, root).collect()}
    assert got == {1: (True, "E2", 6), 2: (None, None, None)}


def test_crm_entities_keep_the_latest_version(spark, land):
    root = land("crm_records", {"entity": "partners", "record_id": 1, "partner_name": "Old"},
                {"entity": "partners", "record_id": 1, "partner_name": " New ", "updated_at": at(3)},
                {"entity": "mous", "record_id": 1, "partner_id": 1, "mou_status": "active"}, {"entity": "donations", "record_id": 1})
    got = {(r.entity, r.record_id): (r.name, r.stage) for r in jobs.crm_entities(spark, root).collect()}
    assert got == {("partners", 1): ("New", None), ("mous", 1): (None, "active")}


def test_partner_master_dates_the_last_change_of_anything(spark, land):
    land("volunteers", {"_id": "u", "user_id_number": 5, "user_display_name": "Lead"})
    partner = {"entity": "partners", "is_removed": False, "partner_name": "P"}
    root = land("crm_records", *[partner | {"record_id": i} for i in (1, 2, 3)], partner | {"record_id": 4, "partner_name": " "},
                {"entity": "partner_cos", "record_id": 1, "partner_id": 1, "co_id": 5, "updated_at": at(4)},
                {"entity": "partner_cos", "record_id": 2, "partner_id": 1, "co_id": 6, "created_at": at(3)},
                {"entity": "meetings", "record_id": 1, "partner_id": 2, "meeting_date": dt.date(2025, 5, 5), "updated_at": at(7)})
    got = {r.partner_id: (r.co_name, r.last_meeting, r.changed_at.day) for r in jobs.partner_master(spark, root).collect()}
    assert got == {1: ("Lead", None, 4), 2: (None, dt.date(2025, 5, 5), 7), 3: (None, None, 1)}


def test_event_attendance_reads_the_status(spark, land):
    event = {"entity": "applications", "opportunity_type": "OPPORTUNITY_TYPE.EVENT"}
    root = land("crm_records", event | {"record_id": 1, "application_status": "APPLICATION_STATUS.PRESENT"}, event | {"record_id": 2, "application_status": "absent"},
                event | {"record_id": 3}, event | {"record_id": 4, "opportunity_type": "FELLOWSHIP"})
    assert {r.application_id: r.attended for r in jobs.event_attendance(spark, root).collect()} == {1: True, 2: False, 3: None}


def test_each_donation_is_credited_by_the_first_rule_that_fits(spark, land):
    people = {1: "VOLUNTEER", 2: "VOLUNTEER", 3: "VOLUNTEER", 4: "APPLICANT", 5: "APPLICANT", 6: "CO", 7: "APPLICANT"}
    land("volunteers", *[{"_id": f"u{i}", "user_id_number": i, "user_role": f"ROLE_CODE.{role}"} for i, role in people.items()])
    land("schools", {"_id": "s", "partner_id": 70, "partner_name": "Hill School", "is_removed": False})
    recruit = {"is_removed": False}
    # The first fits the roster and the centre, and is the organiser of a chapter, too.
    land("recruits", recruit | {"_id": "a", "school_volunteer_id": 1, "volunteer_id": "u1", "school_id": "s", "worknode_id": 11},
         recruit | {"_id": "b", "school_volunteer_id": 2, "volunteer_id": "u2", "school_id": "unknown", "worknode_id": 11},
         {"_id": "c", "school_volunteer_id": 3, "volunteer_id": "u3", "school_id": "s", "is_removed": True})
    land("chapter_sheet", {"row_id": "1", "engine": "e1", "chapter_id": "E1_1", "chapter_name": "Lake Home", "worknode_id": " 11", "fundraiser_id": "3", "co_id": "5"},
         {"row_id": "2", "engine": "E1", "chapter_id": "E1_2", "chapter_name": "river home", "co_id": "1"})
    gift = {"entity": "donations", "donation_amount": 10.0}
    root = land("crm_records", {"entity": "partners", "record_id": 90, "partner_name": "The River Home (East)", "is_removed": False},
                {"entity": "partner_cos", "record_id": 1, "partner_id": 90, "co_id": 4},
                *[gift | {"record_id": i, "fundraiser_id": i} for i in (*people, 99)], gift | {"record_id": 100}, gift | {"record_id": 101, "fundraiser_id": 1, "tip_amount": 2.5})
    found = jobs.donation_attribution(spark, root).collect()
    assert {r.donation_id: (r.rule, r.track, r.chapter_name) for r in found} == {
        1: ("roster", "E2", "Hill School"), 101: ("roster", "E2", "Hill School"), 2: ("centre", "E1", "Lake Home"), 3: ("campaign", "E1", "Lake Home"),
        4: ("name", "E1", "river home"), 5: ("organiser", "E1", "Lake Home"), 6: ("role", "E1", "CO"), 7: ("none", None, None),
        99: ("none", None, None), 100: ("none", None, None)}
    assert len(found) == 10 and {r.pledged for r in found} == {Decimal(10), Decimal("12.50")}
