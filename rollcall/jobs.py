"""Runnable warehouse jobs: one function per published table or report.

Every job takes a SparkSession and the folder of raw feeds
(``<root>/<table>.parquet``), plus keyword parameters with documented
defaults, and returns a DataFrame. The ``ops`` keyword hands a job an
existing set of cleaned entities, so several jobs can share them
(``build_warehouse`` does this for a whole build).

Jobs that must persist (the staging job, the dashboard, the quarantine, the
stream) write under a fresh folder of the session's shared checkpoint
directory (``spark.checkpoint.dir``) and return what they wrote, read back.

Run one from the command line::

    python -m rollcall.jobs sessions_summary /data/raw /data/out/sessions_summary
    python -m rollcall.jobs --all /data/raw /data/warehouse
"""

from __future__ import annotations

import datetime as dt
import os
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.plans import (audits, chapters, coverage, dashboards, delivery, donations, forms, migration,
                            partners, people, preflight, sessions, staging)
from rollcall.plans.entities import Ops
from rollcall.session import create_session, work_dir
from rollcall.sources import export_csv, keep_as_table, scan_source, table_path, write_snapshot, write_sorted
from rollcall.streaming import forms_ingest

# Default run date of the reports (no job reads the clock).
AS_OF = dt.date(2027, 1, 1)
# Default instant for the freshness check.
FRESHNESS_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
# Default date range of the attendance ranking: the 2025-2026 programme year.
RANK_START, RANK_END = dt.date(2025, 7, 15), dt.date(2026, 4, 30)
# Default year label of the volunteers-in-school roster.
YEAR_LABEL = "2025-2026"
# Default programme year of new recruits, and the one before it.
RECRUIT_YEARS = "2026-2027", "2025-2026"
# Default first day of the donations report, and the sum a fundraiser should reach.
DONATIONS_SINCE, MILESTONE = dt.date(2025, 4, 1), 500


def _ops(spark, root, ops: Ops | None = None) -> Ops:
    """The entities of a shared build when given, else a fresh set over ``root``."""
    return ops if ops is not None else Ops(spark, root)


# -- cleaned entities --------------------------------------------------------------

def stage_ops_entities(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one cleaned table per ops entity; return the stint-level rows."""
    out_dir = out_dir or work_dir(spark, "staged")
    return staging.stage_ops_entities(spark, root, out_dir)


def latest_schools(spark, root, ops: Ops | None = None):
    """One current record per school with cleaned name and flags."""
    return _ops(spark, root, ops).latest_schools


def latest_children(spark, root, ops: Ops | None = None):
    """One current record per child, school resolved."""
    return _ops(spark, root, ops).latest_children.drop("child_uid")


def latest_volunteers(spark, root, ops: Ops | None = None):
    """One current record per ops user with role label and contact."""
    return _ops(spark, root, ops).latest_volunteers.drop("user_login")


def latest_enrolments(spark, root, ops: Ops | None = None):
    """Current child-to-section links, one per opaque id."""
    return _ops(spark, root, ops).latest_enrolments.drop("created_date")


def latest_holidays(spark, root, ops: Ops | None = None):
    """Current school holidays, one per opaque id, dates as UTC days."""
    return _ops(spark, root, ops).latest_holidays


def school_year_status(spark, root, ops: Ops | None = None):
    """Per school and academic year, the latest status record."""
    return _ops(spark, root, ops).school_year_status


def school_current_status(spark, root, ops: Ops | None = None):
    """Per school, the status of its highest academic year."""
    return _ops(spark, root, ops).school_current_status


def dim_slot(spark, root, ops: Ops | None = None):
    """Live slots with weekday and duration in minutes."""
    return _ops(spark, root, ops).dim_slot


def dim_section(spark, root, ops: Ops | None = None):
    """Live sections with class name and school."""
    return _ops(spark, root, ops).dim_section


# -- forms ---------------------------------------------------------------------------

def child_submissions(spark, root, ops: Ops | None = None):
    """Typed child attendance submissions."""
    return forms.child_submissions(_ops(spark, root, ops).raw("attendance_forms"))


def volunteer_submissions(spark, root, ops: Ops | None = None):
    """Typed volunteer attendance submissions with feedback and survey answers."""
    return forms.volunteer_submissions(_ops(spark, root, ops).raw("attendance_forms"))


def form_quarantine(spark, root, out_dir: str | None = None, ops: Ops | None = None):
    """Write clean submissions and the quarantine side by side; return the quarantine.

    The documents are parsed once into a table in ``out_dir`` and both outputs read it, so
    the JSON of each document is parsed once for the two tables.
    """
    raw = _ops(spark, root, ops).raw("attendance_forms")
    out_dir = out_dir or work_dir(spark, "forms")
    parsed = keep_as_table(spark, forms.parse_documents(raw), os.path.join(out_dir, "parsed"))
    write_snapshot(forms.submissions_from_parsed(parsed), os.path.join(out_dir, "submissions"))
    path = write_snapshot(forms.quarantine_from_parsed(parsed), os.path.join(out_dir, "quarantine"))
    return scan_source(spark, path)


def forms_stream_ingest(spark, root, work: str | None = None,
                        max_files_per_trigger: int | None = None):
    """Ingest the attendance forms of ``root`` as a stream; return the upserted table."""
    work = work or work_dir(spark, "forms-stream")
    return forms_ingest.ingest_available(spark, table_path(root, "attendance_forms"), work,
                                         max_files_per_trigger=max_files_per_trigger)


# -- delivery facts ----------------------------------------------------------------

def volunteer_allocations(spark, root, ops: Ops | None = None):
    """Volunteer stints with validity intervals, school and year."""
    alloc = delivery.volunteer_allocations(_ops(spark, root, ops))
    return alloc.select(*delivery.ALLOCATION_COLUMNS)


def child_allocations(spark, root, ops: Ops | None = None):
    """Children placed on scheduled classes through live section links."""
    return delivery.child_allocations(_ops(spark, root, ops))


def volunteer_attendance_by_date(spark, root, ops: Ops | None = None):
    """Volunteer submissions snapped to their session dates."""
    ops = _ops(spark, root, ops)
    subs = forms.volunteer_submissions(ops.raw("attendance_forms"))
    return delivery.volunteer_attendance_by_date(ops, subs)


def child_attendance_by_date(spark, root, ops: Ops | None = None):
    """Child submissions snapped to their session dates."""
    ops = _ops(spark, root, ops)
    subs = forms.child_submissions(ops.raw("attendance_forms"))
    return delivery.child_attendance_by_date(ops, subs)


def volunteer_session_marks(spark, root, as_of=AS_OF, ops: Ops | None = None):
    """Volunteer marks matched to their class's session on the same or the next day."""
    ops = _ops(spark, root, ops)
    subs = forms.volunteer_submissions(ops.raw("attendance_forms"))
    return delivery.volunteer_session_marks(ops, subs, as_of)


def cancellations(spark, root, as_of=AS_OF, cap: int | None = None,
                  ops: Ops | None = None):
    """Per scheduled class and year, session dates lost to holidays."""
    return delivery.cancellations(_ops(spark, root, ops), as_of, cap)


def cancellation_reasons(spark, root, as_of=AS_OF, cap: int | None = None,
                         ops: Ops | None = None):
    """Cancelled session dates per school, year and reason."""
    return delivery.cancellation_reasons(_ops(spark, root, ops), as_of, cap)


def session_calendar(spark, root, as_of=AS_OF, ops: Ops | None = None):
    """Every weekly session date of every staffed class, marking holidays."""
    return delivery.session_calendar(_ops(spark, root, ops), as_of)


def sessions_summary(spark, root, as_of=AS_OF, ops: Ops | None = None):
    """Per school-year planned, held, cancelled and absent sessions."""
    return dashboards.Facts(_ops(spark, root, ops), as_of).sessions_summary()


def volunteer_consistency(spark, root, as_of=AS_OF, ops: Ops | None = None):
    """Per volunteer, school and year: consistency rate, hours and band."""
    return dashboards.Facts(_ops(spark, root, ops), as_of).volunteer_consistency()


def child_consistency(spark, root, as_of=AS_OF, ops: Ops | None = None):
    """Per child, school and year: consistency rate, hours and band."""
    return dashboards.Facts(_ops(spark, root, ops), as_of).child_consistency()


# -- coverage and staffing ---------------------------------------------------------

def school_child_counts(spark, root, ops: Ops | None = None):
    """Active and dropped children per school."""
    return coverage.school_child_counts(_ops(spark, root, ops))


def school_coverage(spark, root, ops: Ops | None = None):
    """Per school-year sections, slots, classes, volunteers and children."""
    return coverage.school_coverage(_ops(spark, root, ops))


def class_operations(spark, root, ops: Ops | None = None):
    """Per converted school: section scheduling and class staffing mix."""
    return coverage.class_operations(_ops(spark, root, ops))


def school_staffing(spark, root, ops: Ops | None = None):
    """Per converted school: staffed and unstaffed classes, contracted and actual children."""
    return coverage.school_staffing(_ops(spark, root, ops))


def recruitment_targets(spark, root, ops: Ops | None = None):
    """Per converted school: recruitment target, ideal children and rates."""
    return coverage.recruitment_targets(_ops(spark, root, ops))


def volunteers_in_school(spark, root, year_label: str = YEAR_LABEL, ops: Ops | None = None):
    """Distinct active volunteers per school under a year label."""
    return coverage.volunteers_in_school(_ops(spark, root, ops), year_label)


def assignment_tenure(spark, root, as_of=AS_OF, ops: Ops | None = None):
    """Live stint assignments with days since creation."""
    return coverage.assignment_tenure(_ops(spark, root, ops), as_of)


def mou_terms(spark, root, as_of=AS_OF, ops: Ops | None = None):
    """Per school MOU duration, days to expiry and in-force flag."""
    return coverage.mou_terms(_ops(spark, root, ops), as_of)


def child_section_bridge(spark, root, ops: Ops | None = None):
    """Current child-to-section links of live children and sections."""
    return coverage.child_section_bridge(_ops(spark, root, ops))


def partner_child_feed(spark, root, ops: Ops | None = None):
    """Active children with school and newest section, for the partner application."""
    return coverage.partner_child_feed(_ops(spark, root, ops))


def organiser_mapping(spark, root, ops: Ops | None = None):
    """Converted schools with their current organiser's name and login."""
    return coverage.organiser_mapping(_ops(spark, root, ops))


def partner_lifecycle(spark, root, ops: Ops | None = None):
    """Per school lifecycle, contracted and actual children, fulfilment rate."""
    return coverage.partner_lifecycle(_ops(spark, root, ops))


def school_locations(spark, root, ops: Ops | None = None):
    """Per school stored, volunteer-inferred and resolved city and state."""
    return coverage.school_locations(_ops(spark, root, ops))


def user_managers(spark, root, ops: Ops | None = None):
    """Every ops user with their reporting manager's name, role and status."""
    return coverage.user_managers(_ops(spark, root, ops))


def people_feeds(spark, root, ops: Ops | None = None):
    """Active ops users in programme roles."""
    return coverage.people_feeds(_ops(spark, root, ops))


# -- dashboards and reports ---------------------------------------------------------

def dashboard_summary(spark, root, as_of=AS_OF, out_dir: str | None = None, ops: Ops | None = None):
    """Build the flagship dashboard: overwrite its table, export it as CSV, return the table."""
    out_dir = out_dir or work_dir(spark, "dashboard")
    facts = dashboards.Facts(_ops(spark, root, ops), as_of, os.path.join(out_dir, "facts"))
    df = dashboards.dashboard_summary(facts)
    path = write_snapshot(df, os.path.join(out_dir, "dashboard_summary"))
    table = scan_source(spark, path)
    export_csv(table, os.path.join(out_dir, "dashboard_summary_csv"))
    return table


def dashboard_status_mix(spark, root, as_of=AS_OF, work: str | None = None, ops: Ops | None = None):
    """Long-form breakdown of session outcomes and bands per school-year."""
    work = work or work_dir(spark, "status-mix")
    summary = dashboards.dashboard_summary(dashboards.Facts(_ops(spark, root, ops), as_of, work))
    return dashboards.dashboard_status_mix(summary)


def volunteer_consistency_report(spark, root, as_of=AS_OF, ops: Ops | None = None):
    """Volunteer consistency with school name, year status and display name."""
    ops = _ops(spark, root, ops)
    return dashboards.consistency_report(
        dashboards.Facts(ops, as_of).volunteer_consistency(), ops, "volunteer_id")


def child_consistency_report(spark, root, as_of=AS_OF, ops: Ops | None = None):
    """Child consistency with school name and year status."""
    ops = _ops(spark, root, ops)
    return dashboards.consistency_report(
        dashboards.Facts(ops, as_of).child_consistency(), ops, "child_id")


def sessions_distribution(spark, root, as_of=AS_OF, ops: Ops | None = None):
    """Conducted, cancelled and absent sessions as three rows per school-year."""
    return dashboards.sessions_distribution(sessions_summary(spark, root, as_of, ops))


def top_schools_by_attendance(spark, root, start=RANK_START, end=RANK_END, ops: Ops | None = None):
    """Schools with the three highest counts of present child marks, ties included."""
    ops = _ops(spark, root, ops)
    return dashboards.top_schools_by_attendance(
        ops, forms.child_submissions(ops.raw("attendance_forms")), start, end)


def weekly_attendance_counts(spark, root, ops: Ops | None = None):
    """Per school and session week: children present, volunteers attended, forms."""
    return dashboards.weekly_attendance_counts(
        forms.all_submissions(_ops(spark, root, ops).raw("attendance_forms")))


def late_submissions(spark, root, ops: Ops | None = None):
    """Submissions entered seven or more days after the session."""
    return dashboards.late_submissions(
        forms.all_submissions(_ops(spark, root, ops).raw("attendance_forms")))


def resubmitted_entries(spark, root, ops: Ops | None = None):
    """Child attendance entries submitted more than once."""
    return dashboards.resubmitted_entries(
        forms.child_submissions(_ops(spark, root, ops).raw("attendance_forms")))


def pilot_scorecard(spark, root, weeks=dashboards.PILOT_WEEKS, out_dir: str | None = None,
                    ops: Ops | None = None):
    """Per school pilot scorecard over report weeks; also exported as CSV."""
    ops = _ops(spark, root, ops)
    df = dashboards.pilot_scorecard(ops, forms.child_submissions(ops.raw("attendance_forms")),
                                    weeks)
    out_dir = out_dir or work_dir(spark, "pilot")
    path = write_snapshot(df, os.path.join(out_dir, "pilot_scorecard"))
    table = scan_source(spark, path)
    export_csv(table, os.path.join(out_dir, "pilot_scorecard_csv"))
    return table


# -- audits ------------------------------------------------------------------------

def check_has_volunteer(spark, root, ops: Ops | None = None):
    """Live scheduled classes with no stint row at all."""
    return audits.check_has_volunteer(_ops(spark, root, ops))


def key_collisions(spark, root, ops: Ops | None = None):
    """Business ids shared by different records."""
    return audits.key_collisions(_ops(spark, root, ops))


def duplicate_contacts(spark, root, ops: Ops | None = None):
    """Ops users sharing a phone number (last ten digits)."""
    return audits.duplicate_contacts(_ops(spark, root, ops))


def orphan_references(spark, root, ops: Ops | None = None):
    """Parent references that match no record."""
    return audits.orphan_references(_ops(spark, root, ops))


def check_freshness(spark, root, as_of=FRESHNESS_AS_OF, ops: Ops | None = None):
    """Age of the newest load of each raw table against warn and fail limits."""
    return audits.check_freshness(_ops(spark, root, ops), as_of)


def validate_slots(spark, root, ops: Ops | None = None):
    """Every latest slot annotated with data-quality messages."""
    return audits.validate_slots(_ops(spark, root, ops))


# -- migration feeds -----------------------------------------------------------------

def migrate_academic_years(spark, root, ops: Ops | None = None):
    """Academic-year feed with exactly one current year."""
    return migration.migrate_academic_years(_ops(spark, root, ops))


def migrate_children(spark, root, ops: Ops | None = None):
    """Child feed with recoded gender and local dates."""
    return migration.migrate_children(_ops(spark, root, ops))


def migrate_holidays(spark, root, ops: Ops | None = None):
    """Holiday feed with local dates and reasons by prefix."""
    return migration.migrate_holidays(_ops(spark, root, ops))


def migrate_slots(spark, root, ops: Ops | None = None):
    """Slot feed with local times of day and weekday."""
    return migration.migrate_slots(_ops(spark, root, ops))


def migrate_sections(spark, root, ops: Ops | None = None):
    """Section feed inheriting its year from the school-year."""
    return migration.migrate_sections(_ops(spark, root, ops))


def migrate_scheduled_classes(spark, root, ops: Ops | None = None):
    """Scheduled-class feed requiring slot, section and school-year."""
    return migration.migrate_scheduled_classes(_ops(spark, root, ops))


def migrate_stints(spark, root, ops: Ops | None = None):
    """Stint feed of published classes with derived deletion time."""
    return migration.migrate_stints(_ops(spark, root, ops))


def migrate_child_section_links(spark, root, ops: Ops | None = None):
    """Child-section link feed requiring a section."""
    return migration.migrate_child_section_links(_ops(spark, root, ops))


def migrate_school_years(spark, root, ops: Ops | None = None):
    """School-year feed with keys resolved."""
    return migration.migrate_school_years(_ops(spark, root, ops))


# -- partner relations, chapters and donations ----------------------------------------

def crm_entities(spark, root, ops: Ops | None = None):
    """Latest CRM cities, states, partners, contacts, agreements and MOUs."""
    return partners.crm_entities(_ops(spark, root, ops))


def active_partners(spark, root, ops: Ops | None = None):
    """Live partners with a converted agreement and their organiser."""
    return partners.active_partners(_ops(spark, root, ops))


def partner_mou_status(spark, root, ops: Ops | None = None):
    """Live partners with their newest agreement and MOU."""
    return partners.partner_mou_status(_ops(spark, root, ops))


def partner_master(spark, root, ops: Ops | None = None):
    """Live partners with organiser, contact, meeting, MOU, agreement and last change."""
    return partners.partner_master(_ops(spark, root, ops))


def agreement_funnel(spark, root, ops: Ops | None = None):
    """Live agreements with the days until they were dropped."""
    return partners.agreement_funnel(_ops(spark, root, ops))


def meeting_follow_ups(spark, root, ops: Ops | None = None):
    """Partner meetings and their follow-ups."""
    return partners.meeting_follow_ups(_ops(spark, root, ops))


def school_reconciliation(spark, root, ops: Ops | None = None):
    """Converted CRM partners against live ops schools."""
    return partners.school_reconciliation(_ops(spark, root, ops))


def policy_status(spark, root, ops: Ops | None = None):
    """Whether each user's latest application accepts both policies."""
    return partners.policy_status(_ops(spark, root, ops))


def event_attendance(spark, root, ops: Ops | None = None):
    """Applications to events and whether the person came."""
    return partners.event_attendance(_ops(spark, root, ops))


def paid_donations(spark, root, since=DONATIONS_SINCE, ops: Ops | None = None):
    """Paid donations since a date, one per subscription."""
    return partners.paid_donations(_ops(spark, root, ops), since)


def fundraising_summary(spark, root, milestone=MILESTONE, ops: Ops | None = None):
    """What each fundraiser has raised."""
    return partners.fundraising_summary(_ops(spark, root, ops), milestone)


def validated_mapping(spark, root, ops: Ops | None = None):
    """Every row of the chapter sheet with the checks it fails."""
    return chapters.validated_mapping(_ops(spark, root, ops))


def chapter_feeds(spark, root, ops: Ops | None = None):
    """One active sheet row per chapter that the CRM knows."""
    return chapters.chapter_feeds(_ops(spark, root, ops))


def chapter_mapping_dimension(spark, root, ops: Ops | None = None):
    """Live schools with their best sheet row and city lead."""
    return chapters.chapter_mapping_dimension(_ops(spark, root, ops))


def migrate_removals(spark, root, ops: Ops | None = None):
    """Child removals for the new application."""
    return migration.migrate_removals(_ops(spark, root, ops))


def migrate_school_volunteers(spark, root, years=RECRUIT_YEARS, ops: Ops | None = None):
    """Recruits for the new application, with recovered schools and school-years."""
    return migration.migrate_school_volunteers(_ops(spark, root, ops), *years)


def roster_attendance(spark, root, ops: Ops | None = None):
    """Every held session by every child placed on its class, marked or not."""
    ops = _ops(spark, root, ops)
    return delivery.roster_attendance(ops, child_attendance_by_date(spark, root, ops), volunteer_submissions(spark, root, ops))


def class_sessions(spark, root, ops: Ops | None = None):
    """Held sessions with their class as it was on the day, slot, mentor, stand-in and city."""
    ops = _ops(spark, root, ops)
    return sessions.class_sessions(ops, volunteer_attendance_by_date(spark, root, ops), child_attendance_by_date(spark, root, ops))


def enrollment_reconciliation(spark, root, ops: Ops | None = None):
    """Children placed on each class against the children marked in it."""
    ops = _ops(spark, root, ops)
    return sessions.enrollment_reconciliation(ops, child_submissions(spark, root, ops))


def donation_attribution(spark, root, ops: Ops | None = None):
    """Every donation, credited once to a track and chapter, with the rule that decided."""
    return donations.donation_attribution(_ops(spark, root, ops))


def chapter_name_matches(spark, root, ops: Ops | None = None):
    """Chapters of the mapping sheet and the partners whose names contain theirs."""
    return donations.chapter_name_matches(_ops(spark, root, ops))


def donation_feed(spark, root, ops: Ops | None = None):
    """All payments for the donations application, latest first; files are in order, too."""
    feed = donations.donation_feed(_ops(spark, root, ops))
    order = [F.desc_nulls_last("payment_date"), F.asc("donation_id")]
    return scan_source(spark, write_sorted(feed, os.path.join(work_dir(spark, "donations"), "feed"), order))


def mou_renewals(spark, root, ops: Ops | None = None):
    """Partners classed by their last two MOUs."""
    return partners.mou_renewals(_ops(spark, root, ops))


def column_checks(spark, root, ops: Ops | None = None):
    """Rows of every feed that break a rule of one of its columns."""
    return audits.column_checks(_ops(spark, root, ops))


def migration_preflight(spark, root, out_dir: str | None = None, ops: Ops | None = None):
    """Check the migration feeds as the new application would; count the rows that break each rule.

    The feeds are written once and read back for all checks. Rejected rows are set aside under
    ``<out_dir>/rejected``, with their feed, rule and column.
    """
    out_dir = out_dir or work_dir(spark, "preflight")
    feeds = {name: keep_as_table(spark, df, os.path.join(out_dir, name)) for name, df in preflight.build_feeds(_ops(spark, root, ops)).items()}
    rejected = reduce(DataFrame.unionAll, [preflight.rejected_rows(feeds, name) for name in feeds])
    return preflight.count_rejected(keep_as_table(spark, rejected, os.path.join(out_dir, "rejected")), feeds)


def student_roster(spark, root, ops: Ops | None = None):
    """Live children with school, section, class and subjects."""
    return people.student_roster(_ops(spark, root, ops))


def school_volunteer_roster(spark, root, ops: Ops | None = None):
    """Live recruits with the attributes of their school and user."""
    return people.school_volunteer_roster(_ops(spark, root, ops))


def school_volunteer_counts(spark, root, ops: Ops | None = None):
    """Per school: recruits and volunteers assigned to a class."""
    return people.school_volunteer_counts(_ops(spark, root, ops))


def sourcing_dashboard(spark, root, ops: Ops | None = None):
    """Volunteers, targets and signed policies per school chapter."""
    return people.sourcing_dashboard(_ops(spark, root, ops))


def applicant_profiles(spark, root, ops: Ops | None = None):
    """Every application with its person, manager and work node."""
    return people.applicant_profiles(_ops(spark, root, ops))


def fellow_applicants(spark, root, ops: Ops | None = None):
    """Fellowship applications with the applicant's history and chapter."""
    return people.fellow_applicants(_ops(spark, root, ops))


JOBS = {name: fn for name, fn in list(globals().items())
        if callable(fn) and getattr(fn, "__module__", None) == __name__
        and not name.startswith("_") and name != "main"}


# Jobs a warehouse build leaves out: staging writes its own tables, the ingest runs as a stream.
BUILD_EXCLUDED = {"stage_ops_entities", "forms_stream_ingest"}

# Outputs that grow with the submissions or the weekly calendar are written partitioned by
# academic year, so a report on one year reads only that year's files.
BUILD_PARTITIONS = {
    "volunteer_attendance_by_date": ["academic_year_id"],
    "child_attendance_by_date": ["academic_year_id"],
    "session_calendar": ["academic_year_id"],
    "child_allocations": ["academic_year_id"],
}


def build_warehouse(spark: SparkSession, root: str, out_root: str,
                    names: list[str] | None = None) -> DataFrame:
    """Run many jobs over one folder of raw feeds, sharing their cleaned entities.

    Each feed's latest versions and id maps are written once, on first use, under
    ``out_root/_entities`` and read back by every later job, so a feed is deduplicated
    once per build rather than once per report. Each job's result is written to
    ``out_root/<job>`` with overwrite (the large facts partitioned by academic year), so a
    rerun after a failure rewrites the same tables. Returns one row per written table
    (name, rows), counted from the files.
    """
    ops = Ops(spark, root, os.path.join(out_root, "_entities"))
    names = names or [n for n in JOBS if n not in BUILD_EXCLUDED]
    counts = []
    for name in names:
        path = write_snapshot(JOBS[name](spark, root, ops=ops), os.path.join(out_root, name),
                              BUILD_PARTITIONS.get(name))
        counts.append(scan_source(spark, path).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


USAGE = ("usage: python -m rollcall.jobs NAME RAW_ROOT OUT_PATH\n"
         "       python -m rollcall.jobs --all RAW_ROOT OUT_ROOT\njobs: ")


def main(argv: list[str]) -> int:
    """Run one job and write its result, or with ``--all`` build every report into a folder."""
    if len(argv) != 3 or (argv[0] not in JOBS and argv[0] != "--all"):
        print(USAGE + ", ".join(sorted(JOBS)))
        return 2
    name, root, out = argv
    spark = create_session()
    if name == "--all":
        build_warehouse(spark, root, out).show(len(JOBS), truncate=False)
    else:
        write_snapshot(JOBS[name](spark, root), out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
