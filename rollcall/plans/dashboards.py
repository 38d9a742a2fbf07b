"""Dashboards and reports built on the delivery and coverage facts."""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import week_start
from rollcall.functions.dates import as_date
from rollcall.operators import dedup_latest, rank_top_k, unpivot_metrics
from rollcall.operators.calendar import range_days
from rollcall.plans import delivery as d
from rollcall.plans import forms
from rollcall.plans.coverage import school_coverage
from rollcall.plans.entities import Ops
from rollcall.sources import keep_as_table

# Report weeks of the pilot scorecard: (week number, first day, last day), inclusive.
# Weeks 1 and 2 share 28 February, which then counts in both.
PILOT_WEEKS = [
    (1, dt.date(2026, 2, 20), dt.date(2026, 2, 28)),
    (2, dt.date(2026, 2, 28), dt.date(2026, 3, 6)),
    (3, dt.date(2026, 3, 7), dt.date(2026, 3, 13)),
    (4, dt.date(2026, 3, 14), dt.date(2026, 3, 20)),
]

_BAND_COLUMNS = {"Healthy": "healthy", "At Risk": "at_risk", "Unhealthy": "unhealthy",
                 "No Sessions Yet": "no_sessions"}


class Facts:
    """The shared facts of one dashboard build, each built once.

    Stint allocations, the class base, cancellations, child placements and
    the submissions placed on their session dates feed several reports. Each
    is planned once, when a report first needs it, and handed to every report
    that needs it. With a
    ``work`` folder (on the cluster's shared storage) each is also written
    there as Parquet and read back, so the attendance forms are parsed once
    per build, later stages read compact columnar tables instead of
    re-deriving them, and a lost executor costs a re-read, not a replay of
    the whole lineage.
    """

    def __init__(self, ops: Ops, as_of, work: str | None = None,
                 cap: int | None = None):
        self.ops = ops
        self.as_of = as_of
        self.cap = cap
        self.work = work

    @cached_property
    def allocations(self) -> DataFrame:
        return self._keep("allocations", d.volunteer_allocations(self.ops))

    @cached_property
    def class_base(self) -> DataFrame:
        return self._keep("class_base", d.class_base(self.ops, self.allocations))

    @cached_property
    def cancelled(self) -> DataFrame:
        return self._keep("cancellations",
                          d.cancellations(self.ops, self.as_of, self.cap, self.class_base))

    @cached_property
    def placements(self) -> DataFrame:
        return self._keep("child_allocations", d.child_allocations(self.ops))

    @cached_property
    def vol_by_date(self) -> DataFrame:
        subs = forms.volunteer_submissions(self.ops.raw("attendance_forms"))
        return self._keep("volunteer_attendance_by_date",
                          d.volunteer_attendance_by_date(self.ops, subs))

    @cached_property
    def child_by_date(self) -> DataFrame:
        subs = forms.child_submissions(self.ops.raw("attendance_forms"))
        return self._keep("child_attendance_by_date", d.child_attendance_by_date(self.ops, subs))

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if self.work is None:
            return df
        return keep_as_table(self.ops.spark, df, os.path.join(self.work, name))

    def sessions_summary(self) -> DataFrame:
        return d.sessions_summary(self.ops, self.vol_by_date, self.as_of, self.cap,
                                  self.class_base, self.cancelled)

    def volunteer_consistency(self) -> DataFrame:
        return d.volunteer_consistency(self.ops, self.vol_by_date, self.as_of, self.cap,
                                       self.allocations, self.cancelled)

    def child_consistency(self) -> DataFrame:
        return d.child_consistency(self.ops, self.vol_by_date, self.child_by_date,
                                   self.placements)


def _band_counts(df: DataFrame, prefix: str) -> DataFrame:
    return df.groupBy("school_id", "academic_year_id").agg(
        *[F.count_if(F.col("band") == label).cast("long").alias(f"{prefix}_{name}")
          for label, name in _BAND_COLUMNS.items()])


def dashboard_summary(facts: Facts) -> DataFrame:
    """Flagship per school-year dashboard: delivery, coverage and consistency bands.

    Rows are the school-years of ``school_year_status``. Only the three
    coverage columns are zero-filled; other missing values stay NULL.
    """
    keys = ["school_id", "academic_year_id"]
    ops = facts.ops
    spine = ops.school_year_status.select(*keys, "year_label", "is_active")
    ss = facts.sessions_summary().select(*keys, "planned", "happened", "cancelled", "absent",
                                         "happened_pct")
    cov = school_coverage(ops).select(*keys, "sections", "children", "children_without_mentor")
    vb = _band_counts(facts.volunteer_consistency(), "vol")
    cb = _band_counts(facts.child_consistency(), "child")
    out = spine.join(ss, keys, "left").join(cov, keys, "left").join(vb, keys, "left") \
        .join(cb, keys, "left")
    for c in ("sections", "children", "children_without_mentor"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    bands = [f"{p}_{n}" for p in ("vol", "child") for n in _BAND_COLUMNS.values()]
    return out.select(*keys, "year_label", "is_active", "planned", "happened", "cancelled",
                      "absent", "happened_pct", "sections", "children",
                      "children_without_mentor", *bands)


def dashboard_status_mix(summary: DataFrame) -> DataFrame:
    """Long-form breakdown per school-year: session outcomes and band counts, one row per category."""
    keys = ["school_id", "academic_year_id"]
    sessions = unpivot_metrics(summary, keys, ["happened", "cancelled", "absent"],
                               "category", "count").withColumn("metric_group", F.lit("sessions"))
    parts = [sessions]
    for prefix, group in (("vol", "volunteer_band"), ("child", "child_band")):
        labels = {f"{prefix}_{n}": label for label, n in _BAND_COLUMNS.items()}
        long = unpivot_metrics(summary, keys, list(labels), "category", "count", labels)
        parts.append(long.withColumn("metric_group", F.lit(group)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*keys, "metric_group", "category", F.col("count").cast("long"))


def consistency_report(consistency: DataFrame, ops: Ops, person: str) -> DataFrame:
    """Per-person consistency rows with school name and the year's status (missing reads Inactive)."""
    keys = ["school_id", "academic_year_id"]
    names = ops.latest_schools.select(F.col("school_id").alias("n_id"), F.col("name").alias("school_name"))
    status = ops.school_year_status.select(*keys, F.col("is_active").alias("_active"))
    out = (consistency.join(names, consistency["school_id"] == names["n_id"], "left")
           .join(status, keys, "left")
           .withColumn("status", F.when(F.col("_active").eqNullSafe(True), "Active")
                       .otherwise("Inactive")))
    cols = [person, *keys, "school_name", "status"]
    if person == "volunteer_id":
        vols = ops.latest("volunteers").select(
            F.col("user_id_number").alias("v_id"),
            F.regexp_replace("user_display_name", r"^\s+|\s+$", "").alias("display_name"))
        out = out.join(vols, out["volunteer_id"] == vols["v_id"], "left")
        cols.append("display_name")
    return out.select(*cols, "rate", "band")


def sessions_distribution(summary: DataFrame) -> DataFrame:
    """Per school-year: conducted, cancelled and absent sessions as three rows."""
    labels = {"happened": "Conducted", "cancelled": "Cancelled", "absent": "Absent"}
    return unpivot_metrics(summary, ["school_id", "academic_year_id"], list(labels),
                           "outcome", "sessions", labels)


def top_schools_by_attendance(ops: Ops, child_subs: DataFrame, start, end, k: int = 3) -> DataFrame:
    """Schools with the ``k`` highest distinct counts of present child marks in a date range, ties included."""
    day = F.to_date("session_start")
    marks = child_subs.where(F.col("attended").eqNullSafe(True)
                             & day.between(as_date(start), as_date(end)))
    present = (marks.select("school_id", "child_id", day.alias("day")).distinct()
               .groupBy("school_id").agg(F.count("*").alias("present")))
    top = rank_top_k(present, "present", k)
    names = ops.latest_schools.select(F.col("school_id").alias("n_id"), F.col("name").alias("school_name"))
    return top.join(names, top["school_id"] == names["n_id"], "left").select(
        "school_id", "school_name", "present", F.col("rank").cast("int"))


def weekly_attendance_counts(subs: DataFrame) -> DataFrame:
    """Per school and UTC session week: children present, volunteers who attended and forms."""
    present = F.col("attended").eqNullSafe(True)
    return (subs.withColumn("week_start", week_start(F.to_date("session_start")))
            .groupBy("school_id", "week_start").agg(
                F.count_distinct(F.when(present & (F.col("collection") == forms.CHILD),
                                        F.col("child_id"))).alias("children_present"),
                F.count_distinct(F.when(present & (F.col("collection") == forms.VOLUNTEER),
                                        F.col("volunteer_id"))).alias("volunteers_present"),
                F.count_distinct("form_id").alias("forms")))


def late_submissions(subs: DataFrame, min_days: int = 7) -> DataFrame:
    """Submissions entered ``min_days`` or more after their session start, one row per document id.

    An id used by a child and a volunteer document gives the row that was updated last.
    """
    delay = F.datediff(F.to_date("entry_updated"), F.to_date("session_start"))
    late = subs.select("form_id", "collection", "school_id", delay.alias("delay_days"),
                       "entry_updated").where(F.col("delay_days") >= min_days)
    return dedup_latest(late, ["form_id"], ["entry_updated", "collection"]).drop("entry_updated")


def resubmitted_entries(child_subs: DataFrame) -> DataFrame:
    """Attendance entries submitted more than once, with the latest submission's mark."""
    keys = ["child_id", "scheduled_class_id", "session_start"]
    g = child_subs.groupBy(*keys).agg(
        F.count_distinct("form_id").alias("submissions"),
        F.max_by("attended", F.struct("entry_updated", "form_id")).alias("latest_attended"),
        F.min("attended").alias("_lo"), F.max("attended").alias("_hi"))
    return g.where(F.col("submissions") >= 2).select(
        *keys, "submissions", "latest_attended",
        F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)).alias("changed"))


def weeks_frame(spark: SparkSession, weeks) -> DataFrame:
    """The report weeks as a small DataFrame, one row per (week, date)."""
    w = spark.createDataFrame([(int(n), s, e) for n, s, e in weeks],
                              "week_no int, week_first date, week_last date")
    return range_days(w, "week_first", "week_last", "day").select("week_no", "day")


def pilot_scorecard(ops: Ops, child_subs: DataFrame, weeks=PILOT_WEEKS) -> DataFrame:
    """Per school with attendance in the report weeks: weeks attended, sessions held, entries per week, top three.

    Report weeks are a bounded parameter (a handful of rows), expanded to
    days and broadcast into an equi-join on the session date.
    """
    days = weeks_frame(ops.spark, weeks)
    marks = child_subs.where(F.col("attended").eqNullSafe(True)).select(
        "school_id", "child_id", F.to_date("session_start").alias("day"))
    hit = marks.join(F.broadcast(days), "day", "inner")
    per_child = hit.groupBy("school_id", "child_id").agg(
        F.count_distinct("week_no").alias("_weeks"))
    mean_weeks = per_child.groupBy("school_id").agg(F.avg("_weeks").alias("mean_weeks"))
    per_school = hit.groupBy("school_id").agg(
        F.count("*").alias("_entries"),
        F.count_distinct("week_no", "day").alias("sessions_held"))
    out = per_school.join(mean_weeks, "school_id", "inner").withColumn(
        "entries_per_week", F.col("_entries") / F.lit(float(len(weeks))))
    top = rank_top_k(out.select("school_id", "mean_weeks"), "mean_weeks", 3) \
        .select(F.col("school_id").alias("t_id"))
    out = out.join(top, out["school_id"] == top["t_id"], "left")
    return out.select("school_id", "mean_weeks", F.col("sessions_held").cast("long"),
                      "entries_per_week", F.col("t_id").isNotNull().alias("is_top3"))
