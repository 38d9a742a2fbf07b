"""Invariants that tie reports to each other on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from rollcall import jobs


def test_cancellations_by_reason_sum_to_cancellations_by_class(spark, small_dir):
    by_class = jobs.cancellations(spark, small_dir).groupBy("school_id", "academic_year_id").agg(
        F.sum("cancelled").alias("n"))
    by_reason = jobs.cancellation_reasons(spark, small_dir).groupBy(
        "school_id", "academic_year_id").agg(F.sum("cancelled").alias("n"))
    a = {(r.school_id, r.academic_year_id): r.n for r in by_class.collect() if r.n}
    b = {(r.school_id, r.academic_year_id): r.n for r in by_reason.collect() if r.n}
    assert a == b


def test_session_calendar_marks_what_cancellations_count(spark, small_dir):
    cal = jobs.session_calendar(spark, small_dir).where("is_cancelled")
    per_class = {(r.scheduled_class_id, r.academic_year_id): r.n for r in cal.groupBy(
        "scheduled_class_id", "academic_year_id").agg(F.count("*").alias("n")).collect()}
    canc = {(r.scheduled_class_id, r.academic_year_id): r.cancelled
            for r in jobs.cancellations(spark, small_dir).collect() if r.cancelled}
    assert canc == per_class


def test_dashboard_band_counts_equal_consistency_rows(spark, small_dir, tmp_path):
    dash = jobs.dashboard_summary(spark, small_dir, out_dir=str(tmp_path / "d"))
    vol = jobs.volunteer_consistency(spark, small_dir)
    kid = jobs.child_consistency(spark, small_dir)
    totals = dash.agg(*[F.sum(c).alias(c) for c in
                        ("vol_healthy", "vol_at_risk", "vol_unhealthy", "vol_no_sessions",
                         "child_healthy", "child_at_risk", "child_unhealthy",
                         "child_no_sessions")]).first()
    keys = dash.select("school_id", "academic_year_id")
    vol_in = vol.join(keys, ["school_id", "academic_year_id"], "left_semi").count()
    kid_in = kid.join(keys, ["school_id", "academic_year_id"], "left_semi").count()
    assert sum(totals[c] or 0 for c in totals.asDict() if c.startswith("vol_")) == vol_in
    assert sum(totals[c] or 0 for c in totals.asDict() if c.startswith("child_")) == kid_in


def test_sessions_absent_is_never_negative(spark, small_dir):
    s = jobs.sessions_summary(spark, small_dir)
    assert s.where((F.col("absent") < 0) | (F.col("planned") < 0)).count() == 0
    assert s.count() == jobs.school_year_status(spark, small_dir).count()
