"""Plan checks over every job, plus the sinks and the restartable stream.

The plan checks hold at any scale: no Python UDF in the plan (everything
stays in JVM codegen), no cartesian product or nested-loop join, and the
raw scans read only the columns the job uses.
"""

from __future__ import annotations

import contextlib
import glob
import io
import os
import time
import shutil

import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.plans import forms
from rollcall.streaming import forms_ingest

# Jobs that write tables as part of their work; their plans are checked through the rows they return.
WRITING_JOBS = {"stage_ops_entities", "form_quarantine", "forms_stream_ingest",
                "dashboard_summary", "pilot_scorecard"}
PLAN_JOBS = sorted(set(jobs.JOBS) - WRITING_JOBS)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_python_udf_or_cartesian_product(spark, small_dir, name):
    plan = _plan(jobs.JOBS[name](spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_form_scan_reads_only_used_columns(spark, small_dir):
    plan = _plan(jobs.child_submissions(spark, small_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    assert all("v:" not in s and "last_activity" not in s for s in schemas)


def test_dashboard_overwrites_table_and_exports_csv(spark, small_dir, tmp_path):
    out = str(tmp_path / "dash")
    first = jobs.dashboard_summary(spark, small_dir, out_dir=out)
    n = first.count()
    again = jobs.dashboard_summary(spark, small_dir, out_dir=out)
    assert again.count() == n
    csv = spark.read.option("header", True).csv(os.path.join(out, "dashboard_summary_csv"))
    assert csv.count() == n
    assert csv.columns == first.columns


def test_stream_ingest_survives_restart_and_upserts(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "attendance_forms.parquet"))
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    os.makedirs(landing)

    def land(df, name):
        # Files arrive flat in the landing folder, as a loader drops them.
        staged = str(tmp_path / name)
        df.write.parquet(staged)
        for i, f in enumerate(sorted(glob.glob(os.path.join(staged, "part-*.parquet")))):
            shutil.copy(f, os.path.join(landing, f"{name}-{i}.parquet"))

    land(raw.where(F.crc32(F.col("id")) % 2 == 0), "first")
    got1 = forms_ingest.ingest_available(spark, landing, work, "*.parquet")
    assert got1.count() > 0
    # A restart with new files picks up only those files.
    land(raw.where(F.crc32(F.col("id")) % 2 == 1), "second")
    got2 = forms_ingest.ingest_available(spark, landing, work, "*.parquet")
    # A restart with nothing new changes nothing.
    got3 = forms_ingest.ingest_available(spark, landing, work, "*.parquet")
    want = forms_ingest.clean_batch(raw)[0]
    cols = forms_ingest.SUBMISSION_COLUMNS
    assert sorted(got2.select(*cols).collect()) == sorted(want.select(*cols).collect())
    assert sorted(got3.collect()) == sorted(got2.collect())
    assert got2.count() == got2.select("form_id").distinct().count()


def test_quarantine_and_clean_rows_partition_the_documents(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "attendance_forms.parquet"))
    clean = forms.all_submissions(raw).select("form_id").distinct()
    bad = forms.form_quarantine(raw).select("form_id").distinct()
    assert clean.join(bad, "form_id").count() == 0
    docs = raw.where(F.col("collection").isin(*forms.COLLECTIONS)).select("id").distinct().count()
    assert clean.count() + bad.count() == docs


def test_parsing_once_gives_the_same_submissions(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        raw = spark.read.parquet(os.path.join(root, "attendance_forms.parquet"))
        once = forms.submissions_from_parsed(forms.parse_documents(raw))
        apart = forms.all_submissions(raw)
        assert sorted(once.collect()) == sorted(apart.collect())
        q_once = forms.quarantine_from_parsed(forms.parse_documents(raw))
        assert sorted(q_once.collect()) == sorted(forms.form_quarantine(raw).collect())


def _top_level_groups(text: str) -> int:
    """Number of top-level ``[...]`` groups in a plan node's argument text."""
    depth, groups = 0, 0
    for ch in text:
        if ch in "[(":
            if depth == 0 and ch == "[":
                groups += 1
            depth += 1
        elif ch in "])":
            depth -= 1
    return groups


def _nodes(plan: str) -> list[tuple[str, str]]:
    """(operator name, argument text) of each node in the plan's detail section."""
    out = []
    for block in plan.split("\n\n"):
        lines = block.strip().splitlines()
        if lines and lines[0].startswith("(") and ") " in lines[0]:
            name = lines[0].split(") ", 1)[1].strip()
            args = next((ln[len("Arguments: "):] for ln in lines if ln.startswith("Arguments: ")), "")
            out.append((name, args))
    return out


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_unpartitioned_window_over_a_table(spark, small_dir, name):
    nodes = _nodes(_plan(jobs.JOBS[name](spark, small_dir)))
    for i, (op, args) in enumerate(nodes):
        if op == "Window" and _top_level_groups(args) < 3:
            before = nodes[i - 1][0] if i else ""
            assert before in ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit"), \
                f"{name}: a window without partitions runs over {before}"


def test_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    df = spark.range(50).withColumn("g", F.col("id") % 3)
    bad = df.withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("id")))
    bad_windows = [a for op, a in _nodes(_plan(bad)) if op == "Window"]
    good_windows = [a for op, a in _nodes(_plan(good)) if op == "Window"]
    assert bad_windows and all(_top_level_groups(a) < 3 for a in bad_windows)
    assert good_windows and all(_top_level_groups(a) == 3 for a in good_windows)


def test_latest_version_pick_combines_before_the_shuffle(spark):
    from rollcall.operators import dedup_latest
    df = spark.range(1000).select((F.col("id") % 2).alias("k"), F.col("id").alias("v"))
    plan = _plan(dedup_latest(df, ["k"], ["v"]))
    # A partial aggregate below the exchange: a key with most of the rows is reduced per
    # partition before it is shuffled, and no window gathers it in one task.
    assert "partial_max(" in plan
    assert "Window" not in plan


def test_latest_version_reads_only_used_columns_and_combines_before_the_shuffle(spark, small_dir):
    """A count needs keys and flags: no names, birthdays or feedback are read or shuffled."""
    plan = _plan(jobs.school_child_counts(spark, small_dir))
    assert plan.index("WindowGroupLimit") and "dob" not in plan and "first_name" not in plan and "partner_name" not in plan
    summary = _plan(jobs.sessions_summary(spark, small_dir))
    assert all(c not in summary for c in ("_feedback#", "answers#", "section_name#", "user_display_name", "contact_number"))


@pytest.mark.parametrize("name, unused", [
    ("class_operations", "section_name"), ("school_staffing", "first_name"), ("recruitment_targets", "slot_name"), ("volunteers_in_school", "user_display_name"),
    ("assignment_tenure", "academic_year:"), ("child_section_bridge", "last_name"), ("school_coverage", "class_name"), ("cancellations", "holiday_description"),
    ("volunteer_consistency", "subject_name"), ("child_allocations", "gender")])
def test_scans_leave_out_unused_columns(spark, small_dir, name, unused):
    reads = [line for line in _plan(jobs.JOBS[name](spark, small_dir)).splitlines() if line.startswith("ReadSchema")]
    assert reads and not any(unused in line for line in reads)


def test_latest_version_fills_ties_with_values(spark):
    from rollcall.operators import latest_version
    rows = spark.createDataFrame([(1, 1, "old", None), (1, 2, None, True), (1, 2, "b", None), (None, 5, "c", False), (None, None, "d", None)],
                                 "k int, t int, a string, flag boolean")
    assert sorted(map(str, map(tuple, latest_version(rows, ["k"], ["t"]).collect()))) == sorted(map(str, [(1, 2, "b", True), (None, 5, "c", False)]))


def test_staging_rerun_rewrites_the_same_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "staged")
    first = sorted(jobs.stage_ops_entities(spark, small_dir, out).collect())
    tables = {n: sorted(spark.read.parquet(os.path.join(out, n)).collect())
              for n in ("schools", "sections", "stints", "children", "enrolments")}
    # A second run into the same folder (a restart after a stop) overwrites in full.
    again = sorted(jobs.stage_ops_entities(spark, small_dir, out).collect())
    assert again == first
    for n, rows in tables.items():
        assert sorted(spark.read.parquet(os.path.join(out, n)).collect()) == rows, n


def test_stream_quarantines_what_the_batch_job_rejects(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "attendance_forms.parquet"))
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    os.makedirs(landing)
    shutil.copy(os.path.join(small_dir, "attendance_forms.parquet"),
                os.path.join(landing, "forms.parquet"))
    forms_ingest.ingest_available(spark, landing, work, "*.parquet").count()
    streamed = forms_ingest.read_quarantine(spark, os.path.join(work, "quarantine"))
    batch = forms.form_quarantine(raw)
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_pilot_scorecard_exports_csv_with_header(spark, small_dir, tmp_path):
    out = str(tmp_path / "pilot")
    table = jobs.pilot_scorecard(spark, small_dir, out_dir=out)
    csv = spark.read.option("header", True).csv(os.path.join(out, "pilot_scorecard_csv"))
    assert csv.columns == table.columns
    assert csv.count() == table.count()


def test_stream_reads_a_folder_and_keeps_the_copy_loaded_last(spark, odd_dir, tmp_path):
    """The newer copies arrive first, as part files of one table; older ones must not replace them."""
    rows = spark.read.parquet(os.path.join(odd_dir, "attendance_forms.parquet")).coalesce(1)
    loaded = F.col("_airbyte_extracted_at").cast("double")
    newer = loaded >= rows.agg(F.avg(loaded)).first()[0]
    table = str(tmp_path / "attendance_forms.parquet")
    for part in (rows.where(newer), rows.where(~newer)):
        part.write.mode("append").parquet(table)
        time.sleep(1)  # the stream takes files in the order of their times
    streamed = jobs.forms_stream_ingest(spark, str(tmp_path), max_files_per_trigger=1)
    whole = jobs.forms_stream_ingest(spark, odd_dir)
    assert streamed.exceptAll(whole).isEmpty() and whole.exceptAll(streamed).isEmpty() and not whole.isEmpty()
