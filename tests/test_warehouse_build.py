"""A warehouse build writes every report from shared, written entities, and each written table
equals the report run on its own."""

from __future__ import annotations

import os

from oracle import _norm
from rollcall import jobs

SAMPLE = ["latest_children", "school_coverage", "sessions_summary", "child_consistency",
          "migrate_stints", "key_collisions", "school_locations", "cancellations",
          "child_attendance_by_date"]


def _rows(df):
    cols = sorted(df.columns)
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def test_build_matches_standalone_jobs(spark, small_dir, tmp_path):
    out = str(tmp_path / "warehouse")
    summary = {r.table_name: r.rows for r in
               jobs.build_warehouse(spark, small_dir, out, SAMPLE).collect()}
    assert set(summary) == set(SAMPLE)
    assert os.path.isdir(os.path.join(out, "_entities", "latest_schools_by_partner_id"))
    parts = os.listdir(os.path.join(out, "child_attendance_by_date"))
    assert any(p.startswith("academic_year_id=") for p in parts)
    for name in SAMPLE:
        built = spark.read.parquet(os.path.join(out, name))
        alone = jobs.JOBS[name](spark, small_dir)
        built = built.select(*alone.columns)
        assert built.count() == summary[name]
        assert _rows(built) == _rows(alone), name


def test_build_leaves_out_stream_and_staging():
    assert jobs.BUILD_EXCLUDED <= set(jobs.JOBS)
    assert "build_warehouse" not in jobs.JOBS


def test_command_line_rejects_unknown_jobs(capsys):
    assert jobs.main(["no_such_job", "in", "out"]) == 2
    assert jobs.main([]) == 2
    text = capsys.readouterr().out
    assert "--all" in text and "sessions_summary" in text
