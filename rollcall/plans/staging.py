"""Batch staging job: raw ops feeds -> one cleaned table per entity.

Each raw feed is read with its declared schema, reduced to its latest
versions, and its parent opaque ids are resolved to business ids. Each
entity is written as its own Parquet table with ``overwrite``, so a rerun
after a stop rewrites the same tables. Later steps read the written
tables back, which also cuts the lineage of the plans that follow.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import utc_day
from rollcall.plans.entities import Ops
from rollcall.sources import scan_source, write_snapshot

STINT_COLUMNS = ["stint_id", "scheduled_class_id", "volunteer_uid", "section_id", "slot_id",
                 "school_id", "academic_year_id", "is_active", "is_removed", "created_day",
                 "modified_day"]


def cleaned_entities(ops: Ops) -> dict[str, DataFrame]:
    """The cleaned form of every ops entity, keyed by table name."""
    return {
        "academic_years": ops.years,
        "schools": ops.latest_schools,
        "school_years": ops.school_years,
        "sections": ops.sections,
        "slots": ops.slots.drop("day_of_week"),
        "scheduled_classes": ops.scheduled_classes,
        "stints": ops.stints,
        "volunteers": ops.latest_volunteers,
        "children": ops.latest_children,
        "enrolments": ops.latest_enrolments,
        "holidays": ops.latest_holidays,
    }


def stint_level(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Stints with their parent chain resolved: class -> section / slot -> school-year -> school.

    School and year come from the section's school-year, or from the slot's
    when the section does not resolve.
    """
    st = tables["stints"]
    cls = tables["scheduled_classes"].select(
        F.col("scheduled_class_id").alias("c_id"), F.col("section_id"), F.col("slot_id"))
    sec = tables["sections"].select(F.col("section_id").alias("s_id"),
                                    F.col("school_year_id").alias("s_sy"))
    slot = tables["slots"].select(F.col("slot_id").alias("l_id"), F.col("school_year_id").alias("l_sy"))
    sy = tables["school_years"].select(F.col("school_year_id").alias("y_id"),
                                       F.col("school_id"), F.col("academic_year_id"))
    out = (st.join(cls, st["scheduled_class_id"] == cls["c_id"], "left")
           .join(sec, F.col("section_id") == sec["s_id"], "left")
           .join(slot, F.col("slot_id") == slot["l_id"], "left")
           .join(sy, F.coalesce(F.col("s_sy"), F.col("l_sy")) == sy["y_id"], "left"))
    return out.select("stint_id", "scheduled_class_id", "volunteer_uid", "section_id", "slot_id",
                      "school_id", "academic_year_id", "is_active", "is_removed",
                      utc_day("created_date").alias("created_day"),
                      utc_day("modified_date").alias("modified_day"))


def stage_ops_entities(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write one cleaned table per entity under ``out_dir`` and return the stint-level rows.

    The returned DataFrame reads the written tables, not the raw feeds.
    """
    ops = Ops(spark, root)
    written = {}
    for name, df in cleaned_entities(ops).items():
        path = write_snapshot(df, os.path.join(out_dir, name))
        written[name] = scan_source(spark, path)
    stints = stint_level(spark, written)
    path = write_snapshot(stints, os.path.join(out_dir, "stint_level"))
    return scan_source(spark, path).select(*STINT_COLUMNS)
