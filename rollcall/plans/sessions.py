"""Held sessions with the state of their class on the day, and marks compared with placements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import clean_text, utc_day
from rollcall.operators import join_as_of, union_spine
from rollcall.plans.coverage import school_locations
from rollcall.plans.delivery import child_allocations, is_true, volunteer_allocations
from rollcall.plans.entities import Ops


def class_versions(ops: Ops) -> DataFrame:
    """Every version of every scheduled class with the day it began (``since``).

    A version holds from the day of its change. What a class was before its first known change is taken from that
    version, from the day the class was created.
    """
    rows = ops.raw("scheduled_classes").select(
        F.col("slot_class_section_id").alias("scheduled_class_id"), "modified_date", F.col("slot_id").alias("slot_uid"),
        F.col("class_section_id").alias("section_uid"), F.initcap(clean_text("subject_name")).alias("subject_name"), "is_active", "is_removed", "created_date")
    first = rows.groupBy("scheduled_class_id").agg(F.min(F.struct(*[c for c in rows.columns if c != "scheduled_class_id"])).alias("_f"))
    first = first.select("scheduled_class_id", "_f.*").withColumn("since", utc_day("created_date"))
    # On one day the latest change counts, so the time of change comes first among the columns compared.
    return rows.withColumn("since", utc_day("modified_date")).unionByName(first).drop("created_date")


def class_sessions(ops: Ops, vol_by_date: DataFrame, child_by_date: DataFrame) -> DataFrame:
    """Every held session with its class as it was on that day, slot, mentor, stand-in and city.

    A session was held on a date with a volunteer's submission for the class. The class's slot, section, subject and
    ``class_state`` (active, inactive or removed) are those of the version that held on the day, and NULL before
    the class existed. The mentor is the volunteer whose assignment began last and had not ended. ``stand_in_id`` is
    a volunteer who attended while someone else was the mentor. A school without a city has that of most of its
    volunteers. ``children_present`` counts the children marked present.
    """
    keys = ["scheduled_class_id", "session_day"]
    held = vol_by_date.where(F.col("scheduled_class_id").isNotNull() & F.col("session_day").isNotNull()).groupBy(*keys).agg(
        F.max("school_id").alias("school_id"), F.bool_or("attended").alias("volunteer_attended"),
        F.min(F.when(is_true("attended"), F.col("volunteer_id"))).alias("_attending"))
    present = child_by_date.where(is_true("attended")).groupBy(*keys).agg(F.count_distinct("child_id").alias("children_present"))
    out = join_as_of(held, class_versions(ops), ["scheduled_class_id"], "session_day", "since",
                     ["modified_date", "slot_uid", "section_uid", "subject_name", "is_active", "is_removed"])
    out = out.withColumnRenamed("since", "state_since").drop("modified_date")
    stints = volunteer_allocations(ops).select("scheduled_class_id", "start_day", "stint_id", F.col("volunteer_id").alias("_mentor"), "end_day")
    out = join_as_of(out, stints, ["scheduled_class_id"], "session_day", "start_day", ["stint_id", "_mentor", "end_day"])
    mentor = F.when(F.col("end_day").isNull() | (F.col("end_day") >= F.col("session_day")), F.col("_mentor"))
    out = out.withColumn("mentor_id", mentor).join(present, keys, "left")

    slots = ops.slots.select(F.col("slot_uid").alias("_slot"), "slot_id", "slot_name", "weekday")
    sections = ops.sections.select(F.col("section_uid").alias("_section"), "section_id", "section_name", "class_name")
    schools = school_locations(ops).select(F.col("school_id").alias("_school"), "school_name", F.col("resolved_city").alias("city"))
    people = ops.latest_volunteers.groupBy(F.col("volunteer_id").alias("_user")).agg(F.max("display_name").alias("mentor_name"))
    for table, column, key in ((slots, "slot_uid", "_slot"), (sections, "section_uid", "_section"), (schools, "school_id", "_school"), (people, "mentor_id", "_user")):
        out = out.join(table, out[column] == table[key], "left").drop(key)
    state = (F.when(F.col("state_since").isNull(), None).when(is_true("is_removed"), "removed")
             .when(is_true("is_active"), "active").otherwise("inactive"))
    return out.select(
        *keys, "school_id", "school_name", "city", "section_id", "section_name", "class_name", "subject_name", "slot_id", "slot_name",
        "weekday", state.alias("class_state"), "state_since", "mentor_id", "mentor_name",
        F.when(F.col("_attending") != F.col("mentor_id"), F.col("_attending")).alias("stand_in_id"), "volunteer_attended",
        F.coalesce("children_present", F.lit(0)).cast("long").alias("children_present"))


def enrollment_reconciliation(ops: Ops, child_subs: DataFrame) -> DataFrame:
    """Every child and scheduled class that belong together by placement, by marks or by both.

    ``marks`` counts the submissions for the child in the class, whatever they say, from ``first_marked`` to
    ``last_marked``. Submissions without a class form one row per child.
    """
    placed = child_allocations(ops).select("child_id", "scheduled_class_id")
    marked = child_subs.select("child_id", "scheduled_class_id", "form_id", F.to_date("session_start").alias("_day"))
    return union_spine([placed, marked], ["child_id", "scheduled_class_id"], ["is_placed", "is_marked"], [
        F.count("form_id").alias("marks"), F.min("_day").alias("first_marked"), F.max("_day").alias("last_marked")])
