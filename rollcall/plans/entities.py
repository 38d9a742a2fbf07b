"""Cleaned ops entities: latest versions, resolved keys and simple dimensions.

Every raw feed holds one row per record version. ``Ops`` reads each feed once
with its declared schema and exposes the latest version of each record,
the maps from opaque ``_id`` to business id, and the dimensions built on
them. DataFrames are built lazily and reused within a session, so a job
that needs the same entity twice shares one plan fragment.

When many jobs run over the same feeds (a full warehouse build), ``Ops``
can be given a ``work`` folder on the cluster's shared storage: each
latest-version table and id map is then written there the first time a job
needs it and read back by every later job, so each raw feed is deduplicated
once per build instead of once per report.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import strip_prefix, strip_ws, utc_day
from rollcall.operators import dedup_latest, latest_version, resolve_key
from rollcall.sources import BUSINESS_KEYS, keep_as_table, read_raw


def live(c: str = "is_removed"):
    """Live means ``is_removed`` is false; NULL is not live."""
    return F.col(c) == F.lit(False)


class Ops:
    """Lazily built entities over one folder of raw ops feeds."""

    def __init__(self, spark: SparkSession, root: str, work: str | None = None):
        self.spark = spark
        self.root = root
        self.work = work
        self._raw: dict[str, DataFrame] = {}
        self._latest: dict[tuple[str, str], DataFrame] = {}
        self._uid_maps: dict[str, DataFrame] = {}

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` itself, or with a work folder, ``df`` written there and read back."""
        if self.work is None:
            return df
        return keep_as_table(self.spark, df, os.path.join(self.work, name))

    # -- raw feeds and versions -------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.root, name)
        return self._raw[name]

    def latest(self, name: str, by: str | None = None) -> DataFrame:
        """Latest version per business id (or per ``by``); a NULL id is one group."""
        key = by or BUSINESS_KEYS[name]
        if (name, key) not in self._latest:
            self._latest[(name, key)] = self._keep(f"latest_{name}_by_{key}",
                                                   latest_version(self.raw(name), [key]))
        return self._latest[(name, key)]

    def uid_map(self, name: str) -> DataFrame:
        """Opaque ``_id`` of each latest version and its business id, one row per ``_id``.

        Should one opaque id be the latest version of two business ids, it
        resolves to the one modified (then loaded) last, then the greater id,
        so resolving a reference never multiplies rows.
        """
        if name not in self._uid_maps:
            bk = BUSINESS_KEYS[name]
            versions = self.latest(name).select(
                F.col("_id").alias("uid"), F.col(bk).alias("id"), "modified_date",
                "_airbyte_extracted_at")
            top = dedup_latest(versions, ["uid"], ["modified_date", "_airbyte_extracted_at", "id"])
            self._uid_maps[name] = self._keep(f"uid_map_{name}", top.select("uid", "id"))
        return self._uid_maps[name]

    def resolve(self, df: DataFrame, column: str, parent: str, out: str,
                how: str = "left") -> DataFrame:
        """Resolve an opaque parent id in ``column`` to the parent's business id."""
        return resolve_key(df, column, self.uid_map(parent), "uid", "id", out, how)

    # -- academic years and schools ---------------------------------------------
    @cached_property
    def years(self) -> DataFrame:
        """Latest version per academic year: id, uid, trimmed label."""
        return self.latest("academic_years").select(
            F.col("academic_year_id"), F.col("_id").alias("year_uid"),
            strip_ws("label").alias("year_label"))

    @cached_property
    def latest_schools(self) -> DataFrame:
        """One current record per school business id, removed schools kept."""
        s = self.latest("schools")
        return s.select(
            F.col("partner_id").alias("school_id"), F.col("_id").alias("school_uid"),
            strip_ws("partner_name").alias("name"),
            F.nullif(strip_ws("city"), F.lit("")).alias("city"),
            F.nullif(strip_ws("state"), F.lit("")).alias("state"),
            "converted", "is_removed", "confirmed_child_count",
            utc_day("created_date").alias("created_day"))

    @cached_property
    def school_years(self) -> DataFrame:
        """Latest school-year per business id with school and year resolved."""
        sy = self.latest("school_years")
        sy = self.resolve(sy, "school_id", "schools", "r_school_id")
        sy = self.resolve(sy, "academic_year_id", "academic_years", "r_year_id")
        return sy.select(
            F.col("school_academic_year_id").alias("school_year_id"),
            F.col("_id").alias("school_year_uid"),
            F.col("r_school_id").alias("school_id"), F.col("r_year_id").alias("academic_year_id"),
            "is_active", "is_removed", "created_date", "modified_date")

    @cached_property
    def school_year_status(self) -> DataFrame:
        """Per (school, year) the newest school-year record and whether the school is active then."""
        sy = self.raw("school_years")
        sy = self.resolve(sy, "school_id", "schools", "r_school_id", "inner")
        sy = self.resolve(sy, "academic_year_id", "academic_years", "r_year_id", "inner")
        top = dedup_latest(sy, ["r_school_id", "r_year_id"],
                           ["modified_date", "created_date", "_id"])
        labels = self.years.select(F.col("academic_year_id").alias("_y_id"), "year_label")
        top = top.join(labels, top["r_year_id"] == labels["_y_id"], "left")
        return top.select(
            F.col("r_school_id").alias("school_id"), F.col("r_year_id").alias("academic_year_id"),
            "year_label", F.col("school_academic_year_id").alias("school_year_id"),
            (F.coalesce(F.col("is_active"), F.lit(False))
             & ~F.coalesce(F.col("is_removed"), F.lit(False))).alias("is_active"))

    @cached_property
    def school_current_status(self) -> DataFrame:
        """Per school, the status row of its highest academic year."""
        st = self.school_year_status
        return dedup_latest(st, ["school_id"], ["academic_year_id"]).select(
            "school_id", "academic_year_id", "year_label", "is_active")

    # -- schedule ---------------------------------------------------------------
    @cached_property
    def _year_of_school_year(self) -> DataFrame:
        """Opaque id of each school-year with its business id and academic year, looked up together."""
        rows = self.latest("school_years").select(
            F.col("_id").alias("_sy_uid"), F.col("school_academic_year_id").alias("r_sy_id"), "academic_year_id",
            "modified_date", "_airbyte_extracted_at")
        top = dedup_latest(rows, ["_sy_uid"], ["modified_date", "_airbyte_extracted_at", "r_sy_id"])
        return self.resolve(top.select("_sy_uid", "r_sy_id", "academic_year_id"), "academic_year_id", "academic_years",
                            "r_year_id").drop("academic_year_id")

    def _attach_school_year(self, df: DataFrame) -> DataFrame:
        """Resolve ``school_academic_year_id`` to the school-year id and its academic year."""
        years = self._year_of_school_year
        return df.join(years, df["school_academic_year_id"] == years["_sy_uid"], "left").drop("_sy_uid")

    @cached_property
    def sections(self) -> DataFrame:
        """Latest section per business id with school, school-year and year resolved."""
        s = self.latest("sections")
        s = self.resolve(s, "school_id", "schools", "r_school_id")
        s = self._attach_school_year(s)
        return s.select(
            F.col("class_section_id").alias("section_id"), F.col("_id").alias("section_uid"),
            F.col("r_school_id").alias("school_id"), F.col("r_sy_id").alias("school_year_id"),
            F.col("r_year_id").alias("academic_year_id"),
            strip_ws("section_name").alias("section_name"),
            strip_ws("class_name").alias("class_name"),
            "is_active", "is_removed", "created_date", "modified_date")

    @cached_property
    def slots(self) -> DataFrame:
        """Latest slot per business id with school, school-year and year resolved."""
        s = self.latest("slots")
        s = self.resolve(s, "school_id", "schools", "r_school_id")
        s = self._attach_school_year(s)
        return s.select(
            "slot_id", F.col("_id").alias("slot_uid"), "slot_name",
            F.col("r_school_id").alias("school_id"), F.col("r_sy_id").alias("school_year_id"),
            F.col("r_year_id").alias("academic_year_id"),
            F.trim(F.col("day_of_week")).alias("weekday"), "day_of_week",
            "start_time", "end_time", "is_active", "is_removed", "created_date", "modified_date")

    @cached_property
    def scheduled_classes(self) -> DataFrame:
        """Latest scheduled class per business id with its slot and section resolved."""
        c = self.latest("scheduled_classes")
        c = self.resolve(c, "slot_id", "slots", "r_slot_id")
        c = self.resolve(c, "class_section_id", "sections", "r_section_id")
        return c.select(
            F.col("slot_class_section_id").alias("scheduled_class_id"),
            F.col("_id").alias("scheduled_class_uid"),
            F.col("r_slot_id").alias("slot_id"), F.col("r_section_id").alias("section_id"),
            F.col("slot_id").alias("slot_uid"), F.col("class_section_id").alias("section_uid"),
            "subject_name", "is_active", "is_removed", "created_date", "modified_date")

    @cached_property
    def stints(self) -> DataFrame:
        """Latest stint per business id with its scheduled class resolved."""
        st = self.latest("stints")
        st = self.resolve(st, "slot_class_section_id", "scheduled_classes", "r_class_id")
        return st.select(
            F.col("slot_class_section_volunteer_id").alias("stint_id"),
            F.col("_id").alias("stint_uid"),
            F.col("r_class_id").alias("scheduled_class_id"),
            F.col("slot_class_section_id").alias("scheduled_class_uid"),
            F.col("volunteer_id").alias("volunteer_uid"),
            "is_active", "is_removed", "created_date", "modified_date", "_airbyte_extracted_at")

    # -- people -----------------------------------------------------------------
    @cached_property
    def latest_volunteers(self) -> DataFrame:
        """One current record per ops user, keyed by opaque id; no authentication data."""
        v = self.latest("volunteers", "_id")
        return v.select(
            F.col("_id").alias("volunteer_uid"), F.col("user_id_number").alias("volunteer_id"),
            strip_ws("user_display_name").alias("display_name"),
            strip_prefix("user_role").alias("role"),
            F.col("contact_number").alias("phone"), "is_active", "user_login")

    @cached_property
    def latest_children(self) -> DataFrame:
        """One current record per child business id, removed children kept."""
        c = self.latest("children")
        c = self.resolve(c, "school_id", "schools", "r_school_id")
        return c.select(
            "child_id", F.col("_id").alias("child_uid"), F.col("r_school_id").alias("school_id"),
            strip_ws("first_name").alias("first_name"), strip_ws("last_name").alias("last_name"),
            "gender", "is_active", "is_removed",
            utc_day("date_of_enrollment").alias("enrolled_day"))

    @cached_property
    def latest_enrolments(self) -> DataFrame:
        """Current child-to-section links, one per opaque id (business ids collide)."""
        e = self.latest("enrolments", "_id")
        e = self.resolve(e, "child_id", "children", "r_child_id")
        e = self.resolve(e, "class_section_id", "sections", "r_section_id")
        return e.select(
            F.col("_id").alias("link_uid"), F.col("child_class_section_id").alias("link_id"),
            F.col("r_child_id").alias("child_id"), F.col("r_section_id").alias("section_id"),
            "is_active", "is_removed", utc_day("created_date").alias("created_day"),
            "created_date")

    @cached_property
    def latest_holidays(self) -> DataFrame:
        """Current school holidays, one per opaque id, dates as UTC days."""
        h = self.latest("holidays", "_id")
        h = self.resolve(h, "school_id", "schools", "r_school_id")
        return h.select(
            F.col("_id").alias("holiday_uid"), F.col("school_holiday_id").alias("holiday_id"),
            F.col("r_school_id").alias("school_id"), F.col("holiday_reason").alias("reason"),
            utc_day("start_date").alias("start_day"), utc_day("end_date").alias("end_day"),
            "is_active", "is_removed")

    # -- dimensions -------------------------------------------------------------
    @cached_property
    def dim_slot(self) -> DataFrame:
        """Live slots with trimmed weekday and duration in minutes."""
        s = self.slots.where(live())
        minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(60_000_000.0)
        return s.select("slot_id", "school_id", "weekday", "start_time", "end_time",
                        minutes.alias("minutes"))

    @cached_property
    def dim_section(self) -> DataFrame:
        """Live sections with class name, school and school-year."""
        return self.sections.where(live()).select(
            "section_id", "school_id", "school_year_id", "section_name", "class_name", "is_active")
