"""Session-delivery facts: who was assigned where, what was planned, held and cancelled.

The chain is

* ``volunteer_allocations`` -- stints with validity intervals, school and year;
* ``class_base``            -- one row per staffed scheduled class and year,
  with the weekday of its slot and the end date of its lowest-id stint;
* ``*_attendance_by_date``  -- form submissions snapped to the session date;
* ``cancellations``         -- weekly session dates lost to live holidays;
* ``sessions_summary`` and the consistency scores built on all of the above.

Weekly dates are counted with arithmetic where only a count is needed and
expanded into rows only where a per-date answer is required.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import (consistency_band, count_recurrences, safe_pct,
                                snap_to_weekday, utc_day, weekday_number, year_bounds)
from rollcall.functions.dates import as_date
from rollcall.operators import (agg_map, agg_string, blackout_dates, dedup_latest, expand_recurrences,
                                join_nearest_date)
from rollcall.plans.entities import Ops, live


def _years(ops: Ops) -> DataFrame:
    """Academic years with sessions start (15 July Y1) and year end (30 April Y2)."""
    start, end = year_bounds(F.col("year_label"))
    return ops.years.select("academic_year_id", "year_label",
                            start.alias("sessions_start"), end.alias("year_end"))


def is_true(c: str):
    """The flag is true (NULL counts as not true)."""
    return F.col(c).eqNullSafe(True)


def is_false(c: str):
    """The flag is false (NULL counts as not false)."""
    return F.col(c).eqNullSafe(False)


def volunteer_allocations(ops: Ops) -> DataFrame:
    """History of volunteer stints on scheduled classes with validity intervals.

    Stints at their latest version are reduced to one per (scheduled class,
    volunteer, is_removed, created UTC day). A stint ends on the class's
    modified day if the class was removed; else, if it was removed or made
    inactive, on the earlier of the next stint start on the same class and
    its own modified day. Extra columns (``slot_id``, ``volunteer_uid``)
    feed the later facts. Stints whose class does not resolve are dropped.
    """
    st = ops.stints.withColumn("start_day", utc_day("created_date"))
    st = dedup_latest(st, ["scheduled_class_uid", "volunteer_uid", "is_removed", "start_day"],
                      ["modified_date", "_airbyte_extracted_at", "stint_uid"])
    cls = ops.scheduled_classes.select(
        F.col("scheduled_class_id").alias("c_id"), F.col("is_removed").alias("c_removed"),
        utc_day("modified_date").alias("c_modified_day"), F.col("slot_id").alias("c_slot_id"),
        F.col("section_id").alias("c_section_id"))
    st = st.join(cls, st["scheduled_class_id"] == cls["c_id"], "inner")
    sec = ops.sections.select(F.col("section_id").alias("s_id"),
                              F.col("school_id").alias("s_school_id"),
                              F.col("academic_year_id").alias("s_year_id"))
    st = st.join(sec, st["c_section_id"] == sec["s_id"], "left")
    vol = ops.latest_volunteers.select(F.col("volunteer_uid").alias("v_uid"),
                                       F.col("volunteer_id").alias("v_id"))
    st = st.join(vol, st["volunteer_uid"] == vol["v_uid"], "left")
    nxt = F.lead("start_day").over(
        Window.partitionBy("scheduled_class_id").orderBy("created_date", "stint_id"))
    end_day = (F.when(is_true("c_removed"), F.col("c_modified_day"))
               .when(is_true("is_removed") | is_false("is_active"),
                     F.least(F.col("_next"), utc_day("modified_date"))))
    return (st.withColumn("_next", nxt).withColumn("end_day", end_day)
            .select("stint_id", "scheduled_class_id", F.col("v_id").alias("volunteer_id"),
                    F.col("s_school_id").alias("school_id"),
                    F.col("s_year_id").alias("academic_year_id"), "start_day", "end_day",
                    "is_active", "is_removed", "volunteer_uid",
                    F.col("c_slot_id").alias("slot_id")))


ALLOCATION_COLUMNS = ["stint_id", "scheduled_class_id", "volunteer_id", "school_id",
                      "academic_year_id", "start_day", "end_day", "is_active", "is_removed"]


def _slot_weekdays(ops: Ops) -> DataFrame:
    """Per slot: weekday number (Sunday = 0, exact English names only) and the slot's year."""
    return ops.slots.select(F.col("slot_id").alias("w_slot_id"),
                            weekday_number("weekday").alias("dow"),
                            F.col("academic_year_id").alias("slot_year_id"))


def class_base(ops: Ops, allocations: DataFrame | None = None) -> DataFrame:
    """One row per staffed scheduled class and year.

    The class ends at the end day of its lowest-id stint (ties: latest
    start); ``dow`` is its slot's weekday and the year gives sessions start
    and year end.
    """
    alloc = volunteer_allocations(ops) if allocations is None else allocations
    first = dedup_latest(alloc, ["scheduled_class_id", "academic_year_id"],
                         [-F.col("stint_id"), F.col("start_day")])
    first = first.join(_slot_weekdays(ops), first["slot_id"] == F.col("w_slot_id"), "left")
    first = first.join(_years(ops).withColumnRenamed("academic_year_id", "y_id"),
                       first["academic_year_id"].eqNullSafe(F.col("y_id")), "left")
    return first.select("scheduled_class_id", "academic_year_id", "school_id", "slot_id", "dow",
                        "sessions_start", "year_end", F.col("end_day").alias("class_end_day"))


def _effective_end(as_of) -> F.Column:
    """The earlier of the run date and the year end (an unknown year ends on the run date)."""
    return F.least(as_date(as_of), F.col("year_end"))


def _session_dates(ops: Ops, as_of, cap: int | None,
                   base: DataFrame | None = None) -> DataFrame:
    base = (class_base(ops) if base is None else base).withColumn(
        "_last", F.least(F.col("class_end_day"), _effective_end(as_of)))
    return expand_recurrences(base, "sessions_start", "_last", "dow", "session_day", cap)


def _live_holidays(ops: Ops) -> DataFrame:
    return ops.latest_holidays.where(live() & is_true("is_active")
                                     & F.col("school_id").isNotNull())


def _session_span(ops: Ops) -> tuple[F.Column, F.Column]:
    """First and last day any session can fall on: the earliest sessions start and the latest
    year end, from one scalar subquery over the academic years (evaluated once, in the plan)."""
    span = _years(ops).select(F.struct(F.min("sessions_start").alias("first"),
                                       F.max("year_end").alias("last"))).scalar()
    return span["first"], span["last"]


def _cancelled_dates(ops: Ops, dates: DataFrame) -> DataFrame:
    """(class, year, school, date, reason) for each session date inside a live, active holiday.

    Holidays are clipped to the span of the programme years before expansion, so a mistyped
    end date decades away expands to at most that span.
    """
    return blackout_dates(dates, _live_holidays(ops), ["school_id"], "session_day",
                          "start_day", "end_day", "reason",
                          ["scheduled_class_id", "academic_year_id", "school_id"],
                          within=_session_span(ops))


def cancellations(ops: Ops, as_of, cap: int | None = None,
                  base: DataFrame | None = None) -> DataFrame:
    """Per staffed scheduled class and year: session dates lost to holidays, with reasons.

    Classes without any session date have no row. ``cap`` limits the dates looked at per class.
    ``base`` is the class base when the caller has already built it.
    """
    base = class_base(ops) if base is None else base
    dates = _session_dates(ops, as_of, cap, base)
    hit = _cancelled_dates(ops, dates)
    per_class = hit.groupBy("scheduled_class_id", "academic_year_id").agg(
        F.count("*").alias("_n"), agg_string("reason").alias("reasons"))
    last = F.least(F.col("class_end_day"), _effective_end(as_of))
    dated = base.where(count_recurrences(F.col("sessions_start"), last, F.col("dow")) > 0)
    out = dated.join(per_class, ["scheduled_class_id", "academic_year_id"], "left")
    return out.select("scheduled_class_id", "academic_year_id", "school_id",
                      F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("cancelled"),
                      "reasons")


def cancellation_reasons(ops: Ops, as_of, cap: int | None = None) -> DataFrame:
    """Cancelled session dates counted per school, year and holiday reason (NULL is a group)."""
    hit = _cancelled_dates(ops, _session_dates(ops, as_of, cap))
    return (hit.groupBy("school_id", "academic_year_id", "reason")
            .agg(F.count("*").cast("long").alias("cancelled")))


def session_calendar(ops: Ops, as_of) -> DataFrame:
    """Every weekly session date of every staffed class (uncapped), marking holidays."""
    dates = _session_dates(ops, as_of, None)
    hit = _cancelled_dates(ops, dates).withColumn("_hit", F.lit(True))
    keys = ["scheduled_class_id", "academic_year_id", "school_id", "session_day"]
    out = dates.select(*keys).join(hit, keys, "left")
    return out.select("scheduled_class_id", "session_day", "school_id", "academic_year_id",
                      F.coalesce(F.col("_hit"), F.lit(False)).alias("is_cancelled"), "reason")


# -- attendance -----------------------------------------------------------------

def _class_calendar(ops: Ops) -> DataFrame:
    """Per scheduled class: its slot's weekday number and the slot's academic year."""
    c = ops.scheduled_classes.select(F.col("scheduled_class_id").alias("k_id"), "slot_id")
    return c.join(_slot_weekdays(ops), c["slot_id"] == F.col("w_slot_id"), "left").select(
        "k_id", "dow", "slot_year_id")


def _snap(subs: DataFrame, ops: Ops) -> DataFrame:
    cal = _class_calendar(ops)
    out = subs.join(cal, subs["scheduled_class_id"] == cal["k_id"], "left")
    return out.withColumn("session_day", snap_to_weekday(F.to_date("entry_updated"), F.col("dow"))) \
              .withColumn("academic_year_id", F.col("slot_year_id"))


def volunteer_attendance_by_date(ops: Ops, volunteer_subs: DataFrame) -> DataFrame:
    """Volunteer submissions placed on the session date of their class's weekday.

    The session date is the latest date on or before the UTC date of the last
    update that falls on the slot's weekday, so an entry seven or more days
    late lands on a later session. ``is_substitute`` is NULL unless the
    volunteer attended, else false (the form records no substitute).
    """
    out = _snap(volunteer_subs, ops)
    return out.select(
        "form_id", "volunteer_id", "school_id", "scheduled_class_id", "session_day",
        "academic_year_id", "attended",
        F.when(is_true("attended"), F.lit(False)).alias("is_substitute"))


def child_attendance_by_date(ops: Ops, child_subs: DataFrame) -> DataFrame:
    """Child submissions placed on the session date of their class's weekday."""
    out = _snap(child_subs, ops)
    return out.select("form_id", "child_id", "school_id", "scheduled_class_id", "session_day",
                      "academic_year_id", "attended")


def _held_per_school(vol_by_date: DataFrame) -> DataFrame:
    """Per school and year: classes' session dates with a volunteer submission, original and substitute.

    Grouped by session first, so a school with very many submissions is counted in many tasks.
    """
    keys = ["school_id", "academic_year_id"]
    dated = vol_by_date.where(F.col("scheduled_class_id").isNotNull() & F.col("session_day").isNotNull())
    sessions = dated.groupBy(*keys, "scheduled_class_id", "session_day").agg(
        F.bool_or(is_false("is_substitute")).alias("_original"),
        F.bool_or(is_true("is_substitute")).alias("_substitute"))
    return sessions.groupBy(*keys).agg(
        F.count("*").alias("happened"), F.count_if("_original").alias("original"),
        F.count_if("_substitute").alias("substitute"))


def sessions_summary(ops: Ops, vol_by_date: DataFrame, as_of,
                     cap: int | None = None, base: DataFrame | None = None,
                     cancelled: DataFrame | None = None) -> DataFrame:
    """Per school-year: planned, happened, original, substitute, cancelled and absent sessions.

    Planned sessions are counted arithmetically (no row expansion) from
    sessions start to the class end, or to the effective end when the class
    has none. Held sessions are those of every class, staffed or not, in the
    school of the submission. Every school-year of ``school_year_status`` appears; counts
    are 0 when nothing matches and percentages NULL when their base is 0.
    ``base`` and ``cancelled`` are the class base and the cancellations
    when the caller has already built them.
    """
    base = class_base(ops) if base is None else base
    cancelled = cancellations(ops, as_of, cap, base) if cancelled is None else cancelled
    class_end = F.coalesce(F.col("class_end_day"), _effective_end(as_of))
    base = base.withColumn("planned", count_recurrences(F.col("sessions_start"), class_end,
                                                        F.col("dow")))
    canc = cancelled.select("scheduled_class_id", "academic_year_id", "cancelled")
    per_class = base.join(canc, ["scheduled_class_id", "academic_year_id"], "left")
    sums = per_class.groupBy("school_id", "academic_year_id").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ("planned", "cancelled")])
    spine = ops.school_year_status.select("school_id", "academic_year_id")
    out = (spine.join(sums, ["school_id", "academic_year_id"], "left")
           .join(_held_per_school(vol_by_date), ["school_id", "academic_year_id"], "left"))
    for c in ("planned", "happened", "original", "substitute", "cancelled"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    absent = F.greatest(F.col("planned") - F.col("happened") - F.col("cancelled"), F.lit(0))
    return out.select(
        "school_id", "academic_year_id", "planned", "happened", "original", "substitute",
        "cancelled", absent.cast("long").alias("absent"),
        safe_pct("happened", "planned", 2).alias("happened_pct"),
        safe_pct("cancelled", "planned", 2).alias("cancelled_pct"),
        safe_pct("original", "happened", 2).alias("original_pct"),
        safe_pct("substitute", "happened", 2).alias("substitute_pct"))


def volunteer_consistency(ops: Ops, vol_by_date: DataFrame, as_of,
                          cap: int | None = None, allocations: DataFrame | None = None,
                          cancelled: DataFrame | None = None) -> DataFrame:
    """Per volunteer, school and year: original sessions over expected-less-cancelled.

    Each stint's window runs from the later of its start and sessions start
    to its end day when inactive, else to the effective end. Each stint is
    charged all of its class's cancellations and credited all of the
    volunteer's original sessions on that class, so rates may pass 100.
    ``allocations`` and ``cancelled`` are the stint allocations and the
    cancellations when the caller has already built them.
    """
    alloc = volunteer_allocations(ops) if allocations is None else allocations
    cancelled = cancellations(ops, as_of, cap) if cancelled is None else cancelled
    alloc = alloc.join(_slot_weekdays(ops), alloc["slot_id"] == F.col("w_slot_id"), "left")
    alloc = alloc.join(_years(ops).withColumnRenamed("academic_year_id", "y_id"),
                       alloc["academic_year_id"].eqNullSafe(F.col("y_id")), "left")
    w_start = F.greatest(F.col("start_day"), F.col("sessions_start"))
    w_end = F.when(is_false("is_active"), F.col("end_day")).otherwise(_effective_end(as_of))
    alloc = alloc.withColumn("expected", count_recurrences(w_start, w_end, F.col("dow")))
    canc = cancelled.select(
        F.col("scheduled_class_id").alias("x_class"), F.col("academic_year_id").alias("x_year"),
        "cancelled")
    alloc = alloc.join(canc, (alloc["scheduled_class_id"] == canc["x_class"])
                       & alloc["academic_year_id"].eqNullSafe(canc["x_year"]), "left")
    orig = (vol_by_date.where(is_false("is_substitute"))
            .groupBy(F.col("volunteer_id").alias("o_vol"), F.col("scheduled_class_id").alias("o_class"))
            .agg(F.count_distinct("session_day").alias("original")))
    alloc = alloc.join(orig, (alloc["volunteer_id"] == orig["o_vol"])
                       & (alloc["scheduled_class_id"] == orig["o_class"]), "left")
    g = alloc.groupBy("volunteer_id", "school_id", "academic_year_id").agg(
        F.sum("expected").cast("long").alias("expected"),
        F.sum(F.coalesce(F.col("cancelled"), F.lit(0))).cast("long").alias("cancelled"),
        F.sum(F.coalesce(F.col("original"), F.lit(0))).cast("long").alias("original"))
    rate = safe_pct(F.col("original"), F.col("expected") - F.col("cancelled"), 1)
    return g.select("volunteer_id", "school_id", "academic_year_id", "expected", "cancelled",
                    "original", rate.alias("rate"), (F.col("original") * 2).alias("hours"),
                    consistency_band(F.col("expected"), rate).alias("band"))


def child_allocations(ops: Ops) -> DataFrame:
    """Each child placed on each scheduled class through live section links.

    Link, section, scheduled class and school must be live; the child's own
    flags are not tested. School and year come from the section.
    """
    links = ops.latest_enrolments.where(live() & F.col("child_id").isNotNull()
                                        & F.col("section_id").isNotNull())
    sec = ops.sections.where(live()).select(
        F.col("section_id").alias("s_id"), F.col("school_id"), "academic_year_id")
    cls = ops.scheduled_classes.where(live() & F.col("slot_id").isNotNull()
                                      & F.col("section_id").isNotNull()).select(
        "scheduled_class_id", F.col("section_id").alias("c_section_id"), "slot_id")
    slots = ops.slots.select(F.col("slot_id").alias("w_slot_id"), "weekday")
    schools = ops.latest_schools.where(live()).select(F.col("school_id").alias("p_id"))
    out = (links.select("child_id", "section_id")
           .join(sec, F.col("section_id") == sec["s_id"], "inner")
           .join(schools, F.col("school_id") == schools["p_id"], "inner")
           .join(cls, F.col("section_id") == cls["c_section_id"], "inner")
           .join(slots, F.col("slot_id") == slots["w_slot_id"], "inner"))
    return out.select("child_id", "scheduled_class_id", "school_id", "academic_year_id",
                      "weekday").distinct()


def child_consistency(ops: Ops, vol_by_date: DataFrame, child_by_date: DataFrame,
                      placements: DataFrame | None = None) -> DataFrame:
    """Per child, school and year: sessions attended over sessions held, hours and band.

    Held sessions are the distinct (class, date) pairs with a volunteer
    submission over the child's classes; attended ones count any child
    submission, even one marked absent. ``placements`` are the child
    allocations when the caller has already built them.
    """
    ca = child_allocations(ops) if placements is None else placements
    held = vol_by_date.groupBy("scheduled_class_id").agg(
        F.count_distinct("session_day").alias("happened"))
    att = child_by_date.groupBy("child_id", "scheduled_class_id").agg(
        F.count_distinct("session_day").alias("attended"))
    j = (ca.join(held, "scheduled_class_id", "left")
         .join(att, ["child_id", "scheduled_class_id"], "left"))
    g = j.groupBy("child_id", "school_id", "academic_year_id").agg(
        F.sum(F.coalesce(F.col("happened"), F.lit(0))).cast("long").alias("happened"),
        F.sum(F.coalesce(F.col("attended"), F.lit(0))).cast("long").alias("attended"))
    rate = safe_pct("attended", "happened", 1)
    return g.select("child_id", "school_id", "academic_year_id", "happened", "attended",
                    rate.alias("rate"), (F.col("attended") * 2).alias("hours"),
                    consistency_band(F.col("happened"), rate).alias("band"))


def volunteer_session_marks(ops: Ops, volunteer_subs: DataFrame, as_of,
                            tolerance: int = 1) -> DataFrame:
    """Each present or absent volunteer mark with the scheduled session it belongs to.

    A mark is dated by the session date entered on the form. It is matched to its class's
    weekly session (``session_calendar``) on that day or up to ``tolerance`` days later,
    nearest first: an entry made around local midnight is stored a day early. Marks
    matching no session keep NULL session columns and ``matched`` false; documents without
    a readable mark are left out.
    """
    marks = volunteer_subs.where(F.col("attended").isNotNull()).select(
        "form_id", "volunteer_id", "school_id", "scheduled_class_id",
        F.to_date("session_start").alias("mark_day"),
        F.when(F.col("attended"), F.lit("PRESENT")).otherwise(F.lit("ABSENT")).alias("status"))
    cal = session_calendar(ops, as_of).select("scheduled_class_id", "session_day", "is_cancelled")
    out = join_nearest_date(marks, cal, ["scheduled_class_id"], "mark_day", "session_day",
                            ["session_day", "is_cancelled"], tolerance, "days_to_session")
    return out.select("form_id", "volunteer_id", "school_id", "scheduled_class_id", "mark_day",
                      "status", "session_day", "days_to_session", "is_cancelled",
                      F.col("session_day").isNotNull().alias("matched"))


#: Questions of the volunteer's form that the roster shows: the overall one and the first of each group.
ROSTER_QUESTIONS = ["q5", "q1_1", "q2_1", "q3_1", "q4_1"]


def roster_attendance(ops: Ops, child_by_date: DataFrame, volunteer_subs: DataFrame) -> DataFrame:
    """Every held session by every child placed on its class, marked or not, with the volunteers' feedback.

    A session was held on each date with a mark of any child. ``attended`` is NULL for a child whom nobody
    marked, and true if any of the child's marks of that date is. The answers are those of the session's
    volunteer forms, each question's from the form changed last that answers it.
    """
    keys = ["scheduled_class_id", "session_day"]
    marks = child_by_date.where(F.col("session_day").isNotNull()).groupBy(*keys, "child_id").agg(
        F.count("*").alias("_marks"), F.bool_or("attended").alias("attended"))
    placed = child_allocations(ops).select("scheduled_class_id", "child_id", "school_id", "academic_year_id").distinct()
    asked = F.map_filter("answers", lambda question, _: question.isin(ROSTER_QUESTIONS))
    answers = _snap(volunteer_subs.select("form_id", "scheduled_class_id", "entry_updated", asked.alias("answers")), ops)
    answers = answers.where(F.col("session_day").isNotNull()).select(*keys, "entry_updated", "form_id", F.explode("answers").alias("question", "answer"))
    answers = agg_map(answers, keys, "question", "answer", ["entry_updated", "form_id"])
    sessions = marks.select(*keys).distinct().join(answers, keys, "left")
    out = sessions.join(placed, "scheduled_class_id").join(marks, [*keys, "child_id"], "left")
    return out.select(*keys, "child_id", "school_id", "academic_year_id", F.col("_marks").isNotNull().alias("is_marked"), "attended",
                      *[F.try_element_at("answers", F.lit(q)).alias(f"answer_{q}") for q in ROSTER_QUESTIONS])
