"""Coverage, staffing and tenure facts over the latest live ops entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import (clean_text, first_available, safe_pct, strip_prefix, strip_ws,
                                utc_day)
from rollcall.functions.dates import as_date
from rollcall.operators import dedup_latest, join_parent, majority_vote
from rollcall.plans.delivery import is_true
from rollcall.plans.entities import Ops, live

# Programme roles published to the partner application (prefix removed, exact case).
PROGRAMME_ROLES = ["CO", "CHO", "VOLUNTEER"]

# Recruitment planning factors: volunteers per slot and active child, share of contracted children.
VOLUNTEERS_PER_SLOT_CHILD = "0.4"
IDEAL_CHILD_SHARE = "0.8"


def school_child_counts(ops: Ops) -> DataFrame:
    """Active and dropped children per school (latest child versions, school resolved)."""
    c = ops.latest_children.where(F.col("school_id").isNotNull())
    return c.groupBy("school_id").agg(
        F.count_if(is_true("is_active") & ~is_true("is_removed")).cast("long")
        .alias("active_children"),
        F.count_if(is_true("is_removed")).cast("long").alias("dropped_children"))


def _live_sections(ops: Ops) -> DataFrame:
    return ops.sections.where(live()).select("section_id", "school_id", "academic_year_id")


def _live_classes(ops: Ops) -> DataFrame:
    """Live scheduled classes with the school of their (live or not) section."""
    cls = ops.scheduled_classes.where(live()).select("scheduled_class_id", "section_id",
                                                     "slot_id", "scheduled_class_uid")
    sec = ops.sections.select(F.col("section_id").alias("s_id"), "school_id", "academic_year_id")
    return cls.join(sec, cls["section_id"] == sec["s_id"], "left").drop("s_id")


def school_coverage(ops: Ops) -> DataFrame:
    """Per school-year with a live section: sections, slots, classes, volunteers and children.

    Children are live children on live links to those sections; inactive
    children count only where every year of the school is inactive. A child
    is "with mentor" when its section has a live scheduled class. Distinct
    counts are taken after reducing to one row per counted id, so no
    multi-distinct expansion of the fact rows is needed.
    """
    keys = ["school_id", "academic_year_id"]
    sec = _live_sections(ops)
    status = ops.school_year_status
    spine = status.select(*keys).join(sec.select(*keys).distinct(), keys, "left_semi")
    n_sec = sec.groupBy(*keys).agg(F.count_distinct("section_id").alias("sections"))
    n_slot = (ops.slots.where(live()).groupBy(*keys)
              .agg(F.count_distinct("slot_id").alias("slots")))
    cls = (ops.scheduled_classes.where(live())
           .select("scheduled_class_id", "scheduled_class_uid", F.col("section_id").alias("c_sec"))
           .join(sec, F.col("c_sec") == sec["section_id"], "inner"))
    n_cls = cls.groupBy(*keys).agg(F.count_distinct("scheduled_class_id").alias("scheduled_classes"))
    stints = ops.stints.where(live()).select(F.col("scheduled_class_id").alias("t_class"),
                                             "volunteer_uid")
    n_vol = (cls.join(stints, cls["scheduled_class_id"] == stints["t_class"], "inner")
             .groupBy(*keys).agg(F.count_distinct("volunteer_uid").alias("volunteers")))
    all_inactive = status.groupBy(F.col("school_id").alias("a_school")).agg(
        (~F.bool_or("is_active")).alias("all_inactive"))
    kids = ops.latest_children.where(live()).select(F.col("child_id").alias("k_child"),
                                                    F.col("is_active").alias("k_active"))
    with_class = cls.select(F.col("section_id").alias("w_sec")).distinct()
    links = (ops.latest_enrolments.where(live())
             .select("child_id", F.col("section_id").alias("l_sec"))
             .join(sec, F.col("l_sec") == sec["section_id"], "inner")
             .join(kids, F.col("child_id") == kids["k_child"], "inner")
             .join(all_inactive, F.col("school_id") == all_inactive["a_school"], "left")
             .where(is_true("k_active") | is_true("all_inactive"))
             .join(with_class, F.col("section_id") == with_class["w_sec"], "left"))
    per_child = links.groupBy(*keys, "child_id").agg(
        F.max(F.col("w_sec").isNotNull()).alias("mentored"))
    n_kids = per_child.groupBy(*keys).agg(
        F.count("*").alias("children"), F.count_if("mentored").alias("children_with_mentor"))
    out = spine
    for m in (n_sec, n_slot, n_cls, n_vol, n_kids):
        out = out.join(m, keys, "left")
    counts = ["sections", "slots", "scheduled_classes", "volunteers", "children",
              "children_with_mentor"]
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return out.select(*keys, *counts, (F.col("children") - F.col("children_with_mentor"))
                      .alias("children_without_mentor"))


def _converted_schools(ops: Ops) -> DataFrame:
    return ops.latest_schools.where(is_true("converted") & live()).select(
        "school_id", "confirmed_child_count")


def class_operations(ops: Ops) -> DataFrame:
    """Per converted school: scheduled and unscheduled sections, staffing mix, ideal classes, slot minutes."""
    schools = _converted_schools(ops).select("school_id")
    sec = ops.sections.where(live()).select("section_id", "school_id")
    cls = _live_classes(ops)
    sec_flag = sec.join(cls.select(F.col("section_id").alias("c_sec")).distinct(),
                        F.col("section_id") == F.col("c_sec"), "left")
    n_sec = sec_flag.groupBy("school_id").agg(
        F.count_if(F.col("c_sec").isNotNull()).alias("scheduled_sections"),
        F.count_if(F.col("c_sec").isNull()).alias("unscheduled_sections"))
    staff = ops.stints.where(live() & is_true("is_active")).select(
        F.col("scheduled_class_id").alias("t_class"), "volunteer_uid")
    per_class = (cls.join(staff, cls["scheduled_class_id"] == staff["t_class"], "left")
                 .groupBy("school_id", "scheduled_class_id")
                 .agg(F.count_distinct("volunteer_uid").alias("n_vol")))
    n_cls = per_class.groupBy("school_id").agg(
        F.count_if(F.col("n_vol") == 1).alias("classes_1_volunteer"),
        F.count_if(F.col("n_vol") == 2).alias("classes_2_volunteers"))
    kids = ops.latest_children.where(live()).select(F.col("child_id").alias("k_child"))
    sec_kids = (ops.latest_enrolments.where(live()).select("child_id", F.col("section_id").alias("l_sec"))
                .join(kids, F.col("child_id") == kids["k_child"], "inner")
                .select("l_sec").distinct())
    n_ideal = (sec.join(sec_kids, sec["section_id"] == sec_kids["l_sec"], "inner")
               .groupBy("school_id").agg((F.count_distinct("section_id") * 2).alias("ideal_classes")))
    minutes = ops.dim_slot.groupBy("school_id").agg(F.avg("minutes").alias("mean_slot_minutes"))
    out = schools
    for m in (n_sec, n_cls, n_ideal, minutes):
        out = out.join(m, "school_id", "left")
    counts = ["scheduled_sections", "unscheduled_sections", "classes_1_volunteer",
              "classes_2_volunteers", "ideal_classes"]
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return out.select("school_id", *counts, "mean_slot_minutes")


def school_staffing(ops: Ops) -> DataFrame:
    """Per converted school: classes with and without volunteers, contracted and actual children."""
    schools = _converted_schools(ops)
    cls = _live_classes(ops)
    staffed = ops.stints.where(live()).select(F.col("scheduled_class_id").alias("t_class")).distinct()
    flag = cls.join(staffed, cls["scheduled_class_id"] == staffed["t_class"], "left")
    per = flag.groupBy("school_id").agg(
        F.count_distinct(F.when(F.col("t_class").isNotNull(), F.col("scheduled_class_id")))
        .alias("staffed_classes"),
        F.count_distinct(F.when(F.col("t_class").isNull(), F.col("scheduled_class_id")))
        .alias("unstaffed_classes"))
    counts = school_child_counts(ops).select("school_id", "active_children")
    out = schools.join(per, "school_id", "left").join(counts, "school_id", "left")
    return out.select(
        "school_id",
        F.coalesce(F.col("staffed_classes"), F.lit(0)).cast("long").alias("staffed_classes"),
        F.coalesce(F.col("unstaffed_classes"), F.lit(0)).cast("long").alias("unstaffed_classes"),
        F.col("confirmed_child_count").alias("contracted_children"),
        F.coalesce(F.col("active_children"), F.lit(0)).cast("long").alias("actual_children"))


def recruitment_targets(ops: Ops) -> DataFrame:
    """Per converted school: volunteer recruitment target, ideal child count and fulfilment rates.

    ``target = ceil(slots x 0.4 x active children)`` and
    ``ideal = ceil(0.8 x contracted children)`` are computed in exact decimal.
    """
    schools = _converted_schools(ops)
    n_slots = ops.slots.where(live()).groupBy("school_id").agg(
        F.count_distinct("slot_id").alias("slots"))
    counts = school_child_counts(ops).select("school_id", "active_children")
    cls = _live_classes(ops).select(F.col("scheduled_class_id").alias("c_id"),
                                    F.col("school_id").alias("c_school"))
    vols = (ops.stints.where(live() & is_true("is_active"))
            .join(cls, F.col("scheduled_class_id") == cls["c_id"], "inner")
            .groupBy(F.col("c_school").alias("school_id"))
            .agg(F.count_distinct("volunteer_uid").alias("volunteers")))
    out = (schools.join(n_slots, "school_id", "left").join(counts, "school_id", "left")
           .join(vols, "school_id", "left"))
    for c in ("slots", "active_children", "volunteers"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    target = F.ceil(F.col("slots").cast("decimal(20,0)") * F.lit(VOLUNTEERS_PER_SLOT_CHILD).cast("decimal(2,1)")
                    * F.col("active_children").cast("decimal(20,0)")).cast("long")
    ideal = F.ceil(F.col("confirmed_child_count").cast("decimal(20,0)")
                   * F.lit(IDEAL_CHILD_SHARE).cast("decimal(2,1)")).cast("long")
    out = out.withColumn("target", target).withColumn("ideal_children", ideal)
    return out.select("school_id", "slots", "active_children", "volunteers", "target",
                      "ideal_children",
                      safe_pct("volunteers", "target", 5).alias("volunteer_rate"),
                      safe_pct("active_children", "ideal_children", 5).alias("child_rate"))


def volunteers_in_school(ops: Ops, year_label: str) -> DataFrame:
    """Distinct active, live volunteers assigned per school (school via the section's school-year)."""
    cls = ops.scheduled_classes.select(F.col("scheduled_class_id").alias("c_id"),
                                       F.col("section_id").alias("c_sec"))
    sec = ops.sections.select(F.col("section_id").alias("s_id"), "school_year_id")
    sy = ops.school_years.select(F.col("school_year_id").alias("y_id"), "school_id")
    st = (ops.stints.where(live() & is_true("is_active"))
          .join(cls, F.col("scheduled_class_id") == cls["c_id"], "inner")
          .join(sec, F.col("c_sec") == sec["s_id"], "inner")
          .join(sy, F.col("school_year_id") == sy["y_id"], "inner")
          .where(F.col("school_id").isNotNull()))
    return st.groupBy("school_id").agg(F.count_distinct("volunteer_uid").alias("volunteers")) \
        .select("school_id", F.lit(year_label).alias("year_label"), "volunteers")


def assignment_tenure(ops: Ops, as_of) -> DataFrame:
    """Live stint assignments with days since creation as of a run date."""
    st = ops.stints.where(live())
    created = utc_day("created_date")
    return st.select("stint_id", "volunteer_uid", "scheduled_class_uid", "is_active",
                     created.alias("created_day"),
                     F.datediff(as_date(as_of), created).alias("days_assigned"))


def mou_terms(ops: Ops, as_of) -> DataFrame:
    """Per school: MOU duration, days to expiry (0 if past or unknown) and whether it is in force."""
    s = ops.latest("schools").select(F.col("partner_id").alias("school_id"),
                                     utc_day("mou_start_date").alias("mou_start"),
                                     utc_day("mou_end_date").alias("mou_end"))
    d = as_date(as_of)
    to_expiry = F.datediff(F.col("mou_end"), d)
    return s.select(
        "school_id", "mou_start", "mou_end",
        F.datediff("mou_end", "mou_start").alias("duration_days"),
        F.when(to_expiry > 0, to_expiry).otherwise(F.lit(0)).alias("days_to_expiry"),
        F.coalesce((F.col("mou_start") <= d) & (d <= F.col("mou_end")), F.lit(False))
        .alias("in_force"))


def child_section_bridge(ops: Ops) -> DataFrame:
    """Current child-to-section links of live children and live sections, one per pair."""
    kids = ops.latest_children.where(live()).select(F.col("child_id").alias("k_child"))
    secs = ops.sections.where(live()).select(F.col("section_id").alias("s_id"))
    links = (ops.latest_enrolments.where(live() & F.col("child_id").isNotNull()
                                         & F.col("section_id").isNotNull())
             .join(kids, F.col("child_id") == kids["k_child"], "left_semi")
             .join(secs, F.col("section_id") == secs["s_id"], "left_semi"))
    return links.groupBy("child_id", "section_id").agg(
        F.max(is_true("is_active")).alias("is_active"))


def partner_child_feed(ops: Ops) -> DataFrame:
    """Active, live children with school and their most recently created live section link."""
    kids = ops.latest_children.where(is_true("is_active") & live()).select("child_id", "school_id")
    schools = ops.latest_schools.select(F.col("school_id").alias("p_id"),
                                        F.col("name").alias("school_name"))
    links = ops.latest_enrolments.where(live() & F.col("child_id").isNotNull())
    newest = dedup_latest(links, ["child_id"], ["created_date", "link_uid"]).select(
        F.col("child_id").alias("l_child"), F.col("section_id").alias("l_sec"))
    names = ops.sections.select(F.col("section_id").alias("s_id"), "section_name")
    out = (kids.join(schools, kids["school_id"] == schools["p_id"], "left")
           .join(newest, kids["child_id"] == newest["l_child"], "left")
           .join(names, F.col("l_sec") == names["s_id"], "left"))
    return out.select("child_id", "school_id", "school_name",
                      F.col("l_sec").alias("section_id"), "section_name")


def people_feeds(ops: Ops) -> DataFrame:
    """Active ops users in programme roles, for the partner application."""
    v = ops.latest_volunteers.where(is_true("is_active") & F.col("role").isin(*PROGRAMME_ROLES))
    return v.select("volunteer_id", "display_name", "role", "user_login", "phone")


def organiser_mapping(ops: Ops) -> DataFrame:
    """Converted, live schools with their current organiser's id, name and login.

    The organiser is the ops user named by the school's latest version
    (``co_id``). A school without one, or whose organiser does not resolve,
    keeps NULL organiser columns. Users are unique per opaque id, so the
    join never multiplies schools.
    """
    s = ops.latest("schools").where(is_true("converted") & live())
    users = ops.latest_volunteers.select(
        F.col("volunteer_uid").alias("u_uid"), F.col("volunteer_id").alias("organiser_id"),
        F.col("display_name").alias("organiser_name"), F.col("user_login").alias("organiser_login"))
    out = s.join(users, s["co_id"] == users["u_uid"], "left")
    return out.select(F.col("partner_id").alias("school_id"),
                      strip_ws("partner_name").alias("school_name"),
                      "organiser_id", "organiser_name", "organiser_login")


# Partner lifecycle labels.
LIFECYCLE_ACTIVE = "ACTIVE"
LIFECYCLE_DROPPED = "DROPPED_AFTER_CONVERSION"
LIFECYCLE_NOT_CONVERTED = "NOT_CONVERTED"


def partner_lifecycle(ops: Ops) -> DataFrame:
    """Per school: lifecycle from its version history, with contracted and actual children.

    ``ACTIVE`` when the latest version is converted and live;
    ``DROPPED_AFTER_CONVERSION`` when some version was converted but the
    latest is not, or is removed; otherwise ``NOT_CONVERTED``. Actual
    children are the school's active, live children; the fulfilment rate is
    actual over contracted (one place, NULL when nothing is contracted).
    The history is reduced with one grouped aggregate, combined map-side.
    """
    ever = ops.raw("schools").groupBy(F.col("partner_id").alias("e_id")).agg(
        F.bool_or(is_true("converted")).alias("ever_converted"))
    latest = ops.latest_schools.select("school_id", F.col("name").alias("school_name"),
                                       "converted", "is_removed",
                                       F.col("confirmed_child_count").alias("contracted"))
    kids = school_child_counts(ops).withColumnRenamed("school_id", "k_id")
    out = (latest.join(ever, latest["school_id"] == ever["e_id"], "left")
           .join(kids, latest["school_id"] == kids["k_id"], "left"))
    stage = (F.when(is_true("converted") & live(), F.lit(LIFECYCLE_ACTIVE))
             .when(F.col("ever_converted"), F.lit(LIFECYCLE_DROPPED))
             .otherwise(F.lit(LIFECYCLE_NOT_CONVERTED)))
    actual = F.coalesce(F.col("active_children"), F.lit(0)).cast("long")
    dropped = F.coalesce(F.col("dropped_children"), F.lit(0)).cast("long")
    return out.select(
        "school_id", "school_name", stage.alias("lifecycle"), "ever_converted",
        F.col("contracted").cast("long").alias("contracted_children"),
        actual.alias("active_children"), dropped.alias("dropped_children"),
        safe_pct(actual, F.col("contracted"), 1).alias("fulfilment_pct"))


def school_locations(ops: Ops) -> DataFrame:
    """Per school: stored city and state, the most common city and state of its volunteers,
    and the resolved location, preferring the school's own record.

    A school's volunteers are those with a live stint on a scheduled class of one of its
    sections; each volunteer votes once per school with the city and state of their latest
    record (blank is no vote). The winner has the most votes, ties going to the
    alphabetically first name. ``city_source`` says where the resolved city came from.
    """
    st = ops.stints.where(live()).select("scheduled_class_id", "volunteer_uid")
    cls = ops.scheduled_classes.select(F.col("scheduled_class_id").alias("c_id"), "section_id")
    sec = ops.sections.select(F.col("section_id").alias("s_id"), "school_id")
    vols = ops.latest("volunteers", "_id").select(
        F.col("_id").alias("v_uid"), clean_text("city").alias("v_city"),
        clean_text("state").alias("v_state"))
    staff = (st.join(cls, st["scheduled_class_id"] == cls["c_id"], "inner")
             .join(sec, F.col("section_id") == sec["s_id"], "inner")
             .join(vols, F.col("volunteer_uid") == vols["v_uid"], "inner")
             .select("school_id", "volunteer_uid", "v_city", "v_state").distinct())
    schools = ops.latest_schools.select("school_id", F.col("name").alias("school_name"),
                                        "city", "state")
    out = majority_vote(schools, staff, "school_id", "v_city", "staff_city", "staff_city_votes")
    out = majority_vote(out, staff, "school_id", "v_state", "staff_state")
    source = (F.when(F.col("city").isNotNull(), F.lit("school"))
              .when(F.col("staff_city").isNotNull(), F.lit("volunteers")))
    return out.select("school_id", "school_name", "city", "state", "staff_city",
                      F.col("staff_city_votes").cast("long").alias("staff_city_votes"),
                      "staff_state",
                      first_available("city", "staff_city").alias("resolved_city"),
                      first_available("state", "staff_state").alias("resolved_state"),
                      source.alias("city_source"))


def user_managers(ops: Ops) -> DataFrame:
    """Every ops user (latest record per opaque id) with their reporting manager.

    The manager is the current user record (latest per opaque id) carrying the business id the
    record names; an id held only by superseded versions finds no manager. When several
    current records carry that id, the most recently modified one speaks for the manager.
    ``manager_found`` is false when a manager id is given but matches no user, NULL when none
    is given.
    """
    users = ops.latest("volunteers", "_id").select(
        F.col("_id").alias("volunteer_uid"), F.col("user_id_number").alias("volunteer_id"),
        strip_ws("user_display_name").alias("display_name"),
        strip_prefix("user_role").alias("role"), "is_active",
        F.col("reporting_manager_user_id").alias("manager_id"),
        "modified_date", "_airbyte_extracted_at")
    out = join_parent(users, "volunteer_id", "manager_id",
                      ["volunteer_uid", "display_name", "role", "is_active"], "manager_",
                      ["modified_date", "_airbyte_extracted_at", "volunteer_uid"])
    found = F.when(F.col("manager_id").isNotNull(), F.col("manager_volunteer_uid").isNotNull())
    return out.select("volunteer_uid", "volunteer_id", "display_name", "role", "is_active",
                      "manager_id", F.col("manager_display_name").alias("manager_name"),
                      "manager_role", F.col("manager_is_active").alias("manager_is_active"),
                      found.alias("manager_found"))
