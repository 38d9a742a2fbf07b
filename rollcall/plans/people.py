"""Children, recruits and applicants with what the partner application and the sourcing team need to know of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import clean_text, strip_ws
from rollcall.operators import agg_string, dedup_latest, join_not_in, join_parent, pivot_values, union_spine
from rollcall.plans.chapters import sheet
from rollcall.plans.coverage import school_child_counts
from rollcall.plans.delivery import is_true
from rollcall.plans.entities import Ops, live
from rollcall.plans.partners import code, crm_latest, policy_status

#: Volunteers that each pair of a slot and a class needs, and people to approach for one who stays.
VOLUNTEERS_PER_CLASS, APPROACHED_PER_VOLUNTEER = 2, 3


def student_roster(ops: Ops) -> DataFrame:
    """Live children whom no standing removal names, with school, section, class and subjects.

    The section is that of the child's newest live placement.
    """
    children = ops.latest_children.where(live()).select("child_id", "child_uid", "school_id", F.concat_ws(" ", "first_name", "last_name").alias("name"),
                                                        "gender", "is_active", "enrolled_day")
    gone = ops.latest("removals").where(live()).select(F.col("child_id").alias("removed_uid")).where("removed_uid is not null")
    children = join_not_in(children, "child_uid", gone, "removed_uid")
    links = ops.latest_enrolments.where(live() & F.col("section_id").isNotNull()).select("child_id", "section_id", "created_date", "link_uid")
    links = dedup_latest(links, ["child_id"], ["created_date", "link_uid"]).select(F.col("child_id").alias("_child"), "section_id")
    sections = ops.sections.where(live()).select(F.col("section_id").alias("_section"), "section_name", "class_name")
    subjects = ops.scheduled_classes.where(live()).groupBy(F.col("section_id").alias("_taught")).agg(
        agg_string(F.initcap(clean_text("subject_name")), ", ").alias("subjects"))
    schools = ops.latest_schools.where(live()).select(F.col("school_id").alias("_school"), F.col("name").alias("school_name"), "city")
    out = children.join(links, children["child_id"] == links["_child"], "left")
    for table, column, key in ((sections, "section_id", "_section"), (subjects, "section_id", "_taught"), (schools, "school_id", "_school")):
        out = out.join(table, out[column] == table[key], "left")
    return out.select("child_id", "name", "gender", "is_active", "enrolled_day", "school_id", "school_name", "city", "section_id",
                      "section_name", "class_name", "subjects")


def school_volunteer_roster(ops: Ops) -> DataFrame:
    """Live recruits with the attributes of their school and user. Recruits without either stay."""
    rows = ops.latest("recruits").where(live())
    rows = ops.resolve(rows, "school_id", "schools", "_school_id")
    schools = ops.latest_schools.where(live()).select(F.col("school_id").alias("_live_school"), F.col("name").alias("school_name"), "city")
    users = ops.latest_volunteers.select("volunteer_uid", F.col("volunteer_id").alias("_user_id"), "display_name", "role", "phone", "user_login")
    out = rows.join(schools, rows["_school_id"] == schools["_live_school"], "left").join(users, rows["volunteer_id"] == users["volunteer_uid"], "left")
    return out.select("school_volunteer_id", "academic_year", F.col("_school_id").alias("school_id"), F.col("_user_id").alias("volunteer_id"),
                      "school_name", "city", F.col("display_name").alias("user_name"), "role", "phone", "user_login")


def assigned_volunteers(ops: Ops) -> DataFrame:
    """Distinct (school_id, volunteer_id) of live stints on live classes, by the school of the section's school-year."""
    classes = ops.scheduled_classes.where(live()).select(F.col("scheduled_class_id").alias("_class"), F.col("section_id").alias("_section"))
    years = ops.school_years.select(F.col("school_year_id").alias("_year"), F.col("school_id"))
    sections = ops.sections.select("section_id", "school_year_id").join(years, F.col("school_year_id") == years["_year"])
    users = ops.latest_volunteers.select(F.col("volunteer_uid").alias("_uid"), "volunteer_id")
    out = (ops.stints.where(live()).select("scheduled_class_id", "volunteer_uid").join(classes, F.col("scheduled_class_id") == classes["_class"])
           .join(sections, F.col("_section") == sections["section_id"]).join(users, F.col("volunteer_uid") == users["_uid"]))
    return out.where(F.col("school_id").isNotNull() & F.col("volunteer_id").isNotNull()).select("school_id", "volunteer_id").distinct()


def school_volunteer_counts(ops: Ops) -> DataFrame:
    """Per school, its recruits and the distinct volunteers assigned to its classes; 0 where it has only one of both."""
    recruits = school_volunteer_roster(ops).where(F.col("school_id").isNotNull()).select("school_id", F.lit(1).alias("_recruit"))
    assigned = assigned_volunteers(ops).select("school_id", F.lit(1).alias("_assigned"))
    return union_spine([recruits, assigned], ["school_id"], ["_r", "_a"], [
        F.count("_recruit").alias("recruited"), F.count("_assigned").alias("assigned")]).drop("_r", "_a")


def sourcing_dashboard(ops: Ops) -> DataFrame:
    """Every school chapter of the mapping sheet with its volunteers, its target and who signed both policies.

    A school needs two volunteers for each pair of an active slot and an active class. ``live_target`` is what its
    recruits leave open, and three people are approached for each volunteer sought. ``signed`` counts recruits, and
    ``signed_assigned`` volunteers with a class, whose latest application accepts both policies.
    """
    chapters = sheet(ops).where(F.upper("engine") == "E2").select(
        "row_id", "city_name", "state", "co_id", "chapter_id", "chapter_name", "worknode_id", "cho_id", "chapter_status", "sourcing_campaign_code",
        F.col("chapter_id").try_cast("long").alias("school_id"))
    sections = ops.sections.select(F.col("section_id").alias("_section"), "school_id")
    classes = ops.scheduled_classes.where(live() & is_true("is_active")).select("scheduled_class_id", "slot_id", "section_id")
    # One row per slot and school first, so that no distinct count runs over a school's classes.
    per_slot = (classes.join(sections, classes["section_id"] == sections["_section"]).groupBy("school_id", "slot_id")
                .agg(F.count("*").alias("_classes")))
    needed = per_slot.groupBy("school_id").agg(F.count("slot_id").alias("slots"), F.sum("_classes").alias("classes"))
    both = policy_status(ops).where(F.col("code_of_conduct") & F.col("child_protection")).select(F.col("user_id").alias("_signer"))

    def signed(rows: DataFrame, name: str) -> DataFrame:
        people = rows.where(F.col("school_id").isNotNull()).select("school_id", "volunteer_id").distinct()
        return people.join(both, people["volunteer_id"] == both["_signer"], "left_semi").groupBy("school_id").agg(F.count("*").alias(name))

    counts = ["active_children", "slots", "classes", "recruited", "assigned", "signed", "signed_assigned"]
    out = chapters
    for table in (school_child_counts(ops).select("school_id", "active_children"), needed, school_volunteer_counts(ops),
                  signed(school_volunteer_roster(ops), "signed"), signed(assigned_volunteers(ops), "signed_assigned")):
        out = out.join(table, "school_id", "left")
    out = out.select(*[c for c in chapters.columns if c != "school_id"], *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    out = out.withColumn("target", F.col("slots") * F.col("classes") * VOLUNTEERS_PER_CLASS)
    out = out.withColumn("live_target", F.greatest(F.col("target") - F.col("recruited"), F.lit(0)))
    return out.withColumns({f"{c}sourcing_target": F.col(f"{c}target") * APPROACHED_PER_VOLUNTEER for c in ("", "live_")})


def applicant_profiles(ops: Ops) -> DataFrame:
    """Every application with its person, their manager and the work node that they were recruited to last."""
    found = crm_latest(ops, "applications", "user_id", "opportunity_id", "opportunity_type", "opportunity_sub_type", "application_status", "applied_at")
    users = ops.latest("volunteers").select(
        F.col("user_id_number").alias("_user"), F.col("_id").alias("_uid"), strip_ws("user_display_name").alias("name"), code("user_role").alias("role"),
        F.col("contact_number").alias("phone"), clean_text("city").alias("city"), clean_text("state").alias("state"), "is_active", "reporting_manager_user_id")
    users = join_parent(users, "_user", "reporting_manager_user_id", ["name"], "manager_")
    nodes = ops.latest("recruits").where(live() & F.col("worknode_id").isNotNull()).select("volunteer_id", "worknode_id", "created_date", "school_volunteer_id")
    nodes = dedup_latest(nodes, ["volunteer_id"], ["created_date", "school_volunteer_id"]).select(F.col("volunteer_id").alias("_recruit"), "worknode_id")
    people = users.join(nodes, users["_uid"] == nodes["_recruit"], "left")
    return found.join(people, found["user_id"] == people["_user"], "left").select(
        F.col("record_id").alias("application_id"), "user_id", "name", "role", "phone", "city", "state", "is_active", "manager_name", "worknode_id",
        "opportunity_id", code("opportunity_type").alias("opportunity_type"), code("opportunity_sub_type").alias("opportunity_sub_type"),
        code("application_status").alias("status"), "applied_at")


def fellow_applicants(ops: Ops) -> DataFrame:
    """Applications to fellowships with the applicant's earlier applications by kind and the chapter of their node.

    ``user_type`` is ALUMNI for an inactive programme user, MEMBER for an active one and APPLICANT for all others.
    The chapter is the sheet's row for the applicant's work node, with the organiser's name as its parent.
    """
    everyone = applicant_profiles(ops)
    fellows = everyone.where(F.col("opportunity_type") == "FELLOWSHIP")
    kinds = ["EVENT", "FELLOWSHIP", "VOLUNTEERING"]
    each = everyone.where(F.col("user_id").isNotNull()).groupBy("user_id", "opportunity_type").agg(F.count("*").alias("_n"))
    before = pivot_values(each, ["user_id"], "opportunity_type", "_n", kinds, "n_")
    before = before.select("user_id", *[F.coalesce(f"n_{k}", F.lit(0)).alias(f"{k.lower()}_applications") for k in kinds])
    nodes = sheet(ops).where(F.col("worknode_id").isNotNull()).select(F.col("worknode_id").try_cast("long").alias("_node"), "chapter_id", "chapter_name", "co_id", "row_id")
    nodes = dedup_latest(nodes, ["_node"], ["row_id"])
    leads = ops.latest("volunteers").select(F.col("user_id_number").alias("_lead"), strip_ws("user_display_name").alias("organiser_name"))
    nodes = nodes.join(leads, nodes["co_id"].try_cast("long") == leads["_lead"], "left")
    member = F.col("role").isin("CO", "CHO", "VOLUNTEER")
    kind = F.when(member & is_true("is_active"), "MEMBER").when(member, "ALUMNI").otherwise("APPLICANT")
    out = fellows.join(before, "user_id", "left").join(nodes, fellows["worknode_id"] == nodes["_node"], "left")
    return out.select("application_id", "user_id", "name", "phone", kind.alias("user_type"), "role", "status", "applied_at",
                      *[f"{k.lower()}_applications" for k in kinds], "worknode_id", "chapter_id", "chapter_name", "organiser_name")
