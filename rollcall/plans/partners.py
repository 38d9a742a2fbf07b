"""Partner relations: schools and leads in the CRM, their agreements, contacts and meetings.

All CRM records land in one feed. ``crm_latest`` reads one entity with the columns a report needs and
keeps the latest version of each record, so no report shuffles the feed's other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions import clean_text, safe_pct, strip_ws, utc_day
from rollcall.operators import dedup_latest, join_latest, last_two, union_spine
from rollcall.plans.coverage import LIFECYCLE_ACTIVE, LIFECYCLE_DROPPED, LIFECYCLE_NOT_CONVERTED
from rollcall.plans.entities import Ops, live
from rollcall.plans.migration import removal_reason

#: CRM entities that describe partners and their papers.
PARTNER_ENTITIES = ("cities", "states", "partners", "pocs", "partner_agreements", "mous")
NEWEST = ["created_at", "record_id"]


def crm_latest(ops: Ops, entity: str, *columns: str) -> DataFrame:
    """Latest version of each record of an entity, with its times and ``columns``."""
    rows = ops.raw("crm_records").where(F.col("entity") == entity).select(
        "record_id", "updated_at", "_airbyte_extracted_at", "created_at", *columns)
    return dedup_latest(rows, ["record_id"], ["updated_at", "_airbyte_extracted_at"]).drop("_airbyte_extracted_at")


def live_partners(ops: Ops) -> DataFrame:
    """Partners and leads that are not removed: id, name, city and time of change."""
    found = crm_latest(ops, "partners", "partner_name", "city_id", "is_removed").where(live())
    return found.select(F.col("record_id").alias("partner_id"), clean_text("partner_name").alias("partner_name"),
                        "city_id", "updated_at")


def with_agreement(ops: Ops, partners: DataFrame) -> DataFrame:
    """Attach the newest live agreement: ``agreement_stage``, ``converted`` and ``agreement_changed``."""
    agreements = crm_latest(ops, "partner_agreements", "partner_id", "conversion_stage", "is_removed").where(live())
    agreements = agreements.select("partner_id", *NEWEST, F.col("conversion_stage").alias("agreement_stage"),
                                   F.col("updated_at").alias("agreement_changed"))
    out = join_latest(partners, agreements, "partner_id", "partner_id", NEWEST, ["agreement_stage", "agreement_changed"])
    return out.withColumn("converted", F.coalesce(F.col("agreement_stage") == "converted", F.lit(False)))


def with_organiser(ops: Ops, partners: DataFrame) -> DataFrame:
    """Attach the organiser whose record changed last: user number, name and ``organiser_changed``."""
    organisers = crm_latest(ops, "partner_cos", "partner_id", "co_id").withColumn("organiser_changed", F.col("updated_at"))
    out = join_latest(partners, organisers, "partner_id", "partner_id", ["organiser_changed", *NEWEST], ["co_id", "organiser_changed"])
    users = ops.latest("volunteers").select(F.col("user_id_number").alias("_user"), strip_ws("user_display_name").alias("co_name"))
    return out.join(users, out["co_id"] == users["_user"], "left").drop("_user")


def crm_entities(ops: Ops) -> DataFrame:
    """Latest version of every city, state, partner, contact, agreement and MOU, with its name or stage."""
    rows = ops.raw("crm_records").where(F.col("entity").isin(*PARTNER_ENTITIES)).select(
        "entity", "record_id", "updated_at", "_airbyte_extracted_at", "created_at", "partner_id", "is_removed",
        "state_name", "city_name", "partner_name", "poc_name", "conversion_stage", "mou_status")
    top = dedup_latest(rows, ["entity", "record_id"], ["updated_at", "_airbyte_extracted_at"])
    own = {"states": "state_name", "cities": "city_name", "partners": "partner_name", "pocs": "poc_name"}
    name = F.coalesce(*[F.when(F.col("entity") == e, F.col(c)) for e, c in own.items()])
    stage = (F.when(F.col("entity") == "partner_agreements", F.col("conversion_stage"))
             .when(F.col("entity") == "mous", F.col("mou_status")))
    return top.select("entity", "record_id", "partner_id", clean_text(name).alias("name"), stage.alias("stage"),
                      "is_removed", "created_at", "updated_at")


def active_partners(ops: Ops) -> DataFrame:
    """Live partners whose newest live agreement is converted, with their newest organiser."""
    found = with_agreement(ops, live_partners(ops)).where("converted")
    return with_organiser(ops, found).select("partner_id", "partner_name", "city_id", "co_id", "co_name")


def partner_mou_status(ops: Ops) -> DataFrame:
    """Every live partner with its newest agreement's stage, its newest MOU and a converted flag."""
    mous = crm_latest(ops, "mous", "partner_id", "mou_status", "mou_start_date", "mou_end_date")
    out = join_latest(with_agreement(ops, live_partners(ops)), mous, "partner_id", "partner_id", NEWEST,
                      ["mou_status", "mou_start_date", "mou_end_date"])
    return out.select("partner_id", "partner_name", "agreement_stage", "converted", "mou_status",
                      "mou_start_date", "mou_end_date")


def partner_master(ops: Ops) -> DataFrame:
    """Live, named partners with organiser, contact, last meeting, active MOU, agreement and last change.

    A contact is the newest link between a contact person and the partner. ``changed_at`` is the latest
    change of the partner, its agreement, its MOU, its organiser, its contact link or one of its meetings.
    """
    out = with_organiser(ops, with_agreement(ops, live_partners(ops).where(F.col("partner_name").isNotNull())))
    mous = crm_latest(ops, "mous", "partner_id", "mou_status", "mou_end_date").where(F.col("mou_status") == "active")
    out = join_latest(out, mous, "partner_id", "partner_id", NEWEST, ["mou_end_date", "updated_at"], "m_")
    links = crm_latest(ops, "poc_partners", "partner_id", "poc_id")
    out = join_latest(out, links, "partner_id", "partner_id", NEWEST, ["poc_id", "updated_at"], "c_")
    people = crm_latest(ops, "pocs", "poc_name").select(F.col("record_id").alias("_poc"), clean_text("poc_name").alias("contact_name"))
    out = out.join(people, out["c_poc_id"] == people["_poc"], "left")
    meetings = crm_latest(ops, "meetings", "partner_id", "meeting_date").groupBy(F.col("partner_id").alias("_partner")).agg(
        F.max("meeting_date").alias("last_meeting"), F.max("updated_at").alias("_met"))
    out = out.join(meetings, out["partner_id"] == meetings["_partner"], "left")
    changed = F.greatest("updated_at", "agreement_changed", "m_updated_at", "c_updated_at", "organiser_changed", "_met")
    return out.select("partner_id", "partner_name", "agreement_stage", "co_id", "co_name", "contact_name", "last_meeting",
                      F.col("m_mou_end_date").alias("mou_end_date"), changed.alias("changed_at"))


def agreement_funnel(ops: Ops) -> DataFrame:
    """Every live agreement with a converted flag and the days from its creation to its drop date."""
    found = crm_latest(ops, "partner_agreements", "partner_id", "conversion_stage", "agreement_drop_date",
                       "non_conversion_reason", "is_removed").where(live())
    created = utc_day("created_at")
    return found.select(F.col("record_id").alias("agreement_id"), "partner_id", "conversion_stage",
                        F.coalesce(F.col("conversion_stage") == "converted", F.lit(False)).alias("converted"),
                        created.alias("created_day"), F.col("agreement_drop_date").alias("drop_day"),
                        F.datediff("agreement_drop_date", created).alias("days_to_drop"), "non_conversion_reason")


def meeting_follow_ups(ops: Ops) -> DataFrame:
    """Every partner meeting with a follow-up flag and the days until the follow-up.

    A follow-up counts when it was scheduled or has a date. One dated before its meeting has no gap.
    """
    found = crm_latest(ops, "meetings", "partner_id", "user_id", "meeting_date", "follow_up_meeting_date",
                       "follow_up_meeting_scheduled")
    gap = F.datediff("follow_up_meeting_date", "meeting_date")
    planned = F.coalesce("follow_up_meeting_scheduled", F.lit(False)) | F.col("follow_up_meeting_date").isNotNull()
    return found.select(F.col("record_id").alias("meeting_id"), "partner_id", "user_id", "meeting_date",
                        planned.alias("has_follow_up"), F.when(gap >= 0, gap).alias("gap_days"))


def mou_renewals(ops: Ops) -> DataFrame:
    """Live partners by their last two MOUs: renewed, active, not renewed or formerly active.

    An active MOU after another one that was in force is a renewal, an expired one after such is a partner that
    renewed once and then stopped. Partners whose last MOU is neither active nor expired are left out.
    """
    mous = crm_latest(ops, "mous", "partner_id", "mou_status", "mou_start_date", "mou_end_date")
    last = last_two(mous, "partner_id", NEWEST, ["mou_status", "mou_start_date", "mou_end_date"])
    before = F.coalesce(F.col("previous_mou_status").isin("active", "expired"), F.lit(False))
    kind = (F.when((F.col("mou_status") == "active") & before, "renewed").when(F.col("mou_status") == "active", "active")
            .when((F.col("mou_status") == "expired") & before, "not renewed").when(F.col("mou_status") == "expired", "formerly active"))
    return live_partners(ops).select("partner_id", "partner_name").join(last.withColumn("renewal", kind), "partner_id").where(
        F.col("renewal").isNotNull()).select("partner_id", "partner_name", "renewal", "mou_start_date", "mou_end_date",
                                             "previous_mou_status", "previous_mou_end_date")


def agreement_lifecycle(ops: Ops, partners: DataFrame) -> DataFrame:
    """Attach ``lifecycle``: converted now, dropped after a conversion, or never converted.

    The newest live agreement tells what holds now, and any version of any agreement whether the partner ever was converted.
    """
    history = ops.raw("crm_records").where((F.col("entity") == "partner_agreements") & (F.col("conversion_stage") == "converted"))
    ever = history.select(F.col("partner_id").alias("_ever")).distinct()
    out = with_agreement(ops, partners)
    out = out.join(ever, out["partner_id"] == ever["_ever"], "left")
    return out.withColumn("lifecycle", F.when(F.col("converted"), LIFECYCLE_ACTIVE).when(F.col("_ever").isNotNull(), LIFECYCLE_DROPPED)
                          .otherwise(LIFECYCLE_NOT_CONVERTED)).drop("_ever")


def school_reconciliation(ops: Ops) -> DataFrame:
    """Live partners of the CRM against live schools of the ops application, whichever side they are on.

    ``presence`` is both, crm or ops. ``lifecycle`` comes from the partner's agreements; a school that the CRM
    doesn't know was never converted. Active children are compared with the number in the newest active MOU.
    ``removals`` counts the standing entries of the removal log by reason.
    """
    crm = agreement_lifecycle(ops, live_partners(ops))
    mous = crm_latest(ops, "mous", "partner_id", "mou_status", "confirmed_child_count").where(F.col("mou_status") == "active")
    crm = join_latest(crm, mous, "partner_id", "partner_id", NEWEST, ["confirmed_child_count"])
    crm = crm.select(F.col("partner_id").alias("crm_id"), "partner_name", "lifecycle", F.col("confirmed_child_count").alias("contracted"))
    schools = ops.latest_schools.where(live()).select("school_id", "name")
    both = crm.join(schools, crm["crm_id"] == schools["school_id"], "full")
    both = both.select(F.coalesce("school_id", "crm_id").alias("school_id"), F.coalesce("name", "partner_name").alias("name"),
                       F.when(F.col("crm_id").isNull(), "ops").when(F.col("school_id").isNull(), "crm")
                       .otherwise("both").alias("presence"),
                       F.coalesce("lifecycle", F.lit(LIFECYCLE_NOT_CONVERTED)).alias("lifecycle"), "contracted")
    children = ops.latest_children.where(live() & F.col("is_active")).groupBy("school_id").agg(F.count("*").alias("children"))
    gone = ops.resolve(ops.latest("removals").where(live()), "school_id", "schools", "r_school")
    gone = gone.groupBy(F.col("r_school").alias("school_id"), removal_reason("removal_reason").alias("reason")).agg(F.count("*").alias("n"))
    gone = gone.groupBy("school_id").agg(F.array_join(F.sort_array(F.collect_list(F.concat_ws(": ", "reason", "n"))), "; ").alias("removals"))
    out = both.join(children, "school_id", "left").join(gone, "school_id", "left")
    out = out.withColumn("children", F.coalesce("children", F.lit(0)))
    return out.select("school_id", "name", "presence", "lifecycle", "contracted", "children",
                      safe_pct("children", "contracted", 2).alias("fulfilment_pct"), "removals")


# -- applications and donations ----------------------------------------------------------

def code(c: str) -> Column:
    """The last part of an enum code in capitals: ``PAYMENT_STATUS.PAID`` and ``paid`` give ``PAID``."""
    return F.upper(F.trim(F.element_at(F.split(c, r"\."), -1)))


def policy_status(ops: Ops) -> DataFrame:
    """Per user, whether their latest application accepts the code of conduct and the child-protection policy."""
    found = crm_latest(ops, "applications", "user_id", "applied_at", "code_of_conduct", "child_protection")
    top = dedup_latest(found.where(F.col("user_id").isNotNull()), ["user_id"], ["applied_at", "record_id"])

    def accepted(c: str) -> Column:
        return F.coalesce(F.lower(F.trim(c)).isin("true", "yes", "1"), F.lit(False)).alias(c)
    return top.select("user_id", F.col("record_id").alias("application_id"), accepted("code_of_conduct"), accepted("child_protection"))


def event_attendance(ops: Ops) -> DataFrame:
    """Applications to events; the application's status tells whether the person came."""
    found = crm_latest(ops, "applications", "user_id", "opportunity_id", "opportunity_type", "opportunity_sub_type",
                       "application_status", "attendance_marked_at").where(code("opportunity_type") == "EVENT")
    status = code("application_status")
    return found.select(F.col("record_id").alias("application_id"), "user_id", "opportunity_id",
                        code("opportunity_sub_type").alias("event_kind"), status.alias("status"),
                        F.when(status == "PRESENT", True).when(status == "ABSENT", False).alias("attended"), "attendance_marked_at")


def payments(ops: Ops) -> DataFrame:
    """Paid donations with their subscription (NULL for single gifts) and the total with the tip."""
    found = crm_latest(ops, "donations", "gateway_subscription_id", "fundraiser_id", "campaign_name", "payment_status",
                       "donation_amount", "tip_amount", "payment_date").where(code("payment_status") == "PAID")
    total = [F.coalesce(F.col(c), F.lit(0.0)).cast("decimal(18,2)") for c in ("donation_amount", "tip_amount")]
    return found.select(F.col("record_id").alias("donation_id"), clean_text("gateway_subscription_id").alias("subscription_id"),
                        "fundraiser_id", "campaign_name", "payment_date", (total[0] + total[1]).alias("total"))


def paid_donations(ops: Ops, since) -> DataFrame:
    """Paid donations from ``since`` on: each single gift, and the latest payment of each subscription."""
    found = payments(ops).where(utc_day("payment_date") >= F.lit(since))
    # A single gift is its own group, so gifts without a subscription spread over all tasks.
    single = F.when(F.col("subscription_id").isNull(), F.col("donation_id"))
    return dedup_latest(found, ["subscription_id", single], ["payment_date", "donation_id"])


def fundraising_summary(ops: Ops, milestone: int) -> DataFrame:
    """Every live recruit and every fundraiser: first donation, number and sum of paid donations, and whether it
    reaches ``milestone``. Those who raised nothing have 0."""
    people = ops.latest("volunteers").select(F.col("user_id_number").alias("_user"), strip_ws("user_display_name").alias("name"))
    users = ops.latest("volunteers", "_id").select(F.col("_id").alias("_uid"), F.col("user_id_number").alias("user_id"))
    recruits = ops.latest("recruits").where(live()).select("volunteer_id")
    recruits = recruits.join(users, recruits["volunteer_id"] == users["_uid"]).select("user_id")
    paid = payments(ops).where(F.col("fundraiser_id").isNotNull()).select(F.col("fundraiser_id").alias("user_id"), "payment_date", "total")
    sums = union_spine([recruits, paid], ["user_id"], ["is_recruit", "is_fundraiser"], [
        F.min("payment_date").alias("first_donation"), F.count("total").alias("donations"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,2)").alias("raised")])
    return sums.join(people, sums["user_id"] == people["_user"], "left").select(
        "user_id", "name", "is_recruit", "first_donation", "donations", "raised", (F.col("raised") >= milestone).alias("reached"))
