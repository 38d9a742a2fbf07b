"""Which part of the programme raised a donation, and the donation feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import clean_text
from rollcall.operators import dedup_latest, first_rule, join_contains, project_contract
from rollcall.plans.chapters import sheet
from rollcall.plans.entities import Ops, live
from rollcall.plans.partners import code, crm_latest, live_partners

#: The programme's tracks: schools of the ops application, and homes that are kept in the mapping sheet alone.
SCHOOL_TRACK, HOME_TRACK = "E2", "E1"
#: Roles that count as work for the programme, by their code.
PROGRAMME_ROLES = ["CHO", "CO", "VOLUNTEER"]
CREDIT = ["track", "chapter_id", "chapter_name"]


def chapter_name_matches(ops: Ops) -> DataFrame:
    """Chapters of the mapping sheet and the live CRM partners whose names contain the chapter's name.

    Some chapters have free text instead of a partner's number; their name is then the only link.
    """
    chapters = sheet(ops).select("row_id", "chapter_id", "chapter_name", F.upper("engine").alias("track"))
    found = join_contains(live_partners(ops).select("partner_id", "partner_name"), chapters, "partner_name", "chapter_name")
    same = F.col("chapter_id").eqNullSafe(F.col("partner_id").cast("string"))
    return found.select("row_id", "chapter_id", "chapter_name", "track", "partner_id", "partner_name", same.alias("is_same_id"))


def _credit_rules(ops: Ops) -> list[tuple[str, DataFrame]]:
    """Who raises donations for which chapter, from the surest rule to the weakest: (``fundraiser_id``, CREDIT)."""
    chapters = sheet(ops).select(F.upper("engine").alias("track"), *CREDIT[1:], "worknode_id", "co_id", "fundraiser_id")
    users = ops.latest_volunteers.select("volunteer_uid", F.col("volunteer_id").alias("user"), "role")
    recruits = ops.latest("recruits").where(live()).select("volunteer_id", "school_id", "worknode_id", "created_date", "school_volunteer_id")
    recruits = ops.resolve(recruits, "school_id", "schools", "school")
    recruits = recruits.join(users, recruits["volunteer_id"] == users["volunteer_uid"])

    def newest(rows: DataFrame) -> DataFrame:
        return dedup_latest(rows.select("user", "school", "worknode_id", "created_date", "school_volunteer_id"), ["user"],
                            ["created_date", "school_volunteer_id"])

    schools = ops.latest_schools.select("school_id", "name")
    roster = newest(recruits.where(F.col("school").isNotNull())).join(schools, F.col("school") == schools["school_id"])
    centre = newest(recruits.where(F.col("worknode_id").isNotNull()))
    centre = centre.select("user", F.col("worknode_id").cast("string").alias("_node")).join(chapters, F.col("_node") == chapters["worknode_id"])
    organised = crm_latest(ops, "partner_cos", "partner_id", "co_id").select("partner_id", F.col("co_id").alias("user"))
    named = chapter_name_matches(ops).join(organised, "partner_id")
    role = users.where(F.col("role").isin(PROGRAMME_ROLES))

    def credit(rows: DataFrame, user: str, *columns) -> DataFrame:
        return rows.select(F.col(user).try_cast("long").alias("fundraiser_id"), *(columns or CREDIT))

    return [
        ("roster", credit(roster, "user", F.lit(SCHOOL_TRACK).alias("track"), F.col("school_id").cast("string").alias("chapter_id"),
                          F.col("name").alias("chapter_name"))),
        ("centre", credit(centre, "user")),
        ("campaign", credit(chapters, "fundraiser_id")),
        ("name", credit(named, "user")),
        ("organiser", credit(chapters, "co_id")),
        ("role", credit(role, "user", F.lit(HOME_TRACK).alias("track"), F.lit(None).cast("string").alias("chapter_id"), F.col("role").alias("chapter_name"))),
    ]


def donation_attribution(ops: Ops) -> DataFrame:
    """Every donation once, credited to a track and chapter by the first rule that fits its fundraiser.

    ``rule`` is, in this order: ``roster``, the fundraiser was recruited for a school; ``centre``, the fundraiser's
    work node is a chapter's; ``campaign``, a chapter names the fundraiser for its campaign; ``name``, the
    fundraiser organises a partner whose name contains a chapter's; ``organiser``, the fundraiser is a chapter's
    organiser; ``role``, the fundraiser works for the programme in another way; else ``none``, without a track.
    Donations of every payment status count; ``pledged`` is the amount with the tip.
    """
    found = crm_latest(ops, "donations", "fundraiser_id", "donation_amount", "tip_amount", "payment_status", "payment_date")
    total = [F.coalesce(F.col(c), F.lit(0.0)).cast("decimal(18,2)") for c in ("donation_amount", "tip_amount")]
    rows = found.select(F.col("record_id").alias("donation_id"), "fundraiser_id", (total[0] + total[1]).alias("pledged"),
                        code("payment_status").alias("payment_status"), "payment_date")
    return first_rule(rows, "fundraiser_id", _credit_rules(ops), CREDIT).withColumn("rule", F.coalesce("rule", F.lit("none")))


def donation_feed(ops: Ops) -> DataFrame:
    """All payments under the names that the donations application uses; its fundraiser is the opportunity."""
    found = crm_latest(ops, "donations", "opportunity_id", "donor_name", "donor_email", "campaign_name", "payment_status",
                       "donation_type", "donation_amount", "payment_date")
    return project_contract(found, [
        ("donation_id", "record_id", "long"), ("fundraiser_id", "opportunity_id", "long"), ("donor_name", clean_text("donor_name"), "string"),
        ("donor_email", clean_text("donor_email"), "string"), ("campaign_name", "campaign_name", "string"),
        ("payment_status", code("payment_status"), "string"), ("donation_type", code("donation_type"), "string"),
        ("amount", "donation_amount", "decimal(18,2)"), ("payment_date", "payment_date", "timestamp")])
