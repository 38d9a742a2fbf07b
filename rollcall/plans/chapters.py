"""The chapters' hand-kept mapping sheet: checks, and one clean row per chapter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import clean_text
from rollcall.operators import dedup_latest, union_all, validate_rows, with_group_size
from rollcall.plans.entities import Ops

CELLS = ["city_name", "state", "co_id", "chapter_id", "chapter_name", "worknode_id", "cho_id", "engine",
         "chapter_status", "sourcing_campaign_code", "fundraiser_id", "fundraiser_name"]


def sheet(ops: Ops) -> DataFrame:
    """Every row with trimmed cells; empty cells are NULL."""
    return ops.raw("chapter_sheet").select("row_id", *[clean_text(c).alias(c) for c in CELLS])


def validated_mapping(ops: Ops) -> DataFrame:
    """Every sheet row with the checks it fails, their number and a pass flag."""
    rows = sheet(ops)
    rows = with_group_size(rows, ["chapter_id", "cho_id"], "_pairs")
    rows = with_group_size(rows, ["fundraiser_id"], "_fundraisers")
    rows = with_group_size(rows, ["sourcing_campaign_code"], "_codes")
    users = ops.latest("volunteers").select(F.col("user_id_number").alias("_user"))
    rows = rows.join(users, rows["cho_id"].try_cast("long") == users["_user"], "left")
    active = F.col("chapter_status") == "Active"
    rules = [
        ("chapter and lead repeat", F.col("_pairs") > 1),
        ("fundraiser repeats", F.col("fundraiser_id").isNotNull() & (F.col("_fundraisers") > 1)),
        ("campaign code repeats", F.col("sourcing_campaign_code").isNotNull() & (F.col("_codes") > 1)),
        *[(f"active without {c}", active & F.col(c).isNull()) for c in ("chapter_id", "cho_id", "worknode_id", "fundraiser_id")],
        ("unknown engine", ~F.coalesce(F.col("engine").isin("E1", "E2"), F.lit(False))),
        ("unknown status", ~F.coalesce(F.col("chapter_status").isin("Active", "Dropped out", "Pending status"), F.lit(False))),
        ("fundraiser is not a number", F.col("fundraiser_id").rlike("[^0-9]")),
        ("unknown lead", F.col("cho_id").isNotNull() & F.col("_user").isNull()),
    ]
    return validate_rows(rows, rules).select("row_id", "chapter_id", "chapter_name", "issues", "n_issues", "is_valid")


def chapter_feeds(ops: Ops) -> DataFrame:
    """The two feeds of the sheet, told apart by ``feed``.

    ``mapping`` has every row whose chapter the CRM knows. ``chapters`` has one active row for each chapter with a
    fundraiser, that with the lowest fundraiser id compared as text, so that ``10`` comes before ``9``.
    """
    rows = sheet(ops).where(F.col("chapter_id").isNotNull())
    partners = ops.raw("crm_records").where(F.col("entity") == "partners").select(F.col("record_id").alias("_partner")).distinct()
    known = rows.join(partners, rows["chapter_id"].try_cast("long") == partners["_partner"], "left_semi")
    active = rows.where((F.lower("chapter_status") == "active") & F.col("fundraiser_id").isNotNull())
    first = active.groupBy("chapter_id").agg(F.min(F.struct("fundraiser_id", "row_id", F.struct("*").alias("row"))).alias("_first")).select("_first.row.*")
    return union_all(known.withColumn("feed", F.lit("mapping")), first.withColumn("feed", F.lit("chapters"))).select("feed", "row_id", *CELLS)


def chapter_mapping_dimension(ops: Ops) -> DataFrame:
    """Every school, removed ones too, with its best sheet row and the newest active city lead of its city.

    An active row beats others, then the one with the lowest fundraiser number.
    """
    rows = sheet(ops).select(
        F.col("chapter_id").try_cast("long").alias("_chapter"), "worknode_id", "engine", "chapter_status",
        F.col("fundraiser_id").try_cast("long").alias("fundraiser_id"), "row_id").where(F.col("_chapter").isNotNull())
    active = F.coalesce(F.lower("chapter_status") == "active", F.lit(False))
    best = dedup_latest(rows, ["_chapter"], [active, -F.col("fundraiser_id"), "row_id"]).drop("row_id")
    leads = ops.latest("volunteers").where((F.col("user_role") == "ROLE_CODE.CHO") & F.col("is_active")).select(
        clean_text("city").alias("_city"), F.col("user_id_number").alias("lead_id"), "created_date")
    leads = dedup_latest(leads.where(F.col("_city").isNotNull()), ["_city"], ["created_date", "lead_id"]).drop("created_date")
    schools = ops.latest_schools.select("school_id", "name", "city", "is_removed")
    out = schools.join(best, schools["school_id"] == best["_chapter"], "left")
    return out.join(leads, out["city"] == leads["_city"], "left").drop("_chapter", "_city")
