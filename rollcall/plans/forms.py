"""Attendance form documents: flattening, validation and quarantine.

Each document holds two JSON texts, ``main`` (answers) and ``tags`` (ids of
the school, scheduled class, volunteer and child). Both are parsed once, with
declared schemas whose leaves are all text, so a number or string in the
document reads the same. Leaves are trimmed and empty text becomes NULL
before any cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rollcall.functions import blank_to_null, text_flag
from rollcall.operators import issue_list, latest_version

CHILD = "childAttendance"
VOLUNTEER = "volunteerAttendance"
COLLECTIONS = [CHILD, VOLUNTEER]

# Survey answers on volunteer forms, in form order: q5, then q1_1 .. q4_4.
SURVEY_KEYS = ["q5"] + [f"q{i}_{j}" for i in range(1, 5) for j in range(1, 5)]

# Tag names in ``tags`` and the id each one carries.
ID_TAGS = {"partnerId": "school_id", "slotClassSectionId": "scheduled_class_id",
           "volunteerId": "volunteer_id", "childId": "child_id"}
LABEL_TAGS = {"partnerName": "school_name", "volunteers": "volunteer_name",
              "childName": "child_name"}

CORRUPT = "_corrupt"

_VALUE = StructType([StructField("value", StringType())])


def main_schema() -> StructType:
    fields = []
    for p in COLLECTIONS:
        for leaf in ("attendance", "day_of_week", "currentweek", "surveyCycle"):
            fields.append(StructField(f"{p}_{leaf}", _VALUE))
        for leaf in ("start_date", "entryStartedDate", "entryLastUpdatedDate"):
            fields.append(StructField(f"{p}_{leaf}", StringType()))
    fields.append(StructField("title", StringType()))
    fields.append(StructField(f"{VOLUNTEER}_feedback", StringType()))
    fields += [StructField(f"{VOLUNTEER}_{q}", StringType()) for q in SURVEY_KEYS]
    fields.append(StructField(CORRUPT, StringType()))
    return StructType(fields)


def tags_schema() -> StructType:
    tag = StructType([StructField("data", ArrayType(StructType(
        [StructField("tagId", StringType()), StructField("display", StringType())])))])
    fields = [StructField(t, tag) for t in list(ID_TAGS) + list(LABEL_TAGS)]
    fields.append(StructField(CORRUPT, StringType()))
    return StructType(fields)


_OPTS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}


def _pick(collection: Column, leaf: str, sub: str | None = None) -> Column:
    """The leaf of the document's own collection prefix, trimmed, blank as NULL."""
    def one(p):
        c = F.col("m")[f"{p}_{leaf}"]
        return c[sub] if sub else c
    return blank_to_null(F.when(collection == CHILD, one(CHILD))
                         .when(collection == VOLUNTEER, one(VOLUNTEER)))


def _tag_id(tag: str) -> Column:
    first = F.try_element_at(F.col("t")[tag]["data"], F.lit(1))
    return blank_to_null(first["tagId"]).try_cast("long")


def parse_forms(raw: DataFrame) -> DataFrame:
    """Parse both JSON texts once and expose every field as a typed column.

    Columns: form_id, collection, the four tag ids, attendance_text, attended,
    weekday, week, start_text, session_start, entry_started, entry_updated,
    feedback, answers, bad_json and the load time. Documents are
    parsed where their file is scanned, so the file layout sets the parallelism.
    """
    coll = F.col("collection")
    parsed = raw.select(
        F.col("id").alias("form_id"), coll, F.col("_airbyte_extracted_at"),
        F.from_json("main", main_schema(), _OPTS).alias("m"),
        F.from_json("tags", tags_schema(), _OPTS).alias("t"))
    answers = F.create_map(*[x for q in SURVEY_KEYS
                             for x in (F.lit(q), blank_to_null(F.col("m")[f"{VOLUNTEER}_{q}"]))])
    att = _pick(coll, "attendance", "value")
    start_text = _pick(coll, "start_date")
    return parsed.select(
        "form_id", "collection", "_airbyte_extracted_at",
        *[_tag_id(t).alias(c) for t, c in ID_TAGS.items()],
        att.alias("attendance_text"), text_flag(att).alias("attended"),
        _pick(coll, "day_of_week", "value").alias("weekday"),
        _pick(coll, "currentweek", "value").try_cast("int").alias("week"),
        start_text.alias("start_text"),
        start_text.try_cast("timestamp_ntz").alias("session_start"),
        _pick(coll, "entryStartedDate").try_cast("timestamp_ntz").alias("entry_started"),
        _pick(coll, "entryLastUpdatedDate").try_cast("timestamp_ntz").alias("entry_updated"),
        F.when(coll == VOLUNTEER, blank_to_null(F.col("m")[f"{VOLUNTEER}_feedback"]))
        .alias("feedback"),
        F.when(coll == VOLUNTEER, answers).alias("answers"),
        (F.col("m").isNull() | F.col("t").isNull()
         | F.col("m")[CORRUPT].isNotNull() | F.col("t")[CORRUPT].isNotNull()).alias("bad_json"))


def _one_per_id(df: DataFrame) -> DataFrame:
    """Collapse verbatim repeats of a document id (latest load wins, ties by content)."""
    return latest_version(df, ["form_id"], ["_airbyte_extracted_at"]).drop("_airbyte_extracted_at")


CHILD_COLUMNS = ["form_id", "child_id", "school_id", "volunteer_id", "scheduled_class_id",
                 "attended", "weekday", "week", "session_start", "entry_started", "entry_updated"]

VOLUNTEER_COLUMNS = ["form_id", "volunteer_id", "school_id", "scheduled_class_id", "attended",
                     "week", "session_start", "entry_updated", "feedback", "answers",
                     "substitute_id"]


def child_rows(parsed: DataFrame) -> DataFrame:
    """Complete child documents: child, school, volunteer, attendance text and start required."""
    return parsed.where(
        (F.col("collection") == CHILD) & F.col("child_id").isNotNull()
        & F.col("school_id").isNotNull() & F.col("volunteer_id").isNotNull()
        & F.col("attendance_text").isNotNull() & F.col("session_start").isNotNull())


def volunteer_rows(parsed: DataFrame) -> DataFrame:
    """Complete volunteer documents: volunteer, school, attendance text and start required."""
    return parsed.where(
        (F.col("collection") == VOLUNTEER) & F.col("volunteer_id").isNotNull()
        & F.col("school_id").isNotNull()
        & F.col("attendance_text").isNotNull() & F.col("session_start").isNotNull())


def child_from_parsed(parsed: DataFrame) -> DataFrame:
    """One typed row per distinct child document id of parsed documents; incomplete ones dropped."""
    return _one_per_id(child_rows(parsed).select(*CHILD_COLUMNS, "_airbyte_extracted_at"))


def volunteer_from_parsed(parsed: DataFrame) -> DataFrame:
    """One typed row per distinct volunteer document id of parsed documents, with feedback and
    survey answers. The form has no substitute field, so ``substitute_id`` is always NULL."""
    rows = volunteer_rows(parsed).withColumn("substitute_id", F.lit(None).cast("long"))
    return _one_per_id(rows.select(*VOLUNTEER_COLUMNS, "_airbyte_extracted_at"))


def child_submissions(raw: DataFrame) -> DataFrame:
    """One typed row per distinct child document id; incomplete documents are dropped."""
    return child_from_parsed(parse_forms(raw.where(F.col("collection") == CHILD)))


def volunteer_submissions(raw: DataFrame) -> DataFrame:
    """One typed row per distinct volunteer document id, with feedback and survey answers."""
    return volunteer_from_parsed(parse_forms(raw.where(F.col("collection") == VOLUNTEER)))


def quarantine_rules() -> list[tuple[str, Column]]:
    """The checks a document must pass, as (message, failing condition)."""
    return [
        ("bad json", F.col("bad_json")),
        ("no school", F.col("school_id").isNull()),
        ("no volunteer", F.col("volunteer_id").isNull()),
        ("no child", (F.col("collection") == CHILD) & F.col("child_id").isNull()),
        ("no attendance", F.col("attendance_text").isNull()),
        ("bad attendance", F.col("attendance_text").isNotNull() & F.col("attended").isNull()),
        ("no start date", F.col("session_start").isNull()),
    ]


def quarantine(parsed: DataFrame) -> DataFrame:
    """Documents failing at least one check, with sorted reasons and their count."""
    issues = issue_list(quarantine_rules())
    return (parsed.select("form_id", "collection", issues.alias("_r"))
            .where(F.size("_r") > 0)
            .select("form_id", "collection", F.array_join("_r", "; ").alias("reasons"),
                    F.size("_r").cast("int").alias("n_reasons")))


def parse_documents(raw: DataFrame) -> DataFrame:
    """Every child and volunteer document, parsed (other collections left out)."""
    return parse_forms(raw.where(F.col("collection").isin(*COLLECTIONS)))


def quarantine_from_parsed(parsed: DataFrame) -> DataFrame:
    """One row per distinct document id of parsed documents that fails a check."""
    return quarantine(_one_per_id(parsed.drop("answers")))


def form_quarantine(raw: DataFrame) -> DataFrame:
    """One row per distinct document id that fails a check, instead of dropping it silently."""
    return quarantine_from_parsed(parse_documents(raw))


def all_submissions(raw: DataFrame) -> DataFrame:
    """Child and volunteer submissions together, tagged by collection."""
    return submissions_from_parsed(
        parse_forms(raw.where(F.col("collection") == CHILD)),
        parse_forms(raw.where(F.col("collection") == VOLUNTEER)))


def submissions_from_parsed(child_parsed: DataFrame,
                            volunteer_parsed: DataFrame | None = None) -> DataFrame:
    """Child and volunteer submissions together from parsed documents, tagged by collection.

    Duplicates are resolved within each collection, as in the per-collection tables.
    ``volunteer_parsed`` defaults to ``child_parsed`` when one table holds both collections.
    """
    volunteer_parsed = child_parsed if volunteer_parsed is None else volunteer_parsed
    c = child_from_parsed(child_parsed).withColumn("collection", F.lit(CHILD))
    v = volunteer_from_parsed(volunteer_parsed).withColumn("collection", F.lit(VOLUNTEER))
    cols = ["form_id", "collection", "child_id", "volunteer_id", "school_id",
            "scheduled_class_id", "attended", "week", "session_start", "entry_updated"]
    return c.select(*cols).unionByName(v.withColumn("child_id", F.lit(None).cast("long"))
                                       .select(*cols))
