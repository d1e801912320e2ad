"""Cleaning of the restaurant inspection feed.

Each feed line is one cited violation: a CSV record (``"`` quotes, doubled
inner quotes) of 27 fields of which the first 18 are used.  Cleaning keeps a
violation with a finite score, a real inspection date from 2015 on, a ZIP and
a violation code, fills a blank grade from the score and truncates the score.
Restaurants appear once per cited violation and repeated lines stay, so
"inspections" counted here are violation rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.functions.csv import quote_count, with_fields
from zonelytics.functions.parsing import is_finite, parse_date, parse_double, strip_ctl

# Field names of a raw inspection record, in file order (the first 18 are used).
INSPECTION_FIELDS = (
    "CAMIS", "DBA", "BORO", "BUILDING", "STREET", "ZIPCODE", "PHONE", "CUISINE DESCRIPTION",
    "INSPECTION DATE", "ACTION", "VIOLATION CODE", "VIOLATION DESCRIPTION", "CRITICAL FLAG", "SCORE",
    "GRADE", "GRADE DATE", "RECORD DATE", "INSPECTION TYPE",
)
MIN_WIDTH = len(INSPECTION_FIELDS)
HEADER_PREFIX = "CAMIS"
DATE_PATTERN = "M/d/yyyy"
EARLIEST_DATE = "2015-01-01"

# Score bands used to fill a blank grade: up to 13 is A, up to 27 is B, above is C.
GRADE_A_MAX = 13
GRADE_B_MAX = 27

REJECT_REASONS = ("empty", "header", "malformed", "bad_score", "bad_date", "early_date", "blank_zip",
                  "blank_violation")

CLEAN_COLUMNS = (
    "inspection_date", "camis", "dba", "boro", "building", "street", "zipcode", "phone",
    "cuisine_description", "action", "violation_code", "violation_description", "critical_flag", "score",
    "grade", "inspection_type",
)


def _field(i: int):
    return strip_ctl(F.get(F.col("f"), i))


def _text(i: int):
    value = _field(i)
    return F.when(value != "", value)


def impute_grade(grade, score):
    """Keep a written grade; fill a blank one from the untruncated score (negative stays NULL)."""
    filled = (F.when(score < 0, F.lit(None))
              .when(score <= GRADE_A_MAX, F.lit("A"))
              .when(score <= GRADE_B_MAX, F.lit("B"))
              .otherwise(F.lit("C")))
    return F.when(grade.isNotNull(), grade).otherwise(filled)


def parse_inspections(feed: DataFrame) -> DataFrame:
    """Tokenise and type every inspection line; ``reason`` is NULL for kept rows."""
    tokens = with_fields(feed, "line", "doubled", keep=("file_name", "line_no", "loaded_at", "line"),
                         extra=(quote_count("line").alias("quotes"),))
    score_value = _field(13).try_cast("double")
    typed = tokens.select(
        "file_name", "line_no", "loaded_at", "line", "quotes",
        F.size("f").alias("width"),
        F.get(F.col("f"), 0).alias("first_field"),
        F.when(is_finite(score_value), score_value).alias("score_value"),
        parse_date(_field(8), DATE_PATTERN).alias("inspection_date"),
        _text(0).alias("camis"), _text(1).alias("dba"), _text(2).alias("boro"),
        _text(3).alias("building"), _text(4).alias("street"), _text(5).alias("zipcode"),
        F.coalesce(_text(6), F.lit("0")).alias("phone"),
        _text(7).alias("cuisine_description"), _text(9).alias("action"), _text(10).alias("violation_code"),
        _text(11).alias("violation_description"), _text(12).alias("critical_flag"),
        _text(14).alias("grade_raw"), _text(17).alias("inspection_type"),
        parse_double(_field(18)).alias("latitude"), parse_double(_field(19)).alias("longitude"),
    )
    reason = (
        F.when(F.col("line") == "", "empty")
        .when(F.col("first_field").startswith(HEADER_PREFIX), "header")
        .when((F.col("quotes") % 2 == 1) | (F.col("width") < MIN_WIDTH), "malformed")
        .when(F.col("score_value").isNull(), "bad_score")
        .when(F.col("inspection_date").isNull(), "bad_date")
        .when(F.col("inspection_date") < F.lit(EARLIEST_DATE).cast("date"), "early_date")
        .when(F.col("zipcode").isNull(), "blank_zip")
        .when(F.col("violation_code").isNull(), "blank_violation")
    )
    return typed.withColumn("reason", reason)


def to_clean(parsed: DataFrame, extra: tuple = ()) -> DataFrame:
    return parsed.select(
        "inspection_date", "camis", "dba", "boro", "building", "street", "zipcode", "phone",
        "cuisine_description", "action", "violation_code", "violation_description", "critical_flag",
        F.col("score_value").try_cast("int").alias("score"),
        impute_grade(F.col("grade_raw"), F.col("score_value")).alias("grade"),
        "inspection_type", *extra,
    )


def placed_inspections(feed: DataFrame) -> DataFrame:
    """Clean inspections with the place that their line names; both coordinates are null if it names none on earth."""
    lat, lon = F.col("latitude"), F.col("longitude")
    real = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    kept = parse_inspections(feed).where(F.col("reason").isNull())
    return to_clean(kept, (F.when(real, lat).alias("latitude"), F.when(real, lon).alias("longitude")))


def clean_inspections(feed: DataFrame) -> DataFrame:
    """Typed violation rows with an imputed grade; one row per kept line."""
    return to_clean(parse_inspections(feed).where(F.col("reason").isNull()))


def inspection_rejects(feed: DataFrame) -> DataFrame:
    """Every inspection line cleaning drops, with the first reason that applies."""
    return (parse_inspections(feed).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


def inspection_audit(feed: DataFrame) -> DataFrame:
    """Non-empty lines read, rows kept and lines dropped per reason, each reason present."""
    return audit_parsed(parse_inspections(feed))


def audit_parsed(parsed: DataFrame) -> DataFrame:
    """Audit counts from the output of ``parse_inspections``."""
    metrics = ["lines_read", "kept", *[r for r in REJECT_REASONS if r != "empty"]]
    aggs = [F.count_if(F.col("reason").isNull() | (F.col("reason") != "empty")).alias("lines_read"),
            F.count_if(F.col("reason").isNull()).alias("kept")]
    aggs += [F.count_if(F.col("reason") == r).alias(r) for r in metrics[2:]]
    wide = parsed.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("count")) for m in metrics])))


def inspections_by_borough(clean: DataFrame) -> DataFrame:
    """Per borough as written: rows, grade-A rows and American-cuisine rows (case-blind)."""
    return clean.groupBy("boro").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.upper(F.col("grade")) == "A").alias("grade_a_rows"),
        F.count_if(F.lower(F.col("cuisine_description")) == "american").alias("american_rows"),
    )
