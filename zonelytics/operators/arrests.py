"""Cleaning of the yearly arrest feed and its statistics.

Each feed line is a 19-field CSV record with ``"`` quotes and backslash
escapes.  Cleaning decodes borough and law category codes, splits the age
band, truncates numeric codes, keeps arrests from 2015 on and places each in
the first ZIP zone polygon that strictly contains it.  Lines that are dropped
are quarantined with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.functions.csv import parses, with_fields
from zonelytics.functions.parsing import (
    ARREST_NULL_TOKENS,
    parse_timestamp_ntz,
    strip_ctl,
    truncate_to_int,
)
from zonelytics.operators.spatial import attach_containing_zone, containing_zone

# Field names of a raw arrest record, in file order.
ARREST_FIELDS = (
    "ARREST_KEY", "ARREST_DATE", "PD_CD", "PD_DESC", "KY_CD", "OFNS_DESC", "LAW_CODE", "LAW_CAT_CD",
    "ARREST_BORO", "ARREST_PRECINCT", "JURISDICTION_CODE", "AGE_GROUP", "PERP_SEX", "PERP_RACE",
    "X_COORD_CD", "Y_COORD_CD", "Latitude", "Longitude", "Lon_Lat",
)
ARREST_WIDTH = len(ARREST_FIELDS)
HEADER_PREFIX = "ARREST_KEY"
EARLIEST_DATE = "2015-01-01"
ZIP_RANGE = (10000, 11699)

# Borough codes and their names.
BOROUGH_CODES = {"K": "Brooklyn", "Q": "Queens", "M": "Manhattan", "B": "Bronx", "S": "Staten Island"}
# Law category codes and their names.
LAW_CATEGORY_CODES = {"M": "Misdemeanor", "F": "Felony", "V": "Violation"}
# Open-ended age bands and the bounded labels they become.
AGE_LABELS = {"<18": "0-17", "65+": "65-100"}

REJECT_REASONS = ("header", "malformed", "no_key", "bad_date", "early_date", "bad_coordinate",
                  "no_zone", "zip_range")

CLEAN_COLUMNS = (
    "arrest_key", "arrest_date", "ofns_desc", "pd_cd", "ky_cd", "law_cat_cd", "arrest_boro",
    "arrest_precinct", "age_group", "age_min", "age_max", "perp_sex", "jurisdiction_code", "pd_desc",
    "law_code", "zipcode",
)


def _missing_to_null(value):
    """Blank, ``NA`` and ``null`` (any case) become NULL; ``(null)`` and ``N/A`` stay."""
    return F.when(~((strip_ctl(value) == "") | F.lower(value).isin(*ARREST_NULL_TOKENS)), value)


def _decode(value, codes: dict[str, str]):
    mapping = F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])
    return F.try_element_at(mapping, F.upper(strip_ctl(value)))


def _age_columns(raw):
    label = strip_ctl(raw)
    for written, bounded in AGE_LABELS.items():
        label = F.when(label == written, F.lit(bounded)).otherwise(label)
    parts = F.split(F.regexp_replace(label, r"-+$", ""), "-")
    two = F.size(parts) == 2
    lo_txt, hi_txt = strip_ctl(F.get(parts, 0)), strip_ctl(F.get(parts, 1))
    lo = F.when(lo_txt.rlike(r"^[+-]?[0-9]+$"), lo_txt.try_cast("int"))
    hi = F.when(hi_txt.rlike(r"^[+-]?[0-9]+$"), hi_txt.try_cast("int"))
    bad_pair = two & (lo.isNull() | hi.isNull())
    age_group = F.when(raw.isNotNull() & ~bad_pair, label)
    return (age_group.alias("age_group"),
            F.when(two & ~bad_pair, lo).alias("age_min"),
            F.when(two & ~bad_pair, hi).alias("age_max"))


def _parse_date(value):
    pattern_day = "MM/dd/yyyy"
    pattern_time = "MM/dd/yyyy HH:mm:ss"
    return F.when(F.length(value) == 10, parse_timestamp_ntz(value, pattern_day)).otherwise(
        parse_timestamp_ntz(value, pattern_time))


def parse_arrests(feed: DataFrame) -> DataFrame:
    """Tokenise and type every arrest line; ``stage_reason`` covers the checks before the zone join."""
    tokens = with_fields(feed, "line", "backslash", keep=("file_name", "line_no", "loaded_at", "line"),
                         extra=(F.col("line").startswith(HEADER_PREFIX).alias("is_header"),
                                parses("line", "backslash").alias("parses")))
    # The null-normalised raw fields come out of a generator, as finished
    # columns: the typed expressions and the reject checks below read them
    # many times, and a filter pushed into this projection would otherwise
    # repeat the normalisation wherever a field is read.
    fields = F.struct(*[_missing_to_null(F.get(F.col("f"), i)).alias(f"raw_{i}")
                        for i in range(len(ARREST_FIELDS))])
    tokens = tokens.select("file_name", "line_no", "loaded_at", "line", "is_header", "parses",
                           F.size("f").alias("width"), F.inline(F.array(fields)))
    raw = {name: F.col(f"raw_{i}") for i, name in enumerate(ARREST_FIELDS)}
    lat_raw, lon_raw = raw["Latitude"], raw["Longitude"]
    lat = strip_ctl(lat_raw).try_cast("double")
    lon = strip_ctl(lon_raw).try_cast("double")
    coord_ok = (lat_raw.isNotNull() & lon_raw.isNotNull() & (lat_raw != "0") & (lon_raw != "0")
                & lat.isNotNull() & lon.isNotNull())
    age_group, age_min, age_max = _age_columns(raw["AGE_GROUP"])
    typed = tokens.select(
        "file_name", "line_no", "loaded_at", "line", "is_header", "parses", "width",
        raw["ARREST_KEY"].alias("arrest_key"),
        _parse_date(raw["ARREST_DATE"]).alias("arrest_date"),
        raw["OFNS_DESC"].alias("ofns_desc"),
        truncate_to_int(raw["PD_CD"]).alias("pd_cd"),
        truncate_to_int(raw["KY_CD"]).alias("ky_cd"),
        _decode(raw["LAW_CAT_CD"], LAW_CATEGORY_CODES).alias("law_cat_cd"),
        _decode(raw["ARREST_BORO"], BOROUGH_CODES).alias("arrest_boro"),
        truncate_to_int(raw["ARREST_PRECINCT"]).alias("arrest_precinct"),
        age_group, age_min, age_max,
        raw["PERP_SEX"].alias("perp_sex"),
        truncate_to_int(raw["JURISDICTION_CODE"]).alias("jurisdiction_code"),
        raw["PD_DESC"].alias("pd_desc"),
        raw["LAW_CODE"].alias("law_code"),
        F.when(coord_ok, lat).alias("latitude"),
        F.when(coord_ok, lon).alias("longitude"),
    )
    reason = (
        F.when(F.col("is_header"), "header")
        .when(~F.col("parses") | (F.col("width") != ARREST_WIDTH), "malformed")
        .when(F.col("arrest_key").isNull(), "no_key")
        .when(F.col("arrest_date").isNull(), "bad_date")
        .when(F.col("arrest_date") < F.lit(EARLIEST_DATE).cast("timestamp_ntz"), "early_date")
        .when(F.col("latitude").isNull(), "bad_coordinate")
    )
    return typed.withColumn("stage_reason", reason)


def _zip_ok(zipcode):
    text = strip_ctl(zipcode)
    number = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
    return F.coalesce(number.between(*ZIP_RANGE), F.lit(False))


def locate_arrests(parsed: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Attach the containing zone and the final ``reason`` (NULL for kept rows)."""
    with_zone = attach_containing_zone(parsed, boundaries).withColumn("zipcode", F.col("zone.zipcode"))
    final_reason = F.coalesce(
        F.col("stage_reason"),
        F.when(F.col("zipcode").isNull(), F.lit("no_zone")),
        F.when(~_zip_ok(F.col("zipcode")), F.lit("zip_range")),
    )
    return with_zone.withColumn("reason", final_reason)


def arrest_containing_zip(feed: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Containing zone of every distinct arrest location that passes the earlier checks."""
    parsed = parse_arrests(feed).where(F.col("stage_reason").isNull())
    return containing_zone(parsed, boundaries)


def clean_arrests(feed: DataFrame, boundaries: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Typed arrest rows with decoded codes, age bounds and a ZIP in range."""
    kept = locate_arrests(parse_arrests(feed), boundaries).where(F.col("reason").isNull())
    extra = list(ARRIVAL_COLUMNS) if with_arrival else []
    return kept.select(*CLEAN_COLUMNS, *extra)


def arrest_places(feed: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Date, law category and exact place of every clean arrest."""
    kept = locate_arrests(parse_arrests(feed), boundaries).where(F.col("reason").isNull())
    return kept.select("arrest_date", "law_cat_cd", "latitude", "longitude")


ARRIVAL_COLUMNS = ("loaded_at", "file_name", "line_no")


def arrest_rejects(feed: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Every arrest line cleaning drops, with the first reason that applies."""
    located = locate_arrests(parse_arrests(feed), boundaries)
    return located.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def arrest_audit(feed: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Lines read, rows kept and rows rejected, in one pass over the located lines."""
    return audit_located(locate_arrests(parse_arrests(feed), boundaries))


def audit_located(located: DataFrame) -> DataFrame:
    """Audit counts from the output of ``locate_arrests``."""
    return located.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reason").isNull()).alias("rows_kept"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )


# --- statistics over clean rows --------------------------------------------

def arrests_by_borough_year(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("arrest_boro").isNotNull())
            .groupBy("arrest_boro", F.year("arrest_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("arrest_count")))


def arrests_by_zip(clean: DataFrame) -> DataFrame:
    return clean.groupBy("zipcode").agg(F.count(F.lit(1)).alias("arrest_count"))


def misdemeanors_by_zip(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("law_cat_cd") == "Misdemeanor")
            .groupBy("zipcode").agg(F.count(F.lit(1)).alias("misdemeanor_count")))


def arrests_by_sex_year(clean: DataFrame) -> DataFrame:
    sex = F.upper(F.col("perp_sex"))
    return (clean.where(sex.isin("M", "F"))
            .groupBy(sex.alias("perp_sex"), F.year("arrest_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("arrest_count")))


def top_age_group(clean: DataFrame) -> DataFrame:
    """Most frequent age group; ties go to the smallest label.  No row when none has one."""
    counts = (clean.where(F.col("age_group").isNotNull())
              .groupBy("age_group").agg(F.count(F.lit(1)).alias("arrest_count")))
    best = counts.agg(F.min(F.struct((-F.col("arrest_count")).alias("neg"), "age_group")).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.age_group").alias("age_group"), (-F.col("b.neg")).alias("arrest_count"))


def arrest_stats_report(clean: DataFrame) -> DataFrame:
    """Labelled counts: borough-year, ZIP, misdemeanor ZIP, sex-year and the top age group.

    One pass: every clean row emits its labels (up to four, plus its age
    group) and a single ``groupBy(label)`` counts them with map-side partial
    aggregation.  The top age group is then picked from the few age-group
    counts.
    """
    year = F.year("arrest_date").cast("string")
    sex = F.upper(F.col("perp_sex"))

    def cell(label, when=None, kind="report"):
        value = F.struct(F.lit(kind).alias("kind"), label.alias("label"))
        return value if when is None else F.when(when, value)

    cells = F.filter(F.array(
        cell(F.concat_ws(":", F.lit("BOROUGH_YEAR"), "arrest_boro", year), F.col("arrest_boro").isNotNull()),
        cell(F.concat(F.lit("ZIPCODE_TOTAL:"), F.col("zipcode"))),
        cell(F.concat(F.lit("ZIPCODE_MISDEMEANOR:"), F.col("zipcode")), F.col("law_cat_cd") == "Misdemeanor"),
        cell(F.concat_ws(":", F.lit("GENDER_YEAR"), sex, year), sex.isin("M", "F")),
        cell(F.col("age_group"), F.col("age_group").isNotNull(), kind="age"),
    ), lambda x: x.isNotNull())
    counts = clean.select(F.inline(cells)).groupBy("kind", "label").agg(F.count(F.lit(1)).alias("value"))
    ages = counts.where(F.col("kind") == "age")
    best = ages.agg(F.min(F.struct((-F.col("value")).alias("neg"), "label")).alias("b"))
    top = best.where(F.col("b").isNotNull()).select(
        F.concat(F.lit("AGE_GROUP_MAX:"), F.col("b.label")).alias("label"), (-F.col("b.neg")).alias("value"))
    return counts.where(F.col("kind") == "report").select("label", "value").unionByName(top)


# --- keyed table: latest delivery per arrest key ----------------------------

def latest_by_key(rows: DataFrame, key: str = "arrest_key", order: tuple[str, ...] = ARRIVAL_COLUMNS) -> DataFrame:
    """One row per key: the one delivered last by ``order``.

    A hash aggregate of ``max(struct(order..., payload...))`` with a map-side
    partial step; the columns of ``order`` are kept.
    """
    payload = [c for c in rows.columns if c != key and c not in order]
    latest = F.max(F.struct(*order, *payload)).alias("latest")
    return rows.groupBy(key).agg(latest).select(key, *[f"latest.{c}" for c in (*order, *payload)])


def arrests_merge_by_key(feed: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Clean arrests keyed by arrest key, the latest delivered row of each key.

    Equal to merging the files one by one in arrival order: rejected lines
    never reach the table, so a rejected redelivery leaves the earlier row.
    """
    keyed = latest_by_key(clean_arrests(feed, boundaries, with_arrival=True))
    return keyed.select(*CLEAN_COLUMNS)
