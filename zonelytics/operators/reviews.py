"""Column-oriented hotel review documents turned into review rows.

A review document is one JSON object per line laid out by column:
``{column: {row_key: value}}``.  The ``text`` column decides which rows exist;
every other column contributes the value stored under the same row key.

Map lookup in Spark is a linear scan, so looking each row key up in 27 maps
would be quadratic in the document size.  Instead the maps are exploded to cells,
which are regrouped by document and row key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a review document, in document order.
DOC_COLUMNS = (
    "title", "text", "author", "offering_id", "num_helpful_votes", "review_id", "via_mobile",
    "hotel_class", "region_id", "url", "phone", "details", "type", "name", "region", "locality",
    "street-address", "zipcode", "date_reviewed", "date_stayed", "service", "cleanliness", "overall",
    "value", "location", "sleep_quality", "rooms", "full_address",
)
# The seven ratings, as named in the document.
RATING_COLUMNS = ("service", "cleanliness", "overall", "value", "location", "sleep_quality", "rooms")
ANCHOR = "text"
CITY = "New York City"

# Output columns with their types and source document column.
ROW_COLUMNS = (
    ("title", "string", "title"), ("text", "string", "text"), ("offering_id", "bigint", "offering_id"),
    ("num_helpful_votes", "bigint", "num_helpful_votes"), ("review_id", "bigint", "review_id"),
    ("hotel_class", "double", "hotel_class"), ("region_id", "bigint", "region_id"), ("url", "string", "url"),
    ("type", "string", "type"), ("name", "string", "name"), ("region", "string", "region"),
    ("locality", "string", "locality"), ("street_address", "string", "street-address"),
    ("zipcode", "string", "zipcode"), ("date_reviewed", "bigint", "date_reviewed"),
    ("date_stayed", "bigint", "date_stayed"), ("service", "double", "service"),
    ("cleanliness", "double", "cleanliness"), ("overall", "double", "overall"),
    ("value_rating", "double", "value"), ("location_rating", "double", "location"),
    ("sleep_quality", "double", "sleep_quality"), ("rooms", "double", "rooms"),
    ("full_address", "string", "full_address"),
)
ROW_NAMES = tuple(name for name, _, _ in ROW_COLUMNS)

DOC_SCHEMA = T.StructType([T.StructField(c, T.MapType(T.StringType(), T.StringType())) for c in DOC_COLUMNS])


def _raw(col: str) -> str:
    return f"raw_{col.replace('-', '_')}"


def classify_docs(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Parse each document; ``doc_status`` is ``bad_json``, ``no_text`` or ``ok``."""
    is_object = F.json_object_keys(F.col(doc_col)).isNotNull()
    parsed = docs.select(
        "file_name", "line_no", "loaded_at",
        F.when(is_object, F.from_json(F.col(doc_col), DOC_SCHEMA)).alias("d"),
    )
    status = (F.when(F.col("d").isNull(), "bad_json")
              .when(F.col(f"d.{ANCHOR}").isNull(), "no_text")
              .otherwise("ok"))
    return parsed.withColumn("doc_status", status)


def raw_review_rows(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """One row per (document, row key of ``text``) with every column's raw text value.

    Empty strings and JSON nulls are NULL; absent columns and keys are NULL.
    Carries the document's ``file_name``, ``line_no`` and ``loaded_at``.

    The cells of all columns are exploded and regrouped by row key, so the work
    grows with the number of cells however many reviews a document holds.  One
    task explodes a whole document, so its partial aggregate already assembles
    the reviews.  A key that a column names twice keeps its greatest value.
    """
    ok = classify_docs(docs, doc_col).where(F.col("doc_status") == "ok")
    cells = F.expr("flatten(array(" + ", ".join(
        f"transform(coalesce(map_entries(d.`{c}`), array()), e -> struct({i} AS place, e.key AS row_key, nullif(e.value, '') AS value))"
        for i, c in enumerate(DOC_COLUMNS)) + "))")
    document = ["file_name", "line_no", "loaded_at", "copy"]
    # Delivered copies of a line are documents of their own.
    exploded = ok.withColumn("copy", F.monotonically_increasing_id()).select(*document, F.inline(cells))
    anchor = DOC_COLUMNS.index(ANCHOR)
    rows = exploded.where((F.col("place") == anchor) | F.col("value").isNotNull()).groupBy(*document, "row_key").agg(
        F.count_if(F.col("place") == anchor).alias("anchors"),
        *[F.expr(f"max(CASE WHEN place = {i} THEN value END) AS {_raw(c)}") for i, c in enumerate(DOC_COLUMNS)])
    return rows.where("anchors > 0").select("file_name", "line_no", "row_key", "loaded_at", *map(_raw, DOC_COLUMNS))


def _typed(raw_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Numbers in their column's type: ``93466.0`` and ``1.3543e12`` are whole numbers too, ``4d`` is none."""
    form = {"string": "{0}", "double": "CASE WHEN NOT rlike({0}, '[0-9.][dDfF] *$') THEN try_cast({0} AS double) END",
            "bigint": "coalesce(try_cast({0} AS bigint), try_cast(try_cast({0} AS decimal(38,6)) AS bigint))"}
    return raw_rows.selectExpr(*[f"{form[kind].format(_raw(src))} AS {name}" for name, kind, src in ROW_COLUMNS], *keep)


def _has_content(raw_rows_col=None):
    return F.greatest(*[F.col(_raw(c)).isNotNull() for c in (ANCHOR, *RATING_COLUMNS)])


def _in_city():
    return F.col(_raw("locality")) == CITY


def review_rows_all(docs: DataFrame) -> DataFrame:
    """Typed review rows of every city, before content filtering."""
    return _typed(raw_review_rows(docs))


def clean_reviews_raw(docs: DataFrame) -> DataFrame:
    """Raw-valued rows passing the content and city rules (used by the summary)."""
    return raw_review_rows(docs).where(_has_content() & _in_city())


def clean_reviews(docs: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Typed New York City review rows with text or at least one rating."""
    keep = ("loaded_at", "file_name", "line_no") if with_arrival else ()
    return _typed(clean_reviews_raw(docs), keep)


def review_summary(docs: DataFrame) -> DataFrame:
    """Count and unrounded mean of the seven ratings over clean rows with a rooms value.

    A row any of whose present ratings is not a number is left out entirely;
    missing ratings count as 0.  No row when no review qualifies.
    """
    rows = clean_reviews_raw(docs)
    parsed = {c: F.col(_raw(c)).try_cast("double") for c in RATING_COLUMNS}
    all_numbers = F.lit(True)
    for c in RATING_COLUMNS:
        all_numbers = all_numbers & (F.col(_raw(c)).isNull() | parsed[c].isNotNull())
    usable = rows.where(F.col(_raw("rooms")).isNotNull() & all_numbers)
    names = {"service": "avg_service", "cleanliness": "avg_cleanliness", "overall": "avg_overall",
             "value": "avg_value", "location": "avg_location", "sleep_quality": "avg_sleep_quality",
             "rooms": "avg_rooms"}
    summary = usable.agg(
        F.count(F.lit(1)).alias("review_count"),
        *[F.avg(F.coalesce(parsed[c], F.lit(0.0))).alias(names[c]) for c in RATING_COLUMNS],
    )
    return summary.where(F.col("review_count") > 0)


def review_summary_lines(summary: DataFrame) -> DataFrame:
    """The summary as ``label`` and ``value`` text lines, in report order."""
    labels = (("Number of NYC Records", "review_count"), ("Average Service Rating", "avg_service"),
              ("Average Cleanliness Rating", "avg_cleanliness"), ("Average Overall Rating", "avg_overall"),
              ("Average Value Rating", "avg_value"), ("Average Location Rating", "avg_location"),
              ("Average Sleep Quality Rating", "avg_sleep_quality"), ("Average Rooms Rating", "avg_rooms"))
    return summary.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(label).alias("label"), F.col(c).cast("string").alias("value"))
        for i, (label, c) in enumerate(labels, start=1)
    ])))


def review_audit(docs: DataFrame) -> DataFrame:
    """Documents read, bad JSON, no text, rows read, rows without content, other cities, kept."""
    doc_counts = classify_docs(docs).agg(
        F.count(F.lit(1)).alias("docs_read"),
        F.count_if(F.col("doc_status") == "bad_json").alias("bad_json"),
        F.count_if(F.col("doc_status") == "no_text").alias("no_text"),
    )
    rows = raw_review_rows(docs)
    row_counts = rows.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~_has_content()).alias("no_content"),
        F.count_if(_has_content() & ~F.coalesce(_in_city(), F.lit(False))).alias("other_locality"),
        F.count_if(_has_content() & F.coalesce(_in_city(), F.lit(False))).alias("kept"),
    )
    doc_metrics = ("docs_read", "bad_json", "no_text")
    row_metrics = ("rows_read", "no_content", "other_locality", "kept")

    def long_form(wide: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
        return wide.select(F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("count")) for m in metrics])))

    return long_form(doc_counts, doc_metrics).unionByName(long_form(row_counts, row_metrics))
