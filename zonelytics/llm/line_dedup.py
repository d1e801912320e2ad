"""Removal of repeated lines, also of nearly equal ones, from whole documents.

A line is the set of its runs of eight characters.  The runs with the smallest
hashes are its anchors, and each anchor with the text around it forms a key, so
lines that share most runs share most keys, and others hardly any: single runs
also recur by chance.  Short lines, which have little text around an anchor,
take each two neighbours among the hashes instead.  Lines with a common key are
compared exactly, linked where their Jaccard similarity reaches the threshold,
and joined into groups; the first line of a group, by document id and place,
stays.  All of it is DataFrame work inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.similar_groups import similar_groups
from zonelytics.llm.storage import written

CHARACTERS = 8
THRESHOLD = 0.8
#: Keys of a line.  Two lines at the threshold share each with a chance of about 0.64.
KEYS = 16
#: Characters before an anchor and after it that belong to its key.
AROUND = 8
#: Lines with fewer distinct runs than the second number take neighbours as keys, those with as many as the first
#: anchors.  Similar lines differ less in size than these, so they have one kind in common.
SHORT = 32, 40
#: Bits of an anchor that hold its place in the line; the rest is its hash.
PLACE_BITS = 31
#: Upper bound of what is broadcast to find the lines that may have a like.
SLOTS = 1 << 20


def each_run(line: Column | str, made: Callable[[Column, Column], Column]) -> Column:
    """What ``made`` gives for the hash and place of each of a line's runs of characters; a shorter line is one run.

    Runs are cut from a form with four bytes for each character, where any
    position is reached at once, so the work grows with the line's length.
    """
    width = 4 * CHARACTERS
    starts = lambda u: F.sequence(F.lit(1), F.greatest(F.octet_length(u) - (width - 1), F.lit(1)), F.lit(4))
    wide = F.array(F.encode(line, "UTF-32"))
    return F.transform(wide, lambda u: F.transform(starts(u), lambda i: made(F.xxhash64(F.substring(u, i, F.lit(width))), i)))[0]


def run_hashes(line: Column | str) -> Column:
    """Hashes of a line's runs of characters, with repeats."""
    return each_run(line, lambda run, place: run)


def run_places(line: Column | str) -> Column:
    """The same hashes, with each run's place in the last bits, so that they sort by both."""
    return each_run(line, lambda run, place: run.bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(place.cast("long")))


def first_anchors(ordered: str, count: int) -> Column:
    """The anchors of the first distinct hashes in an ordered array, each at its first place.

    A short start of the array nearly always has enough of them.
    """
    new = lambda runs: (f"array_compact(zip_with({runs}, slice(concat(array(null), {runs}), 1, size({runs})), (run, before) -> "
                        f"if(before IS NULL OR shiftright(run, {PLACE_BITS}) <> shiftright(before, {PLACE_BITS}), run, null)))")
    start = new(f"slice({ordered}, 1, {2 * count})")
    return F.expr(f"slice(if(size({start}) >= {count}, {start}, {new(ordered)}), 1, {count})")


def neighbours(values: Column) -> Column:
    """A hash of each two neighbours in an array."""
    n = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, 1, n), F.slice(values, 2, n), lambda a, b: F.xxhash64(a, b))


def line_keys(wide: Column, anchors: Column) -> Column:
    """Keys of a line, given with four bytes for each character, from its anchors in order."""
    place = lambda anchor: anchor.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    start = lambda anchor: F.greatest(place(anchor) - 4 * AROUND, F.lit(1))
    end = lambda anchor: place(anchor) + 4 * (CHARACTERS + AROUND)
    around = F.transform(F.slice(anchors, 1, KEYS), lambda x: F.xxhash64(F.substring(wide, start(x), end(x) - start(x))))
    near = neighbours(F.transform(F.slice(anchors, 1, KEYS + 1), lambda x: F.shiftright(x, PLACE_BITS)))
    none, n = F.array().cast("array<bigint>"), F.size(anchors)
    # Sets of fewer than four can't reach the threshold unless they are equal.
    return F.concat(F.when((n > 3) & (n < SHORT[1]), near).otherwise(none), F.when(n >= SHORT[0], around).otherwise(none))


def document_lines(texts: DataFrame) -> DataFrame:
    """(``id``, ``line``) of every line that isn't blank; ``id`` is the line's place: document, text, number."""
    rows = texts.select("doc", "version", F.posexplode(F.split("text", "\n")).alias("nth", "line"))
    return rows.where(~F.col("line").rlike(r"^\s*$")).select(F.struct("doc", "version", "nth").alias("id"), "line")


def first_lines(texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Places (``doc``, ``version``, ``nth``) of the lines that stay."""
    lines = document_lines(texts).select("id", "line", F.sort_array(run_places("line")).alias("runs"))
    lines = lines.select("id", "line", first_anchors("runs", SHORT[1]).alias("anchors"))
    marks = lines.select("id", F.unhex(F.md5("line")).alias("digest"), line_keys(F.encode("line", "UTF-32"), F.col("anchors")).alias("keys"))
    distinct = marks.groupBy("digest").agg(F.min("id").alias("place"), F.first("keys").alias("keys"))
    # Short numbers name the lines from here on; they are fixed once they are written.
    distinct = written(distinct.select("place", "keys", F.monotonically_increasing_id().alias("id")), "distinct-lines")
    items = distinct.select("id", F.lit(1).alias("size"), F.array_distinct("keys").alias("keys"))

    def contents(ids: DataFrame) -> DataFrame:
        places = distinct.join(ids, "id").select("id", "place")
        # Most lines have no like.  A fixed number of slots, small enough to send to every task, tells which may have one.
        slot = F.pmod(F.xxhash64("place"), F.lit(SLOTS)).cast("int")
        lines = document_lines(texts).withColumnRenamed("id", "place").withColumn("slot", slot)
        lines = lines.join(F.broadcast(places.select(slot.alias("slot")).distinct()), "slot", "left_semi").drop("slot")
        lines = lines.join(places, "place").dropDuplicates(["id"])
        return lines.select("id", F.col("line").alias("elements"))

    # A line is far shorter than the hashes of its runs, so it travels as it is.
    groups = similar_groups(items, contents, threshold, lambda line: F.array_distinct(run_hashes(line)))
    grouped = distinct.select("id", "place").join(groups, "id")
    first = grouped.groupBy("component").agg(F.min("place").alias("place"))
    later = grouped.join(first, ["component", "place"], "left_anti").select("id")
    return distinct.select("id", "place").join(later, "id", "left_anti").select("place.*")


def remove_repeated_lines(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                          threshold: float = THRESHOLD) -> DataFrame:
    """All documents and columns, with each group of similar lines cut down to its first line.

    Adds ``n_lines`` and ``n_removed``.  Blank lines stay, as do null texts
    (0 lines); a document whose lines all stand in earlier ones keeps its row
    with an empty text.  Rows that repeat both id and text are one document
    and keep the same lines.
    """
    version = F.xxhash64(f"`{text_column}`")
    texts = documents.select(F.col(f"`{id_column}`").alias("doc"), version.alias("version"), F.col(f"`{text_column}`").alias("text"))
    kept = first_lines(texts, threshold).groupBy(F.col("doc").alias("__doc"), F.col("version").alias("__version")).agg(
        F.sort_array(F.collect_list("nth")).alias("__kept"))
    # Marks for all lines up to the last one that stays: the gap before each, then the line itself.
    marks = F.expr("""flatten(zip_with(__kept, slice(concat(array(-1), __kept), 1, size(__kept)),
        (at, before) -> concat(array_repeat(false, at - before - 1), array(true))))""")
    lines = F.split(f"`{text_column}`", "\n")
    joined = documents.join(kept, (F.col(f"`{id_column}`") == F.col("__doc")) & (version == F.col("__version")), "left")
    joined = joined.withColumn("__lines", F.zip_with(lines, F.coalesce(marks, F.array().cast("array<boolean>")), lambda line, stays:
                               F.when(F.coalesce(stays, F.lit(False)) | line.rlike(r"^\s*$"), line)))
    joined = joined.withColumn("__rest", F.filter("__lines", lambda x: x.isNotNull()))
    return joined.select(
        *[F.array_join("__rest", "\n").alias(c) if c == text_column else F.col(f"`{c}`") for c in documents.columns
          if c not in ("n_lines", "n_removed")],
        F.coalesce(F.size("__lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("__lines") - F.size("__rest"), F.lit(0)).alias("n_removed"))
