"""Split delimited text lines into fields with JVM-side regular expressions.

Landed feeds arrive as one string per line.  Spark's CSV reader cannot tell a
record that is one field short from one whose last field is empty, and its
malformed-record handling depends on which columns a query reads.  These
helpers tokenise a line column into ``array<string>`` with ``regexp_extract_all``
and ``transform``, so the field count is explicit and stable under column
pruning, and everything stays inside the JVM.

Two dialects are supported:

* ``"doubled"`` -- ``"`` quotes a field and ``""`` inside quotes is one quote.
  A quote inside an unquoted field is literal; text after a closing quote is
  appended to the field; a quote left open runs to the end of the line.
* ``"backslash"`` -- as above, but ``\\x`` inside quotes stands for ``x``
  (so ``\\"`` is a literal quote), leading blanks before an opening quote are
  dropped, and a line whose quotes do not close, or that has text other than
  blanks between a closing quote and the next comma, does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field of the doubled-quote dialect with the comma before it.  The line is
# matched with a comma prepended, so every match consumes at least one
# character and empty fields are never skipped.
_DOUBLED_TOKEN = r',("(?:[^"]|"")*+(?:"[^,]*+)?|[^,"][^,]*+|)'

# One quoted field of the backslash dialect (closed), or one unquoted field.
_BACKSLASH_QUOTED = r'[ \t]*+"(?:[^"\\]|""|\\.)*+"[ \t]*+'
_BACKSLASH_PLAIN = r'[^,"]*+'
_BACKSLASH_TOKEN = rf',({_BACKSLASH_QUOTED}|{_BACKSLASH_PLAIN})'
_BACKSLASH_LINE = rf'^(?:{_BACKSLASH_QUOTED}|{_BACKSLASH_PLAIN})(?:,(?:{_BACKSLASH_QUOTED}|{_BACKSLASH_PLAIN}))*+$'


def _lit_regex(pattern: str) -> Column:
    return F.lit(pattern)


def _unquote_doubled(token: Column) -> Column:
    body = F.regexp_extract(token, r'^"((?:[^"]|"")*+)', 1)
    tail = F.regexp_extract(token, r'^"(?:[^"]|"")*+"(.*)$', 1)
    return F.when(
        token.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)
    ).otherwise(token)


def _unquote_backslash(token: Column) -> Column:
    body = F.regexp_extract(token, r'^[ \t]*"((?:[^"\\]|""|\\.)*+)"', 1)
    tail = F.regexp_extract(token, r'^[ \t]*"(?:[^"\\]|""|\\.)*+"(.*)$', 1)
    unescaped = F.regexp_replace(body, r'\\(.)|"(")', "$1$2")
    return F.when(token.rlike(r'^[ \t]*"'), F.concat(unescaped, tail)).otherwise(token)


def split_fields(line: Column | str, dialect: str = "doubled") -> Column:
    """Return the fields of a CSV line as ``array<string>``.

    An empty line gives one empty field.  Field values are not trimmed.
    """
    line = F.col(line) if isinstance(line, str) else line
    if dialect == "doubled":
        tokens = F.regexp_extract_all(F.concat(F.lit(","), line), _lit_regex(_DOUBLED_TOKEN), 1)
        # Most lines have no quotes, and their fields are what stands between the commas.
        return F.when(line.contains('"'), F.transform(tokens, _unquote_doubled)).otherwise(F.split(line, ",", -1))
    if dialect == "backslash":
        tokens = F.regexp_extract_all(F.concat(F.lit(","), line), _lit_regex(_BACKSLASH_TOKEN), 1)
        return F.transform(tokens, _unquote_backslash)
    raise ValueError(f"unknown CSV dialect: {dialect}")


def parses(line: Column | str, dialect: str = "backslash") -> Column:
    """True when the whole line is a well-formed record of the dialect."""
    line = F.col(line) if isinstance(line, str) else line
    if dialect == "backslash":
        return line.rlike(_BACKSLASH_LINE)
    if dialect == "doubled":
        return F.lit(True)
    raise ValueError(f"unknown CSV dialect: {dialect}")


def quote_count(line: Column | str) -> Column:
    """Number of ``"`` characters in a line."""
    line = F.col(line) if isinstance(line, str) else line
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def with_values(df: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are worked out once per row, however many later filters and columns read them.

    Like the fields of ``with_fields``, they come out of a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()]))))


def with_fields(df: DataFrame, line: str = "line", dialect: str = "doubled", out: str = "f",
                keep: tuple[str, ...] | None = None, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Add the fields of ``line`` as ``out`` (``array<string>``), split once per row.

    The array comes out of a generator (``explode`` of a one-element array, so
    one row per input row).  Spark never pushes a filter on a generator's
    output below it, so however many later filters and columns read the
    fields, the regular-expression split runs once per line.  Without the
    generator a filter on a derived column is rewritten onto the raw line and
    repeats the split for every field it touches.
    """
    cols = list(keep) if keep is not None else df.columns
    return df.select(*cols, *extra, F.explode(F.array(split_fields(line, dialect))).alias(out))
