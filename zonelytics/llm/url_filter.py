"""Accept or reject web addresses by rules and, beyond them, by two character language models.

Addresses that a rule decides train two smoothed Markov models of variable
order, one of accepted and one of rejected addresses.  The order of a context
follows the counts: each order hands the share of its distinct continuations
to the next shorter one, so rare contexts lean on short ones.  An undecided
address goes to the model that explains it better per character, at a
threshold set on addresses that the models have not seen.

Everything is DataFrame work: windows of characters are rows, models are
grouped counts, and scores are joins and sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.llm.storage import written

#: Characters of context in front of the predicted one.
ORDER = 5
#: Every fifth decided address sets the threshold instead of training.
FOLDS = 5
#: Width of the score steps among which the threshold is chosen.
STEP = 0.02
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host in small letters, and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), _CAPITALS, _SMALL), F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits as a struct; null if none does.

    A rule fits its host and all its subdomains, where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def windows(text: Column) -> Column:
    """Each character with its ``ORDER`` characters before it, from the start to an end mark."""
    padded = F.concat(F.lit("\u0002" * ORDER), F.translate(text, "\u0002\u0003", ""), F.lit("\u0003"))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{ORDER + 1}}}))"), F.lit(1))


def _suffixes(gram: Column) -> Column:
    """The window's contexts of each length with the predicted character."""
    last = F.right(gram, F.lit(1))
    return F.array(*[F.struct(F.lit(n).alias("size"), F.substring(gram, ORDER + 1 - n, n).alias("context"),
                              last.alias("next")) for n in range(ORDER + 1)])


def context_model(decided: DataFrame) -> DataFrame:
    """For each distinct window: the log-likelihood ratio of its last character, accepted to rejected.

    ``decided`` has ``gram``, ``verdict`` (null where unknown) and ``n``.
    """
    grams = decided.select("gram").distinct()
    seen = decided.where("verdict is not null").select(F.explode(_suffixes(F.col("gram"))).alias("s"), "verdict", "n")
    sides = {"allow": "a", "block": "b"}
    counts = seen.groupBy("s.context", "s.next").agg(
        *[F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(c) for v, c in sides.items()])
    totals = counts.groupBy("context").agg(*[x for c in sides.values() for x in (
        F.sum(c).alias(f"{c}_all"), F.sum((F.col(c) > 0).cast("long")).alias(f"{c}_kinds"))])
    steps = grams.select("gram", F.explode(_suffixes(F.col("gram"))).alias("s")).select("gram", "s.*")
    steps = steps.join(totals, "context", "left").join(counts, ["context", "next"], "left").na.fill(0)
    ladder = steps.groupBy("gram").agg(F.sort_array(F.collect_list(
        F.struct("size", *[x for c in sides.values() for x in (c, f"{c}_all", f"{c}_kinds")]))).alias("steps"))

    def likelihood(c: str) -> Column:
        return F.aggregate("steps", F.lit(1.0 / 65_536), lambda p, s: F.when(
            s[f"{c}_all"] > 0, (s[c] + s[f"{c}_kinds"] * p) / (s[f"{c}_all"] + s[f"{c}_kinds"])).otherwise(p))

    return ladder.select("gram", (F.ln(likelihood("a")) - F.ln(likelihood("b"))).alias("ratio"))


def threshold(scored: DataFrame) -> float:
    """The score with the best mean of both sides' accuracy; halfway between neighbours."""
    steps = scored.groupBy(F.round(F.col("score") / STEP).alias("step")).agg(
        *[F.sum((F.col("verdict") == v).cast("long")).alias(v) for v in ("allow", "block")])
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    balance = F.coalesce(F.sum("block").over(below), F.lit(0)) / F.sum("block").over(whole) - \
        F.coalesce(F.sum("allow").over(below), F.lit(0)) / F.sum("allow").over(whole)
    between = (F.col("step") + F.coalesce(F.lag("step").over(Window.orderBy("step")), F.col("step") - 1)) / 2
    cuts = steps.select(between.alias("cut"), F.round(balance, 9).alias("gain"))
    best = cuts.withColumn("top", F.max("gain").over(whole)).where("gain = top").agg(F.avg("cut")).first()[0]
    return best * STEP if best is not None else 0.0


def judge_addresses(pages: DataFrame, rules: list[tuple[str, str, str]], *, id_column: str = "page_id",
                    url_column: str = "url") -> DataFrame:
    """Verdict on every address: the id column, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``score`` is the mean log-likelihood ratio per character.  Null addresses
    count as empty ones.  If the rules accept or reject nothing, there is
    nothing to compare and undecided addresses are allowed.
    """
    host, path = address_parts(F.col(f"`{url_column}`"))
    rows = pages.select(F.col(f"`{id_column}`").alias("id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    # The same text often recurs (tracking suffixes, page marks); each distinct one is scored once.  Windows carry
    # its digest, not the text, so that a long address doesn't multiply by its own length.
    rows = rows.withColumn("text", F.md5(F.concat_ws("\u0000", "host", "path")))
    texts = rows.groupBy("text").agg(F.count("*").alias("n"), F.first("found.verdict").alias("verdict"),
                                     F.first(F.concat("host", "path")).alias("address"))
    texts = written(texts.withColumn("held", F.pmod(F.xxhash64("text"), F.lit(FOLDS)) == 0), "addresses")
    grams = texts.select("text", "verdict", "held", "n", F.explode(windows(F.col("address"))).alias("gram"))
    counted = grams.groupBy("gram", F.when(~F.col("held"), F.col("verdict")).alias("verdict")).agg(F.sum("n").alias("n"))
    scored = grams.join(context_model(counted), "gram").groupBy("text").agg(
        F.avg("ratio").alias("score"), F.first("verdict").alias("verdict"), F.first("held").alias("held"))
    scored = written(scored, "address-scores")
    sides = {r[0] for r in texts.where("verdict is not null").select("verdict").distinct().collect()}
    cut = threshold(scored.where("held and verdict is not null")) if len(sides) == 2 else float("-inf")
    judged = rows.join(scored.select("text", "score"), "text", "left")
    return judged.select(F.col("id").alias(id_column), "host", "path", "found.rule", F.coalesce(
        "found.verdict", F.when(F.col("score") < cut, "block").otherwise("allow")).alias("verdict"), "score")
