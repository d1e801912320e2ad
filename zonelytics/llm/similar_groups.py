"""Groups of similar items: candidates from shared keys, exact comparison, and distributed union-find.

Items that share a key are candidates.  Comparing all of them with each other
would cost the square of a popular key's items, so each key names a leader,
and the others are compared with it: the item that shares its keys with the
most others, which in a group of edited copies is the text they come from.

Some items of a key may still lie apart.  An item may be unlike the leader
altogether: they have a passage in common and no more.  It then leaves the key
aside, if such keys are few among its own; its like are found by the others,
which callers make so many that they suffice.  If a key has few items, those
that remain are compared with each other.  In a popular key, an item that is
partly like the leader is described by how it differs from it, in elements that
only one of the two has.  Two similar items of which one is unlike the leader
must share a good part of their differences; how much follows from the sizes.
So the first elements of each item's difference, as many as it takes to be sure
of a common one, are its new keys.  An item that has little in common with the
leader takes the rarest elements of its own set instead, the same ones for all
such leaders.  Edits made independently have none in common and end there; a
second family of copies gets a leader of its own, and what is still apart is
compared where the places of the common element leave enough room for the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.storage import written

#: Items of a key up to which all that lie apart are compared; keys with more go on by differences.
FEW = 16
#: One in so many of an item's keys may be left aside where the leader is unlike the item.
SPARE = 8


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) of all ends of the links ``a``-``b``; a component is named by its smallest id.

    Alternates two steps until nothing changes: every item hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Links only
    ever move; their number doesn't grow, and a few rounds suffice even for
    long chains.
    """
    now = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        large = large.union(now.join(least, "a").where("m < a").select("a", F.col("m").alias("b"))).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        step = large.join(small, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = written(step.select("e.*").where("a <> b").distinct(), "links")
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
        before = after


def similar_groups(items: DataFrame, contents, threshold: float, unpack: Callable[[Column], Column] = lambda c: c) -> DataFrame:
    """(``id``, ``component``) of the items that are similar to another one; items alone are left out.

    ``items`` has ``id`` (distinct), ``size`` (elements in its set, or the
    same number for all to leave it out of account) and ``keys`` (distinct hashes; similar
    items must share one even if an eighth of an item's keys is missing).  ``contents`` maps a table of ids to
    (``id``, ``elements``), the sets themselves, and is called once, for the
    candidates alone.  Sets that are much larger than what they are made from may
    come as that, with ``unpack`` to turn it into the array of elements where it
    is needed.  Items are similar if their sets' Jaccard similarity
    reaches the threshold.
    """
    keyed = items.select("id", "size", F.floor(F.size("keys") / SPARE).alias("spare"), F.explode("keys").alias("key"))
    popular = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # One row for each item that shares a key: the item's turn follows from all its keys.
    keys = keyed.join(popular, "key").groupBy("id", "size", "spare").agg((-F.sum("n")).alias("turn"), F.collect_list("key").alias("keys"))
    shared = written(keys, "shared-keys")
    members = shared.select("id", "size", "turn", F.explode("keys").alias("key"))
    sets = written(contents(shared.select("id")), "candidate-sets")
    groups = members.select("id", F.col("id").alias("component")).limit(0)
    compared = lambda pairs: written(_compared(_close(pairs, threshold), sets, unpack), "compared")
    joined = lambda groups, pairs: _joined(groups, compared(pairs), threshold)
    with_leaders = compared(_with_leaders(_mixed(members, groups)))
    groups = _joined(groups, with_leaders, threshold)
    known = _both_ways(with_leaders)
    unlike = known.where(F.col("alike") < threshold / 2)
    mixed = written(_telling(_mixed(members, groups), unlike, shared.select("id", "spare")), "mixed-keys")
    few, many = mixed.where(F.col("n") <= FEW), mixed.where(F.col("n") > FEW)
    ordered = written(_rarest_first(sets.join(many.select("id").distinct(), "id", "left_semi").select("id", unpack(F.col("elements")).alias("elements"))), "ordered-sets")
    members = written(_new_keys(many, known, ordered, threshold), "differences")
    groups = joined(groups, _apart(few).union(_with_leaders(_mixed(members, groups))))
    return joined(groups, _apart(_mixed(members, groups), _enough_left(threshold)))


def _joined(groups: DataFrame, compared: DataFrame, threshold: float) -> DataFrame:
    """The groups after linking those of the compared pairs that are similar."""
    links = compared.where(F.col("alike") >= threshold).select("a", "b")
    if links.isEmpty():
        return groups
    return connected_components(links.union(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def _both_ways(compared: DataFrame) -> DataFrame:
    """The compared pairs as (``id``, ``leader``, ``alike``), with either end in either place."""
    return compared.select("alike", F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("leader")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("leader")))).alias("e")).select("e.*", "alike")


def _telling(mixed: DataFrame, unlike: DataFrame, spare: DataFrame) -> DataFrame:
    """The members of keys without those that are unlike the leader and can spare the key."""
    far = mixed.select("id", "key", F.col("lead.id").alias("leader")).join(unlike.select("id", "leader"), ["id", "leader"])
    spared = far.groupBy("id").agg(F.count("*").alias("n"), F.collect_list("key").alias("keys")).join(spare, "id").where("n <= spare")
    return mixed.join(spared.select("id", F.explode("keys").alias("key")), ["id", "key"], "left_anti")


def _mixed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the keys that hold several groups, with their group, the key's leader and its number of items."""
    named = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    keys = named.groupBy("key").agg(
        F.count("*").alias("n"), F.min(F.struct("turn", "id", "size", "component")).alias("lead"),
        F.min("component").alias("least"), F.max("component").alias("most"))
    return named.join(keys.where("least <> most").select("key", "n", "lead"), "key")


def _with_leaders(mixed: DataFrame) -> DataFrame:
    """Each item with the leader of each of its keys, unless they are in one group."""
    return mixed.where("component <> lead.component").select(
        "id", "size", F.col("lead.id").alias("other"), F.col("lead.size").alias("other_size"))


def _apart(mixed: DataFrame, also: Column | None = None) -> DataFrame:
    """Pairs of items that share a key but aren't in one group, and meet the condition on ``x`` and ``y``, if any."""
    pairs = mixed.alias("x").join(mixed.alias("y"), "key").where("x.component < y.component")
    return (pairs if also is None else pairs.where(also)).select(
        F.col("x.id").alias("id"), F.col("x.size").alias("size"), F.col("y.id").alias("other"), F.col("y.size").alias("other_size"))


def _enough_left(threshold: float) -> Column:
    """Whether two differences with a first common element at these places can share as much as similar items must."""
    r = (1 - threshold) / (1 + threshold)
    needed = (F.col("x.differ") + F.col("y.differ") - r * (F.col("x.own") + F.col("y.own"))) / 2
    return F.least(F.col("x.differ") - F.col("x.at"), F.col("y.differ") - F.col("y.at")) >= needed - 1e-9


def _rarest_first(sets: DataFrame) -> DataFrame:
    """The sets with their elements in order of the number of sets that hold them."""
    single = sets.select("id", F.explode("elements").alias("element"))
    counts = single.groupBy("element").agg(F.count("*").alias("n"))
    ranked = single.join(counts, "element").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("ranked"))
    return ranked.select("id", F.col("ranked.element").alias("elements"))


def _new_keys(mixed: DataFrame, known: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """New keys of the items in popular keys, from their differences to the leaders or from their own sets.

    One minus the similarity is a distance.  So if an item's similarity to the
    leader is below t / 2, that of its like is below 1 - t / 2, and their own sets
    serve both.  All other pairs are found by their differences.  ``known`` has the
    similarities; where sizes ruled out a comparison, an item gets both kinds of key.
    """
    met = mixed.where("id <> lead.id").groupBy("id", F.col("lead.id").alias("leader")).agg(
        F.min("size").alias("size"), F.min("turn").alias("turn"), F.min("component").alias("component"))
    met = written(met.join(known, ["id", "leader"], "left"), "met-leaders")
    near = met.where(F.coalesce("alike", F.lit(1.0)) >= threshold / 2)
    far = met.where(F.coalesce("alike", F.lit(0.0)) < 1 - threshold / 2).dropDuplicates(["id"])
    keyed = _differences(near, sets, threshold).union(_rare_elements(far, sets, threshold))
    # Keys within one group have nothing more to tell.
    useful = keyed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    return keyed.drop("component").join(useful.select("key"), "key", "left_semi")


def _rare_elements(far: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The first elements of each item's own set, as many as it takes for similar sets to have a common one.

    This is the difference to an empty set, so the columns are those of ``_differences``.
    """
    own = F.size("elements")
    first = F.slice("elements", 1, (own - F.ceil(threshold * own - 1e-9) + 1).cast("int"))
    keyed = far.join(sets, "id").select("id", "size", "turn", "component", own.alias("own"), own.alias("differ"), F.posexplode(first).alias("at", "element"))
    return keyed.select("id", "size", "turn", "component", "own", "differ", "at", F.xxhash64("element").alias("key"))


def _differences(near: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """For each item and leader, the first elements that only one of them has.

    Let D be the elements that only one of an item and the leader has, and r
    the share (1 - t) / (1 + t).  Two sets reach the similarity t if at most r
    times their joint size is in only one of them.  For a pair of which one is
    unlike the leader, it follows that they share more than
    (|D| - r (size - leader's size)) / 2 elements of either D, and at least
    (|D| - r (size + leader's size)) / (1 + r) of the unlike one's.  In a
    common order, the rest of each D and one more element must then meet.
    What the leader lacks comes first, and of that what is rarest (the sets are
    ordered so), which keeps the new keys small.  ``at`` is an element's place
    among the ``differ`` ones of D, ``own`` the size of the item's set.
    """
    r = (1 - threshold) / (1 + threshold)
    both = near.join(sets, "id").join(sets.select(F.col("id").alias("leader"), F.col("elements").alias("of_leader")), "leader")
    both = both.select("id", "leader", "size", "turn", "component", F.size("elements").alias("own"), F.size("of_leader").alias("led"), F.concat(
        F.array_except("elements", "of_leader"), F.array_except("of_leader", "elements")).alias("only"))
    both = both.withColumn("differ", F.size("only"))
    n, own, led = F.col("differ"), F.col("own"), F.col("led")
    unlike = n - r * (own + led)
    first = F.greatest(n - F.floor((n - r * (own - led)) / 2), F.when(unlike > 1e-9, n - F.ceil(unlike / (1 + r) - 1e-9) + 1), F.lit(0))
    keyed = both.select("id", "size", "turn", "component", "own", "differ", "leader",
                        F.posexplode(F.slice("only", 1, first.cast("int"))).alias("at", "element"))
    return keyed.select("id", "size", "turn", "component", "own", "differ", "at", F.xxhash64("leader", "element").alias("key"))


def _close(pairs: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs whose sizes allow the similarity."""
    fits = F.least("size", "other_size") >= threshold * F.greatest("size", "other_size")
    a, b = F.col("id"), F.col("other")
    return pairs.where(fits & (a != b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _compared(pairs: DataFrame, sets: DataFrame, unpack: Callable[[Column], Column]) -> DataFrame:
    """The pairs with the similarity of their sets, ``alike``."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("elements").alias(f"of_{name}"))
    found = pairs.join(side("a"), "a").join(side("b"), "b")
    # Through an array of one pair, each set is unpacked once, however often it is used.
    both = F.array(F.struct(unpack(F.col("of_a")).alias("a"), unpack(F.col("of_b")).alias("b")))
    return found.select("a", "b", F.transform(both, lambda p: jaccard(p["a"], p["b"]))[0].alias("alike"))


def jaccard(a: Column, b: Column) -> Column:
    """Share of common elements in two arrays of distinct elements."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)
