"""Groups of items in popular keys against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from zonelytics.llm import similar_groups as module
from zonelytics.llm.similar_groups import similar_groups
from zonelytics.llm.storage import written


def brute_force(sets, threshold):
    found = list(range(len(sets)))
    name = lambda i: i if found[i] == i else name(found[i])
    for i in range(len(sets)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                a, b = sorted((name(i), name(j)))
                found[b] = a
    return [name(i) for i in range(len(sets))]


def test_no_link_is_lost_in_a_popular_key(spark):
    """All items share one key: families of edits, some unlike every leader, with chains and changes of size."""
    rng = random.Random(3)
    base = set(range(60))
    sets = [base]
    for family in range(6):
        start = set(rng.sample(sorted(base), 60 - 5 * family)) | {1000 * family + i for i in range(5 * family)}
        for _ in range(40):
            item = set(start if rng.random() < 0.6 else rng.choice(sets))
            item -= set(rng.sample(sorted(item), rng.randint(0, 9)))
            item |= {rng.randrange(10 ** 6, 10 ** 9) for _ in range(rng.randint(0, 9))}
            sets.append(item)
    rows = spark.createDataFrame([(i, 1, [7], sorted(s)) for i, s in enumerate(sets)], "id long, size int, keys array<long>, elements array<long>")
    found = similar_groups(rows.select("id", "size", "keys"), lambda ids: rows.join(ids, "id").select("id", "elements"), 0.8)
    named = dict(found.select(F.col("id"), F.col("component")).collect())
    expected = brute_force(sets, 0.8)
    assert 5 < len(set(expected)) < len(sets)
    assert [named.get(i, i) for i in range(len(sets))] == expected


def test_families_with_little_in_common_need_few_new_keys(spark, monkeypatch):
    """Families of edited sets share popular keys, though each is unlike the others and their leaders."""
    rng = random.Random(4)
    rows, size = {}, 100

    def counted(frame, name):
        table = written(frame, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(module, "written", counted)
    sets = []
    for family in range(60):
        start = [1000 * family + i for i in range(size)]
        for copy in range(5):
            sets.append(set(rng.sample(start, size - 3)) | {10 ** 6 + 10 * len(sets) + i for i in range(3)})
    table = spark.createDataFrame([(i, size, [1, 2, 3], sorted(s)) for i, s in enumerate(sets)], "id long, size int, keys array<long>, elements array<long>")
    found = similar_groups(table.select("id", "size", "keys"), lambda ids: table.join(ids, "id").select("id", "elements"), 0.8)
    named = dict(found.select("id", "component").collect())
    assert [named.get(i, i) for i in range(len(sets))] == [i // 5 * 5 for i in range(len(sets))]
    assert rows["differences"] < size / 4 * len(sets)
