import math

from zonelytics.operators import metrics as M

def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def _same(df, con, sql, ordered=False):
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    assert len(df.columns) == len(con.execute(sql).description)
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_cuisine_rankings_keep_ties(spark):
    """Worked by hand: two cuisines share the lead in the first ZIP."""
    rows = [("10001", "Thai")] * 3 + [("10001", "Greek")] * 3 + [("10001", "Cuban")] + [("10002", "Cuban")] * 2
    table = spark.createDataFrame(rows, "zipcode string, cuisine_description string")
    master = {tuple(r)[:2] for r in M.dominant_cuisine_master(table).collect()}
    assert master == {(10001, "Thai"), (10001, "Greek"), (10002, "Cuban")}
    ranked = {tuple(r)[:2] for r in M.dominant_cuisine_ranked(table).collect()}
    assert ranked == {("10001", "Thai"), ("10001", "Greek"), ("10002", "Cuban")}
