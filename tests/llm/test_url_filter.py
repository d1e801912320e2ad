"""Rules against a plain-Python version; the models against held-out addresses made up for the test."""

import random

from zonelytics.llm.url_filter import judge_addresses

RULES = [("allow", "org", "/"), ("block", "bad.org", "/x/"), ("allow", "com", "/good/"), ("block", "com", "/bad/")]


def by_rule(url):
    head, mark, rest = (url or "").partition("://")
    if not mark:
        return "", "", None, None
    cut = lambda s, marks: s[:min([s.find(m) for m in marks if m in s], default=len(s))]
    host = cut(rest, "/?#")
    path = cut(rest[len(host):], "?#")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_odd_addresses(spark):
    urls = [None, "", "no scheme", "http://", "http://ORG/", "http://a.org", "http://a.org/?q", "http://aorg/",
            "http://www.Bad.org/x/1#t", "http://bad.org/X/", "ftp://É.org/a://b", "http://x.com/good/1", "a://com/bad/",
            "http://x.com\n/good/", "http://q?http://a.org/", "http://long.com/" + "y" * 60_000]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    rows = judge_addresses(table, RULES).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls) * 2))
    for r in rows:
        host, path, rule, verdict = by_rule(urls[r.page_id % len(urls)])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_models_decide_unruled_addresses(spark):
    rng = random.Random(1)
    word = lambda letters: "".join(rng.choices(letters, k=8))
    good = [f"http://{word('abcd')}.{t}/good/{word('abcd')}" for t in ["com"] * 150 + ["net"] * 60]
    bad = [f"http://{word('wxyz')}.{t}/bad/{word('wxyz')}" for t in ["com"] * 150 + ["net"] * 60]
    table = spark.createDataFrame(list(enumerate(good + bad)), "page_id long, url string")
    rows = judge_addresses(table, RULES).where("rule is null").collect()
    right = sum((r.verdict == "allow") == (r.page_id < len(good)) for r in rows)
    assert len(rows) == 120 and right >= 118


def test_no_rows_and_no_decided_rows(spark):
    assert judge_addresses(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
    table = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [r.verdict for r in judge_addresses(table, RULES).collect()] == ["allow"]
