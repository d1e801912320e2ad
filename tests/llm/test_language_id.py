"""Held-out accuracy on pages made up for the test from two word lists."""

import random

from zonelytics.llm.language_id import identify_languages

WORDS = {"aa": "the of and with that this from have were which their would".split(),
         "bb": "der und nicht eine werden durch zwischen haben sich auch noch".split()}
PAGES = "page_id long, url string, html string, p string, host string"


def text(rng, language, n):
    return " ".join(rng.choices(WORDS[language], k=n))


def test_evidence_is_joined(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(text(rng, x, 80), x, 1) for x in WORDS for _ in range(30)] + [(None, "aa", 1), ("x", None, 1)],
                                 "text string, lang string, p int")
    pages, truth = [], {}
    for i in range(200):
        own = "aa" if i % 3 else "bb"
        other = "bb" if own == "aa" else "aa"
        declared = other if i % 10 == 7 else own  # one in ten declares the wrong language
        body = "" if i % 8 == 5 else f"<p>{text(rng, own, 12)}</p><script>{text(rng, other, 90)}</script>"
        pages.append((i, f"http://h{i % 6}.{own}.test/{i}", f'<html class="x" lang="{declared}-XX"><body>{body}', "x", "x"))
        truth[i] = own
    pages += [(900, None, None, "x", "x"), (901, "", "", "x", "x"), (902, "no scheme", "<html lang=>", "x", "x")]
    pages += [(903, "http://new.bb.test/", "und " * 200_000, "x", "x")]
    rows = {r.page_id: r for r in identify_languages(spark.createDataFrame(pages, PAGES), docs).collect()}
    assert len(rows) == len(pages)
    assert sum(rows[i].language == x for i, x in truth.items()) >= 198
    assert rows[900].language == "aa" and rows[903].language == "bb"
    assert all(0.5 <= r.probability <= 1 + 1e-9 for r in rows.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    page = spark.createDataFrame([(1, "http://a.b/", "<html>", "x", "x")], PAGES)
    assert [r.language for r in identify_languages(page, docs).collect()] == [None]
    some = spark.createDataFrame([("the", "aa")], "text string, lang string")
    assert identify_languages(page.limit(0), some).count() == 0
