"""Rules and the learnt part of the URL filter, on addresses made up here."""

from __future__ import annotations

from marten.llm.urls import filter_urls, fit_url_model

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CASES = [
    ("http://Example.NET/en/x?y#z", "example.net", "/en/x", "example.net/en/", "allow"),
    ("http://a.example.net/EN/", "a.example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("ftp://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"),
    ("http://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
    ("http://good.site/a://b.net/", "good.site", "/a://b.net/", None, None),
    ("x.net", "", "", None, None),
    ("http://net", "net", "", None, None),
    ("http://ÄB.ORG#/fr/", "Äb.org", "", None, None),
    ("a\nb://q.net/\n/", "q.net", "/\n/", "net/", "block"),
    (None, "", "", None, None),
    ("", "", "", None, None),
]


def labelled(spark, numbers):
    bad = [(f"http://casino-{i}.site/win-cash/{i}", 1) for i in numbers]
    good = [(f"http://library-{i}.site/books/{i}", 0) for i in numbers]
    return spark.createDataFrame([*bad, *good, (None, 1), ("http://x.site/", None)], "url string, blocked int")


def test_rules_and_parts(spark):
    model = fit_url_model(labelled(spark, range(20)))
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)], "page_id long, url string, host string")
    for row in filter_urls(pages, RULES, model).collect():
        _, host, path, rule, verdict = CASES[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")
    assert filter_urls(pages.limit(0), RULES, model).count() == 0


def test_learnt_verdicts_on_new_addresses(spark):
    new = labelled(spark, range(100, 140)).dropna()
    pages = new.selectExpr("url as page_id", "url")
    out = {r.page_id: r.verdict for r in filter_urls(pages, {}, fit_url_model(labelled(spark, range(20)))).collect()}
    assert all(out[r.url] == ("block" if r.blocked else "allow") for r in new.collect())
