"""URL verdicts against a brute-force scan of all rules, over made-up URLs."""

import itertools
import re

from shoal.llm.url_filter import SITE_RULES, judge_urls

RULES = [*SITE_RULES, ("a.b.net", "/x", "block"), ("b.net", "/x", "allow"), ("NET", "", "allow"), ("dup.io", "/", "allow"),
         ("dup.io", "/", "block"), (None, "/", "block")]
URLS = [None, "", "no scheme", "http://", "://x.org/", "http://Example.ORG/es/1", "https://www.example.org/en/17?x=/es/",
        "http://example.org/en/2", "http://notexample.org/es/", "http://x.com/fr/", "http://x.com/de", "http://x.com/de/?q",
        "http://a.b.net/xyz#/", "http://c.a.b.net/x", "http://b.net", "http://DUP.io/a/b", "http://q.org?x=http://x.com/de/",
        "ftp://x.org#frag", "http://example.org/es/" + "p" * 5000, "http://x.com/de/://x.org/"]


def judge(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = host.lower()
    fits = [(len(h) + len(p), len(h), v == "block", h.lower() + p, v) for h, p, v in RULES if h is not None
            and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


def test_matches_brute_force(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = list(enumerate(itertools.chain(URLS, URLS[:6])))
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'old' AS host", "0 AS verdict")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert got == {i: judge(u) for i, u in rows}


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://x.org/")], "page_id long, url string")
    assert judge_urls(pages, rules).collect()[0]["verdict"] == "allow"
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_columns_named_like_helpers_stay(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", "w", "j")], "page_id long, url string, winner string, judged_url string")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    assert tuple(judge_urls(pages, rules).first()) == (1, "http://a.org/x", "w", "j", "a.org", "/x", "org/", "allow")
