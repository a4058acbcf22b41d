"""Url verdicts against a plain loop over rules."""

from __future__ import annotations

import random
import re

import pytest

from formaflow.llm.url_rules import judge_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
         ("block", "com", "/de/"), ("block", "a.example.org", ""), ("allow", "example.org", "/en/12"), ("block", "example.org", "/en/12/3"),
         ("allow", "example.org", "/en/12/3/a"), ("block", "net", "/é")]
URLS = [None, "", "no scheme.org/x", "http://", "HTTP://EXAMPLE.ORG", "http://example.org?x/y", "http://x.org:80/", "a://b://c.org/",
        "http://badexample.org/es/", "http://.org/", "http://org/", "http://a.example.org", "http://b.a.example.org/en/12/3/ab#x",
        "http://É.Example.NET/é/1", "http://example.org/en/12\n3/x", "x://example.com/" + "long/" * 3000]


def _plain(url, rules):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


@pytest.mark.parametrize("rules", [RULES, RULES[:1]])
def test_verdicts_equal_a_loop_over_rules(spark, rules):
    rnd = random.Random(2)
    hosts, tails = ["org", "example.org", "a.example.org", "example.com", "x.net", "com"], ["", "/", "/es/", "/en/", "/en/1", "/en/12/3/", "/fr/9", "/de/1", "/é"]
    urls = URLS + [f"https://{rnd.choice(['', 'www.', 'q.'])}{rnd.choice(hosts)}{rnd.choice(tails)}{rnd.choice(['', '7', '?a', '/b#c', 'a/'])}" for _ in range(600)]
    urls += ["http://hot.example.org/en/12/3/a"] * 300
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, key string")
    df = judge_urls(pages.union(pages.limit(3)), spark.createDataFrame(rules, "verdict string, host string, path string"))
    got = {r.page_id: tuple(r)[1:] for r in df.collect()}
    assert got == {i: _plain(u, rules) for i, u in enumerate(urls)} and df.count() == len(urls)


def test_empty_tables(spark):
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.org", "/", None, "allow")]
