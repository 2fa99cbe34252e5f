from __future__ import annotations

import re

import pytest

from treeline.llm import queries
from treeline.llm.link_trust import RULES, apply_rules, host_links, judge, propagate

PAGES = "page_id bigint, url string, html string, host string, rule string, allowed int"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", 1) for r in rows], PAGES)


def ruled_by_hand(url, rules):
    rest = (url or "").partition("://")[2]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match("[^/?#]*", rest)[0])
    path = re.match("[^?#]*", rest[len(host):])[0]
    fits = [(len(h + p), h + p, ok) for h, p, ok in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    _, rule, ok = max(fits, default=(0, None, None))
    return host, path, rule, ok


def test_pages_of_a_folder(spark, small, odd):
    for folder in (small, odd):
        urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        got = queries.url_verdicts(spark, folder).collect()
        assert len(got) == spark.read.parquet(f"{folder}/pages.parquet").count()
        for r in got:
            host, path, rule, ok = ruled_by_hand(urls[r.page_id], queries.URL_RULES)
            assert (r.host, r.path, r.rule) == (host, path, rule)
            assert r.verdict == {True: "allow", False: "block"}.get(ok, r.verdict) and r.verdict in ("allow", "block")


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "://", "http://", "HTTP://ORG/", "http://org", "http://xorg/", "http://A.Org?x=/",
            "http://a.org/ES/", "http://Example.ORG/es/1#://b", "http://sub.example.org/en/12", "x://example.org/en/2",
            "http://example.com/fr/\nnext", "http://İ.org/", "http://" + "a." * 20_000 + "com/de/", "a://b://com/fr/"]
    rules = spark.createDataFrame(queries.URL_RULES, RULES)
    got = {r.page_id: r for r in apply_rules(pages(spark, [(i, u, None) for i, u in enumerate(urls)]), rules).collect()}
    for i, url in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule, got[i].allowed) == ruled_by_hand(url, queries.URL_RULES), url
    assert {r.rule for r in apply_rules(pages(spark, [(1, "http://org/", "")]), rules.limit(0)).collect()} == {None}


def test_links_between_hosts(spark):
    html = ("""<A class=x HREF = "https://B.net/x">b</a><a href='//b.net:80?q'>b</a><a href=http://c.net>c</a>"""
            """<a href="/own">o</a><a href="https://a.net/">self</a><abbr href="http://no.net">n</abbr>"""
            """<a title="x">href="http://no.net"</a><a\nhref="http://b.net">b</a><a href="http://open""")
    found = host_links(pages(spark, [(1, "http://a.net/", html), (2, "http://a.net/", None), (3, None, html)]))
    assert {tuple(r) for r in found.collect()} == {
        ("a.net", "b.net", 2), ("a.net", "b.net:80", 1), ("a.net", "c.net", 1), ("a.net", "open", 1),
    }


def test_time_grows_with_the_page(spark):
    html = "<a " * 300_000 + "<a href" + " " * 300_000 + "=" + " " * 300_000
    assert host_links(pages(spark, [(1, "http://a.net/", html)])).count() == 0


def test_propagation_equals_iterated_matrices(spark):
    links = [("a", "b", 1), ("a", "c", 3), ("b", "c", 2), ("c", "a", 1), ("d", "c", 5), ("e", "f", 1)]
    seeds = {"a": (1.0, 0.0), "c": (0.0, 0.5)}
    got = {r.host: r for r in propagate(
        spark.createDataFrame(links, "source string, target string, n bigint"),
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"),
        tolerance=1e-6,
    ).collect()}
    hosts = "abcdef"
    for k, (kind, one, other) in enumerate((("trust", 0, 1), ("distrust", 1, 0))):
        score = dict.fromkeys(hosts, 0.0)
        for _ in range(200):
            score = {h: 0.15 * seeds.get(h, (0, 0))[k] + 0.85 * sum(
                n[2] / sum(m[2] for m in links if m[one] == n[one]) * score[n[one]] for n in links if n[other] == h
            ) for h in hosts}
        for h in hosts:
            assert (got[h][kind] if h in got else 0.0) == pytest.approx(score[h], abs=1e-4)


def test_unruled_hosts_follow_their_links(spark):
    # Made-up sites: one that good sites link to, one that links to a blocked site.
    rows = [(1, "http://good.org/", '<a href="http://liked.net/">x</a>'), (2, "http://liked.net/", ""),
            (3, "http://farm.net/", '<a href="http://bad.com/de/">x</a>'), (4, "http://bad.com/de/", ""),
            (5, "http://unknown.net/", None), (6, None, None)]
    rules = spark.createDataFrame(queries.URL_RULES, RULES)
    got = {r.page_id: r.verdict for r in judge(pages(spark, rows + rows[:1]), rules).collect()}
    assert got == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow"}
    assert judge(pages(spark, rows).limit(0), rules).count() == 0
