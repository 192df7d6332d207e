from rillet.llm.url_filters import Rule, judge_urls, page_links

RULES = [Rule("block", "bad.test", "/"), Rule("allow", "bad.test", "/press/"), Rule("allow", "news.test", "/"), Rule("block", "test", "/ads")]


def _judge(spark, urls, links=()):
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    edges = spark.createDataFrame(list(links), "url string, target string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, edges, RULES).collect()}


def test_longest_rule_and_url_parts(spark):
    got = _judge(spark, ["http://A.Bad.test/x?y=/press/", "ftp://bad.test/press/1#f", "https://x.test/ads2", "notbad.test/x", None,
                         "http://bad.test", "http://notbad.test/", "x://h?q", "http://É.Test/#a"])
    assert got == {
        0: ("a.bad.test", "/x", "bad.test/", "block"),
        1: ("bad.test", "/press/1", "bad.test/press/", "allow"),
        2: ("x.test", "/ads2", "test/ads", "block"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("bad.test", "", None, "allow"),
        6: ("notbad.test", "/", None, "allow"),
        7: ("h", "", None, "allow"),
        8: ("É.test", "/", None, "allow"),
    }


def test_block_reaches_aliases_but_not_explicitly_allowed_ones(spark):
    urls = ["http://one.test/a", "http://two.test/b#top", "http://news.test/c", "http://bad.test/d", "http://free.test/", "http://two.test/b"]
    links = [(urls[0], urls[1]), (urls[1], urls[2]), (urls[2], urls[3]), (urls[4], "http://elsewhere.test/"), (None, urls[4]), (urls[4], "junk")]
    assert [v[3] for _, v in sorted(_judge(spark, urls, links).items())] == ["block", "block", "allow", "block", "allow", "block"]
    # a target that is no page itself still counts
    assert _judge(spark, ["http://one.test/"], [("http://one.test/", "http://bad.test/gone")])[0][3] == "block"
    assert _judge(spark, []) == {}


def test_links_stated_in_html(spark):
    rows = [
        ("http://a.test/x/y?q=1", '<head><LINK href="/z" rel=canonical></head>'),
        ("http://a.test/x/y", "<meta http-equiv='refresh' content='0; url=other.html'>"),
        ("http://a.test", '<link rel="canonical" href="//b.test/"><link rel="stylesheet" href="s.css">'),
        ("http://c.test", '<link rel="canonical" href="page">'),
        (None, '<link rel="canonical" href="/z">'), ("http://d.test", None), ("http://e.test", "<p>canonical</p>"),
    ]
    got = {tuple(r) for r in page_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got == {("http://a.test/x/y?q=1", "http://a.test/z"), ("http://a.test/x/y", "http://a.test/x/other.html"),
                   ("http://a.test", "http://b.test/"), ("http://c.test", "http://c.test/page")}


def test_character_references_in_link_targets_are_decoded(spark):
    rows = [("http://a.test", '<link rel="canonical" href="https://b.test/x?a=1&amp;b=2&#38;c=&#x20AC;&d&copy;">')]
    got = page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert [r.target for r in got] == ["https://b.test/x?a=1&b=2&c=\u20ac&d&copy;"]
