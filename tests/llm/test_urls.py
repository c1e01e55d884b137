import re

from gridcast.llm.url_rules import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def expected(url):
    """The longest site rule, tried one by one."""
    found = re.search("://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [
        r for r in RULES
        if (host == r.split("/", 1)[0] or host.endswith("." + r.split("/", 1)[0])) and path.startswith("/" + r.split("/", 1)[1])
    ]
    return host, path, max(fits, key=len, default=None)


def test_site_rules_match_trying_every_rule(spark):
    urls = [
        None, "", "no scheme", "http://", "http://a.net", "http://a.net/", "http://A.Example.NET/en/1?x#y", "https://example.net/en",
        "https://example.com/de/x", "https://myexample.com/de/x", "https://www.example.com/DE/x", "ftp://x.org/fr/?q", "x://org/fr/a",
        "http://a.net?x=/en/", "http://a.b/c://d.net/", "http://é.net/ü", "http://a.net/\nb", "http://a.com/net/",
    ]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(3, urls[3], "h")], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in judge_urls(pages).collect()}
    for i, url in enumerate(urls):
        host, path, rule = expected(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == (host, path, rule, RULES.get(rule, "allow")), url


def test_word_rules_block_where_no_site_rule_fits(spark):
    rows = [(1, "http://a.com/Casino/x"), (2, "http://casinos.com/"), (3, "http://casino.org/fr/"), (None, "http://poker.com/")]
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got == {1: (None, "block"), 2: (None, "allow"), 3: ("org/fr/", "allow"), None: (None, "block")}


def test_junk_sites_are_blocked_by_their_names(spark):
    blocked = [
        "http://www.best-betting.com/a", "https://pills.shop", "http://a.sex/", "http://spam.b.com/de/", "http://x-tracker.com:80/",
        "http://ads.c.com?x", "http://ad.c.com/", "HTTP://My-ADS.com/",
    ]
    allowed = ["http://a.com/en/history-of-spam", "http://news.ad/", "http://alphabet.com/", "http://a.com/tracking/ads", "http://essex.com/"]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages).collect()}
    assert [got[i] for i in range(len(got))] == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_ambiguous_words_block_only_together(spark):
    blocked = ["http://cheap-meds.com/", "http://banner.click-cdn.com/", "http://track.user.a.com/x", "http://a.com/wp-login.php", "http://a.com/Track/click?u=1"]
    # Made-up ordinary sites that hold one such word each.
    allowed = [
        "http://track-and-field.org/", "http://starbanner.com/", "http://banner.edu/", "http://meds.univ.edu/", "http://beacon-hill.org/news", "http://pixel-art.com/",
        "http://odds-and-ends.com/", "http://web-analytics.edu/course", "http://a.com/click-track", "http://searching.com/search/all/results",
    ]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages).collect()}
    assert [got[i] for i in range(len(got))] == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_no_pages_give_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
