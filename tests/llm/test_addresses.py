"""Address rules and their spread over links against plain loops."""

from __future__ import annotations

import random

from shelfscope.llm import addresses

RULES = [("net", "/", False), ("example.net", "/en/", True), ("example.com", "/de/", False), ("org", "/fr/", True),
         ("org", "/fr/", False), ("b.org", "/", False), (None, "/", False)]
PAGES = "page_id long, url string, rule string, _x string"


def plain_parts(url):
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    before = rest.split("#")[0].split("?")[0]
    host, slash, path = before.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def plain_rule(url):
    host, path = plain_parts(url)
    fits = [(len(h + p), len(h), allow, h + p) for h, p, allow in RULES
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, None)


def test_verdicts_match_plain_loops(spark):
    rng = random.Random(4)
    urls = [f"{rng.choice(['http', 'https'])}://{rng.choice(['a', 'B.', 'www.x'])}{rng.choice(['.example.net', '.org', 'example.COM', 'b.org', '.shop', '.a.shop'])}"
            f"{rng.choice(['', '/', '/en/', '/de/', '/fr/', '?/de/', '#/en/'])}{rng.randint(1, 40)}" for _ in range(400)]
    urls += [None, None, "", "no scheme/de/", "http://", "://net/x", "http://net", "http://x.net/://example.com/de/", "mailto:a@b.net", "http://Ä.NET/é\n/"]
    urls += ["http://" + "a." * 3000 + "net/" + "x" * 100_000]
    links = [(rng.choice(urls), rng.choice(urls + ["http://unseen.net/1"])) for _ in range(150)] + [(u, "http://hub.shop/") for u in urls[:60] if ".shop" in u]
    got = addresses.judge(spark.createDataFrame([(i, u, "old", "kept") for i, u in enumerate(urls)], PAGES).repartition(5),
                          spark.createDataFrame(RULES, "host string, path string, allow boolean"),
                          spark.createDataFrame(links, "source string, target string")).collect()
    root = {u: u for link in links for u in link}

    def find(u):
        while root[u] != u:
            u = root[u]
        return u
    for a, b in links:
        if a is not None and b is not None:
            root[find(a)] = find(b)
    stated = {}
    for u in root:
        if u is not None and plain_rule(u)[1]:
            stated.setdefault(find(u), set()).add(plain_rule(u)[0])
    assert sorted(r.page_id for r in got) == list(range(len(urls)))
    spread = 0
    for r in got:
        url = urls[r.page_id]
        allow, rule = plain_rule(url)
        if allow is None:
            allow = url is None or stated.get(find(url) if url in root else None) != {False}
            spread += not allow
        assert (r.host, r.path, r.rule, r._x) == (*plain_parts(url), rule, "kept"), url
        assert r.verdict == ("allow" if allow else "block"), url
    assert spread > 5


def test_links_are_read_from_html(spark):
    pages = [("https://a.com/x/y?q=1", '<LINK href="/z?a=1&amp;b=2" rel="canonical"><link rel=stylesheet href=/s.css>', "https://a.com/z?a=1&b=2"),
             ("https://a.com/x/y", "<meta http-equiv='Refresh' content='0; URL=http://b.net/'>", "http://b.net/"),
             ("https://a.com/x/y", '<link rel=canonical href=//c.org/k >', "https://c.org/k"),
             ("https://a.com/x/y", '<link rel="canonical" href="w.html"/>', "https://a.com/x/w.html"),
             ("https://a.com", '<meta http-equiv="refresh" content="30"><link rel="canonical" href="">' + "<link rel=canonical " * 20_000, None),
             (None, '<link rel="canonical" href="/z">', None), ("https://a.com", None, None)]
    got = addresses.stated_links(spark.createDataFrame([p[:2] for p in pages], "url string, html string")).collect()
    assert [tuple(r) for r in got] == [(u, t) for u, _, t in pages if t]


def test_empty_tables(spark):
    none, rules = spark.createDataFrame([], PAGES), spark.createDataFrame([], "host string, path string, allow boolean")
    links = spark.createDataFrame([], "source string, target string")
    assert addresses.judge(none, rules, links).count() == 0
    one = spark.createDataFrame([(1, "http://a.net/", None, None)] * 2, PAGES)
    assert [r.verdict for r in addresses.judge(one, rules, links).collect()] == ["allow"] * 2
