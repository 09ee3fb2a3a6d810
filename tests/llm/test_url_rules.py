"""URL rules against a plain version and hand-worked URLs."""

import random
from itertools import combinations

from hostgraph.llm.url_rules import Rule, judge_urls, mine_rules

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "shop.com", "/de/")]
SCHEMA = "page_id long, url string, host string, verdict string, words string"
URLS = {
    "http://A.Example.NET/en/x?q=/fr/#t": ("a.example.net", "/en/x", "example.net/en/", "allow"),
    "x://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "https://net/": ("net", "/", "net/", "block"),
    "https://net": ("net", "", None, None),
    "https://a.net?x=/en/": ("a.net", "", None, None),
    "http://ÀB.com#//": ("Àb.com", "", None, None),
    "see http://shop.com/de/\nb": ("shop.com", "/de/\nb", "shop.com/de/", "block"),
    "http://a.org/x://b.net/": ("a.org", "/x://b.net/", None, None),
    "no scheme.net/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_listed_rules(spark):
    rows = [(i, u, "own", "own", "own") for i, u in enumerate(URLS)]
    found = judge_urls(spark.createDataFrame([*rows, rows[0], (None, *rows[0][1:])], SCHEMA), RULES).collect()
    assert len(found) == len(rows) + 2
    urls = list(URLS)
    for r in found:
        host, path, rule, verdict = URLS[urls[r.page_id or 0]]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict in ((verdict,) if verdict else ("allow", "block"))


def test_mined_rules_judge_the_rest(spark):
    listed = [f"http://site{i % 7}.net/casino/{i}" for i in range(60)]
    listed += [f"http://site{i % 7}.example.net/en/casino/{i}" for i in range(3)]
    listed += [f"http://site{i % 7}.example.net/en/news/{i}" for i in range(60)]
    other = {"http://a.org/casino/1": "block", "http://a.org/news/2": "allow", "http://a.org/none/3": "allow"}
    rows = [(i, u, None, None, None) for i, u in enumerate([*listed, *other])]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}
    for i, (url, verdict) in enumerate(other.items(), len(listed)):
        assert (found[i].rule, found[i].verdict) == (None, verdict), url


def test_words_of_one_long_path_are_one_item(spark):
    path = "/".join(f"part{i}" for i in range(40))
    listed = [f"http://site{i}.net/{path}/{i}" for i in range(20)] + [f"http://s{i % 9}.example.net/en/{i}" for i in range(1980)]
    urls = [*listed, f"http://a.org/{path}/x", "http://a.org/part7", "http://a.org/y"]
    rows = [(i, u, None, None, None) for i, u in enumerate(urls)]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}
    assert [found[i] for i in range(len(listed), len(urls))] == ["block", "block", "allow"]


def test_mined_rules_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(sorted(rng.sample("abcdef", rng.randrange(1, 5))), rng.choice(["allow", "allow", "block"])) for _ in range(200)]
    found = {
        (frozenset(r["words"]), r.verdict): (round(r.confidence, 9), round(r.support, 9))
        for r in mine_rules(spark.createDataFrame(rows, "words array<string>, verdict string"), 0.03, 0.7).collect()
    }
    expected = {}
    for size in range(1, 5):
        for words in map(frozenset, combinations("abcdef", size)):
            fitting = [v for w, v in rows if words <= set(w)]
            for verdict in ("allow", "block"):
                n = fitting.count(verdict)
                if n >= 0.03 * len(rows) and n / len(fitting) >= 0.7:
                    expected[words, verdict] = (round(n / len(fitting), 9), round(n / len(rows), 9))
    assert found == expected and expected


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).collect() == []
