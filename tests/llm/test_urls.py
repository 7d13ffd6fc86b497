import itertools

from pyspark.sql import functions as F

from astrolabe.llm import urls


def expected(url):
    start = (url or "").partition("://")
    rest = start[2] if start[1] else ""
    cut = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = path[:min([i for i, c in enumerate(path) if c in "?#"], default=len(path))]
    fits = [(len(r.name), r) for r in urls.SITES if path.startswith(r.name[r.name.index("/"):])
            and (host == r.name.partition("/")[0] or host.endswith("." + r.name.partition("/")[0]))]
    best = max(fits, key=lambda f: f[0], default=(0, None))[1]
    return host, path, best and best.name, best and best.verdict


def test_verdicts_equal_a_plain_reading(spark):
    hosts = ["example.net", "A.Example.NET", "myexample.net", "net", "x.net", "example.com", "b.example.com", "example.org", "org", "", "é.net"]
    paths = ["", "/", "/en/", "/en", "/EN/", "/de/x", "/fr/1?q=/de/", "?a=://b.net/", "#/en/", "/a b\n/c"]
    rows = [None, "", "example.net/en/", "x://y://z.net/"] + [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(rows)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    for i, url in enumerate(rows):
        host, path, rule, verdict = expected(url)
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict or "allow"), url
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_phrases_decide_where_no_site_rule_does(spark):
    pages = spark.createDataFrame([("http://www.spam-farm.example.org/en/1",), ("http://a.org/Online-Casino/",), ("http://spam.farm.org/",),
                                   ("http://notspam-farm.org/",), ("http://spam-farm.example.net/en/",)], "url string")
    got = urls.judge_urls(pages).select("verdict").collect()
    assert [r[0] for r in got] == ["block", "block", "allow", "allow", "allow"]


def test_many_rules_are_found_by_their_words(spark):
    rules = tuple(urls.phrase(f"shop-{i}") for i in range(300)) + (urls.Rule("any", "block", "zz$", (), False),)
    pages = spark.range(400).select(F.format_string("http://shop-%d.org/", "id").alias("url")).unionByName(
        spark.createDataFrame([("http://a.org/fuzz",), ("http://a.org/buzz/",)], "url string"))
    assert urls.judge_urls(pages, rules).where("verdict = 'block'").count() == 301
