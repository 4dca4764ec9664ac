from urllib.parse import urlsplit

from pyspark.sql import functions as F

from jobtrace.llm import urls

RULES = {"net/": "block", "example.net/en/": "allow", "com/ads/": "block"}


def test_rules_and_spelling(spark):
    learnt = [f"http://{h}.example.net/{p}" for k in range(40) for h, p in ((f"good{k}", f"en/page{k}"), (f"casino{k}", f"win-cash-{k}"))]
    asked = ["http://good.example.org/en/page7", "http://casino.example.org/win-cash-7", "http://A.Example.NET/en/x?y#z", "http://example.net/en", "http://myexample.net/en/x", "http://net", "x://a.com?b/ads/", None, "", "no scheme", "://", "http://h\nx/p"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(asked + learnt + learnt[:2])], "page_id long, url string, score string")
    found = {r.page_id: r for r in urls.judge_urls(pages, RULES).collect()}
    assert len(found) == pages.count()
    rules = [None, None, "example.net/en/", "net/", "net/", None, None, None, None, None, None, None]
    assert [found[i].rule for i in range(len(asked))] == rules
    assert [found[i].verdict for i in range(5)] == ["allow", "block", "allow", "block", "block"]
    assert all(found[i].verdict == "allow" for i in (7, 8))
    for i, url in enumerate(asked[:5]):
        assert (found[i].host, found[i].path) == (urlsplit(url).netloc.lower(), urlsplit(url).path)
    assert (found[9].host, found[9].path, found[11].host) == ("", "", "h\nx")


def test_no_rule_decides_anything(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (1, "http://a.org/")], "page_id long, url string")
    assert [r.verdict for r in urls.judge_urls(pages, RULES).collect()] == ["allow", "allow"]
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_the_ratios_come_from_probabilities(spark):
    decided = spark.createDataFrame([("http://ab.net/abc", "block"), ("http://ba.net/en/", "allow"), (None, "allow")], "url string, verdict string")
    ratios = urls.spelling_ratios(decided)
    assert ratios.count() == len(urls.ALPHABET) ** 3 and ratios.filter(F.isnan("ratio") | F.isnull("ratio")).count() == 0
