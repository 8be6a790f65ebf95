"""URL verdicts by rules and by learned path templates."""

from logweave.llm.runtime import prepare
from logweave.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

RULES = [Rule(ALLOW, "com"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"), Rule(BLOCK, "net", "/bad/")]


def verdicts(spark, urls, rules=RULES):
    prepare(spark)
    pages = spark.createDataFrame([(i, url, "x", 1) for i, url in enumerate(urls)], "page_id bigint, url string, host string, pages int")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}


def test_hosts_paths_and_longest_rule(spark):
    cases = {
        "HTTPS://Blog.Example.COM/en/1?x=/en/": ("blog.example.com", "/en/1", "example.com/en/", BLOCK),
        "https://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", ALLOW),
        "http://example.com/EN/#a": ("example.com", "/EN/", "com/", ALLOW),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://a.net/x://b.com/en/": ("a.net", "/x://b.com/en/", None, ALLOW),
        "http://a.com": ("a.com", "", None, ALLOW),
        "http://É.com?q": ("É.com", "", None, ALLOW),
        "no address": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "http://two.com/\nlines/": ("two.com", "/\nlines/", "com/", ALLOW),
        "http://a.org/" + "d/" * 5000: ("a.org", "/" + "d/" * 5000, None, ALLOW),
    }
    assert [*verdicts(spark, [*cases, None]).values()].count(("", "", None, ALLOW)) == 4
    found = verdicts(spark, cases)
    assert [found[i] for i in range(len(cases))] == [*cases.values()]
    assert verdicts(spark, []) == {}


def test_blocked_templates_reach_addresses_without_a_rule(spark):
    # Half of a host's /ads/ pages are known to be bad by a rule on their subfolder.
    rules = [Rule(BLOCK, "shop.org", "/ads/old"), Rule(ALLOW, "shop.org", "/news/1")]
    urls = [f"http://shop.org/ads/old{i}" for i in range(60)] + [f"http://shop.org/ads/{i}new" for i in range(30)]
    urls += [f"http://shop.org/news/{i}" for i in range(1, 90)]
    found = verdicts(spark, urls, rules)
    assert {found[i][3] for i in range(90)} == {BLOCK}
    assert {found[i][3] for i in range(90, len(urls))} == {ALLOW}


def test_bad_pages_elsewhere_block_no_template(spark):
    rules = [Rule(BLOCK, "bad.net"), Rule(ALLOW, "shop.org", "/news/1")]
    urls = ["http://shop.org/news/1", "http://shop.org/news/2", "http://other.org/en/1", "http://other.org/", None]
    found = verdicts(spark, urls + [f"http://bad.net/en/{i}" for i in range(100)], rules)
    assert {found[i][3] for i in range(len(urls))} == {ALLOW}


def test_folders_of_any_size_stay_apart(spark):
    urls = [f"http://small.net/{folder}/{page}" for folder in ("en", "de") for page in ("1", "2", "a", "")] + ["http://small.net/v2/5"]
    blocked = [f"http://small.net/{folder}/{i}" for folder in ("es", "fr", "v1") for i in range(9)]
    found = verdicts(spark, urls + blocked, [Rule(BLOCK, "net", f"/{folder}/") for folder in ("es", "fr", "v1")])
    assert {found[i][3] for i in range(len(urls))} == {ALLOW}


def test_numbered_folders_that_vary_share_a_verdict(spark):
    found = verdicts(spark, [f"http://shop.org/item/{i}/view" for i in range(100, 300)], [Rule(BLOCK, "shop.org", "/item/1")])
    assert {row[3] for row in found.values()} == {BLOCK}


def test_page_names_that_vary_share_a_verdict(spark):
    words = ["hat", "shoe", "coat", "belt", "sock", "ring"]
    urls = [f"http://shop.org/ads/new-{word}" for word in words] + [f"http://shop.org/ads/old-{word}" for word in words]
    # Few names that many pages share are scripts, which are judged each.
    urls += ["http://shop.org/forum/read?id=1"] * 9 + ["http://shop.org/forum/leave?to=1"] * 9
    found = verdicts(spark, urls, [Rule(BLOCK, "shop.org", "/ads/old"), Rule(BLOCK, "shop.org", "/forum/leave")])
    assert [found[i][3] for i in range(len(urls))] == [BLOCK] * 12 + [ALLOW] * 9 + [BLOCK] * 9


def test_deep_folders_stay_apart(spark):
    deep = "http://a.org/b/c/d/e/f/g/h"
    found = verdicts(spark, [f"{deep}/good/1"] + [f"{deep}/bad/{i}" for i in range(9)], [Rule(BLOCK, "a.org", "/b/c/d/e/f/g/h/bad/")])
    assert [found[i][3] for i in range(10)] == [ALLOW] + [BLOCK] * 9
