import os

import pytest

from tessera.llm import url_filter
from tessera.llm.hot_keys import join_facts

PAGES, OUTCOMES = "page_id long, url string", "host string, known long, bad long"


def test_addresses_are_split(spark):
    urls = {"HTTP://A.Example.COM/En/1?x#y": ("a.example.com", "/En/1"), "https://h": ("h", ""), "x://h?q=://z/": ("h", ""), "h/path": ("", ""),
            None: ("", ""), "": ("", ""), "a://b://c/d": ("b:", "//c/d"), "s://u@h:80#a/b": ("u@h:80", ""), "x\ny://h/\n?": ("h", "/\n")}
    got = url_filter.judge_pages(spark.createDataFrame(enumerate(urls), PAGES), spark.createDataFrame([], OUTCOMES)).collect()
    assert {r.url: (r.host, r.path) for r in got} == urls and {(r.rule, r.verdict) for r in got} == {(None, "allow")}


def test_longest_fitting_rule_decides(spark):
    want = {"http://a.net/x": ("net/", "block"), "http://a.net": (None, "allow"), "http://example.net/en/1": ("example.net/en/", "allow"),
            "http://b.example.net/de/": ("net/", "block"), "http://notexample.com/de/1": (None, "allow"), "http://a.example.com/de/1": ("example.com/de/", "block"),
            "http://x.org/fr/": ("org/fr/", "allow"), "http://x.org/FR/": (None, "allow")}
    got = url_filter.judge_pages(spark.createDataFrame(enumerate(want), PAGES), spark.createDataFrame([], OUTCOMES), url_filter.HOUSE_RULES)
    assert {r.url: (r.rule, r.verdict) for r in got.collect()} == want


def test_registered_domains(spark):
    want = {"a.b.example.com": "example.com", "x.shop.co.uk": "shop.co.uk", "co.uk": "co.uk", "localhost": "localhost", "a.example.org:8080": "example.org",
            "10.0.0.1:80": "10.0.0.1", "": "", "u:p@h.example.net": "example.net"}
    rows = spark.createDataFrame([(h,) for h in want], "host string")
    assert {r.host: r.domain for r in rows.withColumn("domain", url_filter.registered_domain(rows.host)).collect()} == want


def plain_level(groups, priors):
    chance = {g: priors[g] * (1 - priors[g]) for g in groups}
    above = sum((b - n * priors[g]) ** 2 - n * chance[g] for g, (n, b) in groups.items() if n > 1)
    below = sum(n * (n - 1) * chance[g] for g, (n, b) in groups.items() if n > 1)
    alike = min(max(above / below, 1e-4), 0.99) if below else 1 / 3
    strength = 1 / alike - 1
    share = {g: (b + strength * priors[g]) / (n + strength) for g, (n, b) in groups.items()}
    return share, {g: (share[g] * (1 - share[g]) / (groups[g][0] + strength + 1)) ** 0.5 for g in groups}


def test_reputations_equal_plain_calculation_and_bad_hosts_are_blocked(spark):
    hosts = {f"h{k}.site{k % 9}.{'com' if k % 2 else 'org'}": (k % 13, (k % 13) // 5) for k in range(60)}
    hosts |= {"junk.site1.com": (40, 39), "once.site2.com": (1, 1), "new.site3.com": (0, 0)}
    add = lambda pairs: {key: tuple(sum(v[i] for k, v in pairs if k == key) for i in (0, 1)) for key in {k for k, _ in pairs}}
    domains = add([(h.partition(".")[2], v) for h, v in hosts.items()])
    suffixes = add([(d.partition(".")[2], v) for d, v in domains.items()])
    n, bad = map(sum, zip(*hosts.values()))
    top, _ = plain_level(suffixes, dict.fromkeys(suffixes, (bad + 1) / (n + 2)))
    middle, _ = plain_level(domains, {d: top[d.partition(".")[2]] for d in domains})
    share, spread = plain_level(hosts, {h: middle[h.partition(".")[2]] for h in hosts})
    table = spark.createDataFrame([(h, 1, *v) for h, v in hosts.items()], "host string, pages long, known long, bad long")
    for r in url_filter.host_reputations(table).collect():
        assert (r.share, r.spread) == pytest.approx((share[r.host], spread[r.host]))
    pages = spark.createDataFrame([(k, f"http://{h}/") for k, h in enumerate([*hosts, "unseen.site1.com"])], PAGES)
    judged = url_filter.judge_pages(pages, table.drop("pages")).collect()
    assert len(judged) == len(hosts) + 1 and [r.host for r in judged if r.verdict == "block"] == ["junk.site1.com"]


def test_hot_and_rare_keys_are_joined_alike(spark):
    rows = spark.createDataFrame([(k, "hot" if k % 3 else None if k % 2 else f"k{k}") for k in range(3000)], "n long, key string")
    facts = spark.createDataFrame([("hot", 2000, "h")] + [(f"k{k}", 1, str(k)) for k in range(0, 3000, 12)], "key string, size long, fact string")
    got = join_facts(rows, facts, "key", "size").collect()
    assert len(got) == 3000 and all(r.fact == ("h" if r.key == "hot" else str(r.n) if r.key and r.n % 12 == 0 else None) for r in got)


def test_outcomes_come_from_the_document_that_a_page_shows(spark):
    pages = spark.createDataFrame(enumerate(["http://A.com/en/1?x", "http://a.com/en/1.html", "http://a.com/en/2/", "http://b.com/en/3", "http://b.com/x", None]), PAGES)
    labels = spark.createDataFrame([(1, 1, 1), (2, 1, 0), (2, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")
    assert [tuple(r) for r in url_filter.outcomes_by_article(pages, labels).collect()] == [("a.com", 3, 2)]


def test_every_page_of_the_tables_is_judged(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pages = {r.page_id: r.url for r in spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()}
    got = url_filter.run_url_filter(spark, folder).collect()
    assert sorted(r.page_id for r in got) == sorted(pages)
    for r in got:
        host, slash, path = pages[r.page_id].split("#")[0].split("?")[0].partition("://")[2].partition("/")
        assert (r.host, r.path) == (host, slash + path) and r.verdict in ("allow", "block") and (r.rule or not r.verdict == "block")
