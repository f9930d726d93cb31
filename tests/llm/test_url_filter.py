import re

import pytest

from lodgeflow.llm import url_filter

ALLOW, BLOCK = ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"]
# Made-up addresses, odd ones included.
URLS = [None, "", "no scheme.com/", "https://Www.Example.COM/en/x?y#z", "http://example.com/en/", "http://a.example.com/en/1",
        "http://example.com", "http://notexample.com/en/", "http://com/", "ftp://x.net/es/1", "http://x.net/ES/1", "http://net/fr/?q",
        "http://x.org/?u=http://y.com/", "http://x.org#/en/", "://x.com/a", "http://x.com/é\n/b", "http://x.test/" + "ab/" * 50_000,
        "http://x.com?/en/", "http://x.com/a://b/", "http://x.net/es/1"]


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.train_address_model(url_filter.labelled_addresses(spark))


def plain_rule(url):
    """Host, path and rule by splitting and trying every rule."""
    if "://" not in (url or ""):
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [r for r in ALLOW + BLOCK if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_rules_equal_trying_each(spark, model):
    frame = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(URLS)], "page_id long, url string, host string, score string")
    rows = {r["page_id"]: r for r in url_filter.judge_addresses(frame, ALLOW, BLOCK, model).collect()}
    assert len(rows) == len(URLS)
    for k, url in enumerate(URLS):
        r = rows[k]
        assert (r["host"], r["path"], r["rule"]) == plain_rule(url), url
        by_model = "block" if r["score"] >= 0.6 else "allow"
        assert r["verdict"] == ("block" if r["rule"] in BLOCK else "allow" if r["rule"] else by_model)
    assert rows[0]["verdict"] == "allow"
    assert url_filter.judge_addresses(frame.limit(0), ALLOW, BLOCK, model).count() == 0


def test_model_judges_addresses_it_has_not_seen(spark):
    table = url_filter.labelled_addresses(spark).collect()
    hits = 0
    for fold in range(4):
        kept = [r for k, r in enumerate(table) if k % 4 != fold]
        model = url_filter.train_address_model(spark.createDataFrame(kept))
        unseen = [(k, f"http://{r['host']}{r['path']}") for k, r in enumerate(table) if k % 4 == fold]
        got = url_filter.judge_addresses(spark.createDataFrame(unseen, "page_id long, url string"), [], [], model, least=0.5).collect()
        hits += sum((r["verdict"] == "block") == bool(table[r["page_id"]]["unwanted"]) for r in got)
    assert hits / len(table) > 0.8
