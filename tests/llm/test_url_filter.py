"""URL rules against plain Python, and the model on held-out made-up URLs."""

from __future__ import annotations

import os
import random
import re

from jobmart.llm import url_filter
from jobmart.sources.tables import read_table


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in url_filter.RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


ODD = [None, "", "no scheme", "http://", "http://ORG", "http://Org/", "http://www.EXAMPLE.org/es/x?y#z",
       "x://a.com/fr/", "http://badexample.org/es/", "http://example.org/en/12", "http://a.com?x=/de/",
       "http://a.com/de/://b", "http://É.com/de/é", "http://a.com/fr/\nx", "http://a.net/" + "q" * 5000, "://com/de/"]


def test_rules(spark):
    urls = [(k, u) for k, u in enumerate(ODD)] + [(None, "http://a.org/"), (1, "")]
    rows = url_filter.filter_urls(spark.createDataFrame(urls, "page_id long, url string")).collect()
    assert len(rows) == len(urls)
    found = {r["page_id"]: r for r in rows if r["page_id"] not in (None, 1)}
    for k, r in found.items():
        host, path, rule, verdict = plain(ODD[k])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict or verdict is None and r["verdict"] in ("allow", "block")


def test_model_judges_like_its_examples(spark):
    rng = random.Random(4)
    word = lambda letters: "".join(rng.choices(letters, k=8))
    kinds = {"good": "aeiounrst", "bad": "xqzjk0123"}
    rules = (("allow", "good", "/"), ("block", "bad", "/"))
    rows = [(f"{k}{n}", f"http://{word(kinds[k])}.{k if n % 2 else 'other'}/{word(kinds[k])}")
            for k in kinds for n in range(400)]
    df = spark.createDataFrame(rows, "page_id string, url string")
    found = [r for r in url_filter.filter_urls(df, rules=rules).collect() if r["rule"] is None]
    right = sum((r["verdict"] == "allow") == r["page_id"].startswith("good") for r in found)
    assert len(found) == 400 and right >= 380


def test_urls_of_the_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    urls = {r["page_id"]: r["url"] for r in read_table(spark, folder, "pages").collect()}
    rows = url_filter.url_verdicts(spark, folder).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain(urls[r["page_id"]])
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict or r["verdict"])
    assert url_filter.filter_urls(read_table(spark, folder, "pages").limit(0)).count() == 0
