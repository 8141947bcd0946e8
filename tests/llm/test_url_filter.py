"""URL rules against a direct reading of the rules, and the cascade's exactness."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskledger.llm.url_filter import apply_url_rules, build_cascade

BLOCK, ALLOW = ["net/", "example.com/de/", "both.org/"], ["example.net/en/", "org/fr/", "both.org/"]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if c < "\x80" else c for c in rest[:cut])
        path = rest[cut:]
        path = path[:min([path.index(c) for c in "?#" if c in path] or [len(path)])]
    fits = []
    for verdict, rules in (("allow", ALLOW), ("block", BLOCK)):
        for rule in rules:
            h, p = rule[:rule.index("/")], rule[rule.index("/"):]
            if (host == h or host.endswith("." + h)) and path.startswith(p):
                fits.append((len(rule), len(h), verdict, rule))
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def test_verdicts_equal_the_rules(spark):
    urls = [None, "", "no scheme/net/", "http://net", "http://net/", "http://a.NET/x?y#z", "https://example.net/en/1",
            "https://example.net/en", "x://b.example.net/en/?q", "http://notexample.com/de/", "http://example.com/de/x",
            "http://wexample.net/en/", "http://example.com/DE/", "http://a.org/fr/", "http://org/fr/", "http://both.org/fr/",
            "http://a://net/x", "http://both.org#/", "http://ÄB.net/\n1", "http://net?/", "://net/", "http://.net/",
            "http://" + "a." * 5000 + "net/" + "x" * 50_000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string")
    rows = apply_url_rules(pages, BLOCK, ALLOW).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == [plain_verdict(u) for u in urls * 2]
    assert apply_url_rules(pages.limit(0), BLOCK, ALLOW).count() == 0
    assert {r["verdict"] for r in apply_url_rules(pages, [], [], "block").collect()} == {"block"}


def test_cascade_is_exact_over_its_universe(spark):
    rng = random.Random(8)
    keys = [f"host{i}.example/{rng.randrange(9)}/" for i in range(3000)]
    listed = set(rng.sample(keys, 400))
    universe = spark.createDataFrame([(k,) for k in keys] + [(None,)], "key string")
    cascade = build_cascade(spark.createDataFrame([(k,) for k in [*listed, *listed, "elsewhere/"]] + [(None,)],
                                                  "key string"), universe)
    assert len(cascade.levels) > 1
    found = universe.where(cascade.contains(F.col("key"))).collect()
    assert sorted(r["key"] for r in found) == sorted(listed)
