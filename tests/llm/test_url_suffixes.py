"""Learned verdicts on made-up addresses that differ only in how common their suffix is."""

import random

from tablebridge.llm import url_filter


def test_suffixes_are_counted_over_all_addresses(spark):
    rnd = random.Random(6)
    name = lambda: "".join(rnd.choice("abcdefgh") for _ in range(6))
    common, rare, other, single = name(), [name() for _ in range(40)], name(), [name() for _ in range(40)]
    rules = (url_filter.Rule("allow", common + ".net", ""), *(url_filter.Rule("block", r + ".net", "") for r in rare))
    hosts = [common] * 40 + rare + [other] * 40 + single
    pages = spark.createDataFrame([(i, f"http://{name()}.{h}.net/") for i, h in enumerate(hosts)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, rules, trees=2).collect()}
    assert [got[i] for i in range(160)] == (["allow"] * 40 + ["block"] * 40) * 2
