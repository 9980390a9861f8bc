"""Shards, web archives and the URL filter on small odd tables."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tributary.llm import shards, url_filter, warc


def test_shards_are_even_and_places_have_no_gaps(spark):
    rows = [(i, "x" * (i * 37 % 900)) for i in range(2000)] + [(None, None), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shards.shard_by_bytes(docs, shards=7).collect()
    assert len(found) == len(rows)
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 900
    for shard in range(7):
        places = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert places == list(range(len(places)))


def test_adding_a_shard_moves_slots_only_as_far_as_needed(spark):
    full = spark.range(600).select(F.col("id").cast("int").alias("virtual_slot"), F.lit(10).alias("bytes"))
    before = shards.even_map(spark, 600, 5)
    after = shards.rebalance(before, full, 6)
    moved = before.withColumnRenamed("shard", "old").join(after, "virtual_slot").where("old <> shard")
    assert moved.count() == 100 and moved.where("shard <> 5").count() == 0


def test_archives_keep_each_payload_once(spark):
    big, other = "é" * 600, "b" * 1000
    rows = [(1, "http://a/\r\nx", big), (2, None, big), (3, "u", big), (4, "u", "tiny"), (5, "u", "tiny"), (6, "u", None),
            (7, "u", other), (None, "u", other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.rewrite_archives(warc.resolve_revisits(warc.write_archives(pages)))
    found = {r["id"]: r for r in warc.read_archives(files).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        assert found[page]["payload_bytes"] == len(payload)
        assert found[page]["digest"] == hashlib.sha1(payload).hexdigest()
    assert {p: r["refers_to"] for p, r in found.items() if r["type"] == "revisit"} == {1: 3, 2: 3, None: 7}
    assert warc.read_archives(warc.rewrite_archives(warc.resolve_revisits(warc.write_archives(pages.limit(0))))).count() == 0


@pytest.mark.parametrize("url, host, path, rule", [
    ("HTTP://Sub.Example.NET/en/a?b", "sub.example.net", "/en/a", "example.net/en/"),
    ("x://example.net/de/", "example.net", "/de/", "net/"), ("x://planet/", "planet", "/", None),
    ("x://net", "net", "", None), ("x://a.org/fr/#x://net/", "a.org", "/fr/", "org/fr/"), ("none", "", "", None)])
def test_the_longest_rule_wins(spark, url, host, path, rule):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
             url_filter.Rule("org", "/fr/", "allow")]
    parts = url_filter.host_and_path(F.lit(url))
    row = spark.range(1).select(parts[0].alias("host"), parts[1].alias("path")) \
        .select("host", "path", url_filter.matched_rule(rules).alias("found")).first()
    assert (row["host"], row["path"], row["found"] and row["found"]["rule"]) == (host, path, rule)


def test_trees_learn_the_labels_of_the_rules(spark):
    # made-up addresses: blocked hosts have long paths full of digits
    urls = [f"http://{'bad' if i % 2 else 'good'}.test/{'9' * 30 if i % 2 else 'page'}{i}" for i in range(200)]
    urls += [f"http://new{i}.other/{'9' * 30 if i % 2 else 'page'}{i}" for i in range(40)] + [None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [url_filter.Rule("bad.test", "/", "block"), url_filter.Rule("good.test", "/", "allow")]
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    assert sum(found[200 + i] == ("block" if i % 2 else "allow") for i in range(40)) >= 30
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("random_labels", [False, True])
def test_url_trees_learn_the_paths_and_not_their_own_labels(spark, random_labels):
    def url(i, odd):
        return f"http://host{i}.site{i % 90}.{('com', 'org', 'info')[i % 3]}/{'7' * 5 if odd else 'pages'}/{i}"

    coin = random.Random(3)
    rows = [(url(i, odd), coin.randrange(2) if random_labels else int(odd))
            for i in range(600) for odd in [coin.random() < 0.5]]
    labelled = spark.createDataFrame(rows, "url string, label int")
    pages = spark.createDataFrame([(i, url(i + 600, i % 2)) for i in range(200)], "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, [], labelled=labelled).collect()}
    right = sum((found[i] == "block") == bool(i % 2) for i in range(200))
    if not random_labels:
        assert right == 200
        return
    host, path = url_filter.host_and_path(F.col("url"))
    model, _ = url_filter.fit(url_filter.with_features(labelled.select(
        "url", "label", F.lit(False).alias("by_rule"), host.alias("host"), path.alias("path"))))
    weight = dict(zip(url_filter.FEATURES, model.featureImportances.toArray(), strict=True))
    assert weight["blocked_ending"] + weight["blocked_host_word"] < 0.6
