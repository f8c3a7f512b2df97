"""Lexical search, hard negatives and address rules against brute force, odd rows included.

All texts, vectors and addresses here are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payscope.llm import hard_negatives, lexical_search, url_filter

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, most=10):
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in wanted.items():
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c), i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1) if score < 0]
    return sorted(out, key=str)


@pytest.mark.parametrize("bucket", [4, 1024])
def test_search_matches_scoring_every_document(spark, monkeypatch, bucket):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(lexical_search, "TOGETHER", 3)
    rng = random.Random(3)
    texts = [" ".join(f"W{int(300 * rng.random() ** 3)}" for _ in range(rng.randint(1, 60))) for _ in range(300)]
    odd = [None, "", " -- ", "É-é w1", "é", "w0 " * 5000, texts[7], texts[7], texts[7].upper()]
    docs = [*enumerate(texts + odd), (3, texts[3]), (None, texts[5])]
    items = [(i, texts[i * 7][:80]) for i in range(12)] + [(20, None), (21, "zzz"), (22, "w1, w1; É"), (1, texts[7]), (1, texts[7]), (None, "w3 w4")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = lexical_search.ranked_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == ranked(docs, items)


def test_search_in_parts_and_without_rows(spark, monkeypatch):
    docs = [(i, f"common word{i % 7} only{i}") for i in range(40)]
    items = [(i, f"common word{i} only{i}") for i in range(9)]
    table, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(lexical_search, "ITEM_TERMS", 5)
    assert sorted(map(tuple, lexical_search.ranked_documents(table, asked).collect()), key=str) == ranked(docs, items)
    assert lexical_search.ranked_documents(table.limit(0), asked).count() == 0
    assert lexical_search.ranked_documents(table, asked.limit(0)).count() == 0


def test_bit_planes_give_exact_inner_products():
    rng = np.random.default_rng(1)
    for bits, dims in ((2, 3), (10, 64), (20, 17)):
        rows, anchors = (rng.integers(-(1 << bits - 1), 1 << bits - 1, (n, dims)) for n in (50, 9))
        planes = hard_negatives.bit_planes(rows, bits)
        assert (hard_negatives.from_planes(planes)[:, :dims] == rows).all()
        own = hard_negatives.from_planes(hard_negatives.bit_planes(anchors, bits))
        assert (hard_negatives.inner_products(planes, hard_negatives.subset_sums(own)) == rows @ anchors.T).all()


def mined_negatives(rows, every):
    """Plain form of the search over distinct rows (id, label, components)."""
    out = []
    for anchor, label, x in rows:
        if anchor % every:
            continue
        scored = sorted((-int(np.dot(x, y)), i, other) for i, other, y in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            out += [(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [3, 1 << 15])
def test_hard_negatives_match_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "CHUNK", 40)
    rng = np.random.default_rng(2)
    vectors = rng.normal(0.1, 0.3, (300, 12)).astype(np.float32)
    vectors[100:150] = vectors[0]
    rows = [(i, int(rng.integers(0, 3)), x.tolist()) for i, x in enumerate(vectors)]
    rows.append((400, 1, [0.5, -0.25]))
    odd = [(401, 1, None), (410, None, [1.0] * 12), (None, 1, [1.0] * 12), (420, 1, [float("nan")] * 12), (430, 1, [None] * 12), (440, 2, [float("inf")]), rows[20], rows[5]]
    table = spark.createDataFrame(rows + odd, "id long, label int, vector array<float>").repartition(3)
    got = hard_negatives.hard_negatives(table, F.col("id") % 20 == 0)
    whole = [(i, label, np.pad(np.floor(256 * np.array(x, np.float32).astype(float)).astype(int), (0, 12 - len(x)))) for i, label, x in rows]
    assert sorted(map(tuple, got.collect())) == mined_negatives(whole, 20)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("id") % 20 == 0).count() == 0


def test_listed_address_rules(spark):
    urls = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://example.com/en/1?q#f": ("example.com", "/en/1", "example.com/en/", "block"),
        "HTTP://X.Example.COM/en/": ("x.example.com", "/en/", "example.com/en/", "block"),
        "http://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/En/": ("example.com", "/En/", "com/", "allow"),
        "http://com?/": ("com", "", None, "allow"),
        "a://É.net/es/://b": ("É.net", "/es/://b", "net/es/", "block"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = url_filter.judge_pages(pages, url_filter.LISTED).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in got] == list(urls.values())
    assert url_filter.judge_pages(pages.limit(0), url_filter.LISTED).count() == 0


def test_mined_combinations_judge_other_addresses(spark):
    # Below "bad.test", shops are blocked unless they are on the help host; the pages elsewhere have no rule.
    rules = [("bad.test/shop/", "block"), ("help.bad.test/shop/", "allow"), ("bad.test/", "allow")]
    hosts, steps = ["a", "b", "help"], ["shop", "news", "wiki"]
    rows = [(i, f"http://{hosts[i % 3]}.bad.test/{steps[i // 3 % 3]}/{i}") for i in range(900)]
    other = [(1000, "http://a.else.test/shop/5"), (1001, "http://help.else.test/shop/5"), (1002, "http://a.else.test/wiki/"), (1002, "http://a.else.test/wiki/"), (None, None)]
    got = url_filter.judge_pages(spark.createDataFrame(rows + other, "page_id long, url string"), rules)
    found = [(r.page_id, r.verdict) for r in got.where("rule is null").collect()]
    assert sorted(found, key=str) == sorted([(1000, "block"), (1001, "allow"), (1002, "allow"), (1002, "allow"), (None, "allow")], key=str)
