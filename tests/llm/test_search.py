import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from candlestack.llm import search
from candlestack.llm.search import Queries, blocks, searched
from tests.llm import brute

QUERIES = [(1, "W3 w5 w7 É# w5 unknown"), (2, None), (3, "a b"), (4, " .,-"), (5, "w3-w5_w7"), (None, "w9 w10 w11 " * 3), (6, " ".join(f"w{i}" for i in range(200)))]


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", brute.lowered(text))


def plain_ranking(rows, top):
    """Every document scored for every query."""
    counts = [(r[0], Counter(plain_terms(r[1]))) for r in rows]
    counts = [(i, c) for i, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in QUERIES:
        found = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(plain_terms(text)) if t in c)
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:top], 1)]
    return Counter(out)


@pytest.mark.parametrize("top,at_once", [(3, 1000), (50, 3)])
def test_ranking_matches_scoring_everything(spark, monkeypatch, top, at_once):
    monkeypatch.setattr(search, "QUERIES_A_PASS", at_once)
    rows = brute.documents()
    rows += [(None, "w3 w5 w7 unnamed", *[None] * 6), rows[20], rows[21]]
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    found = Counter(map(tuple, searched(brute.frame(spark, rows), queries, top).collect()))
    assert found == plain_ranking(rows, top)


def test_bounds_are_never_too_low():
    texts = [t for _, t, *_ in brute.documents()]
    queries = Queries(QUERIES)
    queries.weigh(np.arange(len(queries.number)) % 50, 120, 9000)
    seen, close = 0, 0
    for places, sizes, block in blocks(pa.array(texts)):
        bounds = block.bounds(queries, queries.lengths(sizes))
        exact = np.stack([queries.scores(texts[i].encode()) for i in places], axis=1)
        assert (bounds >= exact).all()
        seen, close = seen + exact.size, close + (bounds <= 1.1 * exact + 1).sum()
    assert seen == 5 * sum(bool(plain_terms(t)) for t in texts) and close > 0.7 * seen


def test_empty_tables_give_no_rows(spark):
    docs, queries = brute.frame(spark, brute.documents()), spark.createDataFrame(QUERIES, "item_id int, text string")
    assert searched(docs.limit(0), queries).count() == 0
    assert searched(docs, queries.limit(0)).count() == 0
