import os
import random

import corpus_pipeline
from candlestack.llm.components import components
from candlestack.llm.exact_copies import CuckooIndex, exact_copies, without_exact_copies
from candlestack.llm.near_copies import near_copies, sketches, without_near_copies
from candlestack.llm.repeated_passages import without_repeated_passages
from tests.llm import brute

import numpy as np


def test_index_finds_inserted_keys_until_they_are_deleted_and_grows():
    index, keys = CuckooIndex(buckets=2), [os.urandom(32) for _ in range(3000)]
    for i, key in enumerate(keys):
        assert index.get(key) is None
        index.insert(key, i)
    for i, key in enumerate(keys[:1500]):
        assert index.delete(key) == i
    assert [index.get(key) for key in keys] == [None] * 1500 + list(range(1500, 3000))
    assert len(index) == 1500


def test_exact_copies_match_brute_force(spark):
    rows = brute.documents()
    want = brute.exact_copies(rows)
    for live in (3, 1000):
        found = exact_copies(brute.frame(spark, rows), live).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in found} == want
    left = without_exact_copies(brute.frame(spark, rows))
    assert left.columns == brute.frame(spark, rows).columns
    assert {r.doc_id for r in left.collect()} == {i for i, w in want.items() if w[2]}


def test_near_copies_match_brute_force(spark):
    rows = brute.documents()
    want = brute.near_copies(rows)
    found = near_copies(brute.frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == want
    assert without_near_copies(brute.frame(spark, rows)).count() == sum(w[2] for w in want.values())


def test_near_copies_in_a_wide_family(spark):
    # made-up copies of copies: many members are similar to their source but not to the first text
    rng = random.Random(1)
    texts = [[f"w{rng.randrange(3000)}" for _ in range(120)]]
    for _ in range(250):
        copy = list(rng.choice(texts[-40:] + texts[:1]))
        for _ in range(rng.randrange(1, 5)):
            copy[rng.randrange(len(copy))] = f"w{rng.randrange(3000)}"
        texts.append(copy)
    rows = [(i, " ".join(t), None, None, 0, None, None, None) for i, t in enumerate(texts)]
    found = near_copies(brute.frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute.near_copies(rows)


def test_near_copies_around_a_text_without_id(spark):
    # made-up copies of a text that only rows without doc_id hold, each with one word changed, so it is their centre
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*words[:at], "new", *words[at + 1 :]]) for at in range(5, 200, 10)]
    rows = [(i, t, *[None] * 6) for i, t in enumerate(texts)] + [(None, " ".join(words), *[None] * 6)] * 2
    found = near_copies(brute.frame(spark, rows)).collect()
    assert {r.component_id for r in found} == {0}
    assert [r.doc_id for r in found if r.kept] == [0]


def test_pipeline_drops_copies_from_80_per_cent_on(spark):
    # made-up texts of 96 shingles; two changed words leave 86 of 106 in common, three leave 81 of 111
    words = [f"w{i}" for i in range(100)]
    changed = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(words))
    rows = [(i, t, *[None] * 6) for i, t in enumerate([changed(), changed(20, 60)])]
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, brute.frame(spark, rows), "").collect()] == [0]
    rows[1] = (1, changed(20, 50, 80), *[None] * 6)
    assert corpus_pipeline.drop_near_copies(spark, brute.frame(spark, rows), "").count() == 2


def test_sketches_are_filled_and_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 1500).astype(np.uint64)
    a, b, tiny, none = sketches([pool[:1000], pool[500:], pool[:1], pool[:0]], bins=512)
    assert abs((a == b).mean() - 1 / 3) < 0.08
    assert len(set(tiny)) == 512 and (tiny < none).all()


def test_components_are_named_by_their_smallest_node(spark, monkeypatch):
    edges = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(100, 160)] + [(7, 7), (5, 4)]
    want = {i: 0 for i in range(61)} | {i: 100 for i in [*range(100, 160), 200]}
    table = spark.createDataFrame(random.Random(1).sample(edges, len(edges)), "a long, b long").repartition(6)
    for task_edges in (1000, 25):
        monkeypatch.setattr("candlestack.llm.components.TASK_EDGES", task_edges)
        assert {r.node: r.component for r in components(table).collect()} == want


def test_repeated_passages_match_brute_force(spark):
    rows = brute.documents()
    found = without_repeated_passages(brute.frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == brute.repeated_passages(rows)


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(i, "the same few words in all of these rows here", *[None] * 6) for i in (None, None, 4, 4, 9)]
    docs = brute.frame(spark, rows)
    assert sorted(r.kept for r in exact_copies(docs).collect()) == [False] * 4 + [True]
    assert sorted(r.kept for r in near_copies(docs).collect()) == [False] * 3 + [True] * 2
    assert without_repeated_passages(docs).count() == 5


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    pairs = [(None, a), (1, a), (None, b), (5, c), (5, a), (None, d), (None, d), (7, "one row twice"), (7, "one row twice")]
    docs = brute.frame(spark, [(i, t, *[None] * 6) for i, t in pairs])
    for operator, kept in ((without_exact_copies, 5), (without_near_copies, 1)):
        want = [(kept, a), (None, b), (5, c), (None, d), (7, "one row twice")]
        assert sorted((r.text, r.doc_id) for r in operator(docs).collect()) == sorted((t, i) for i, t in want)


def test_empty_table(spark):
    docs = brute.frame(spark, [])
    for operator in (exact_copies, near_copies, without_repeated_passages):
        assert operator(docs).count() == 0
