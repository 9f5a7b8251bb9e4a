import math
import os
import time
from collections import Counter
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlestack.llm import chat, text
from candlestack.llm.language import identified
from candlestack.llm.mixing import mix, mixed, source_targets
from candlestack.llm.packing import encoding, packed
from candlestack.llm.quality import BASE, RULES, STRICT, ablation, rule_ledger, without_rejected
from candlestack.llm.relevance import relevance
from candlestack.llm.url_lists import judged
from tests.llm import brute

TOKENIZER = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_word_hashes_depend_on_the_word_alone(monkeypatch):
    texts = [None, "", " a  bc\n", "bc", "A\u00a0b \x0b a", "x" * 500 + " bc", "a bc " * 300]
    found = {}
    for chunk in (64, text.CHUNK_BYTES):
        monkeypatch.setattr(text, "CHUNK_BYTES", chunk)
        hashes, bounds = text.word_hashes(pa.array(texts))
        words = [brute.WORD.findall(t or "") for t in texts]
        assert np.diff(bounds).tolist() == [len(w) for w in words]
        for word, h in zip(sum(words, []), hashes.tolist()):
            assert found.setdefault(word, h) == h
    assert len(set(found.values())) == len(found)


def test_quality_measurements_and_policies(spark):
    rows = brute.documents()
    ledger = rule_ledger(brute.frame(spark, rows))
    found = {r.doc_id: r for r in ledger.collect()}
    for doc_id, content, *_ in rows:
        r = found[doc_id]
        measured = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert measured == brute.quality(content)
        assert (r.failed & BASE.mask > 0) == (measured[0] < 20 or 100 * measured[4] > 30 * measured[0])
    kept = without_rejected(brute.frame(spark, rows), STRICT)
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.failed == 0}
    assert kept.columns == brute.frame(spark, rows).columns
    bits = [r.failed for r in found.values()]
    for r in ablation(ledger, STRICT).collect():
        bit = 1 << list(RULES).index(r.rule)
        assert (r.rejected, r.only_this_rule) == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))


def test_targets_share_the_excess_of_scarce_sources(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 400), ("c", 500), (None, 90), ("d", 0)], "source string, size long")
    # weights a 5, b 2, c 1, d 5, null 2; a and null stop at 3 times their size, the rest share 700 as 2 to 1
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30, "b": 700 * 2 / 3, "c": 700 / 3, "d": 0, None: 270})


def test_mix_meets_targets_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr("candlestack.llm.mixing.BUCKET_ROWS", 16)
    monkeypatch.setattr("candlestack.llm.mixing.FAN_IN", 3)
    rows = [(i, "w " * (i % 50), None, f"s{i % 3}", 0, None, None, None) for i in range(900)]
    found = mixed(brute.frame(spark, rows)).collect()
    assert len(found) == 900 and all(0 <= r.copies <= 3 and r.size == r.doc_id % 50 for r in found)
    for source in ("s0", "s1", "s2"):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 50
    again = mixed(brute.frame(spark, rows[::-1]).repartition(7)).collect()
    copies = {r.doc_id: r.copies for r in found}
    assert {r.doc_id: r.copies for r in again} == copies
    assert mix(brute.frame(spark, rows)).count() == sum(copies.values())


def test_packing_is_gapless_and_keeps_all_ids(spark):
    rows = brute.documents() + [(1000, "<|endoftext|> it's  12\u00e9 \r\n" + " " * 3000 + "\U0001f600" * 900 + "a" * 9000, *[None] * 6)]
    reference = Tokenizer.from_file(str(TOKENIZER))
    found = packed(brute.frame(spark, rows), TOKENIZER.read_bytes()).collect()
    by_sequence, by_doc = {}, {}
    for r in found:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append(r)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    total = 0
    for doc_id, content, *_ in rows:
        ids, at = [*reference.encode(content or "", add_special_tokens=False).ids, 0], 0
        for i, r in enumerate(sorted(by_doc[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (i, at) and (i == 0 or r.length == 2048)
            assert r.ids_crc32 == crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
        total += at
    assert len(by_sequence) <= total / 2048 * 1.05 + 1
    assert encoding(TOKENIZER.read_bytes()).n_vocab == 50257


def test_language_of_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(folder)
    found = identified(docs, F.col("doc_id") % 3 == 1).where("held_out").join(docs, "doc_id").where("lang is not null and n_chars > 40")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count() > 0
    odd = identified(brute.frame(spark, [(1, None, *["en"] * 2, 0, *[None] * 3), (2, "12 !", *["en"] * 2, 0, *[None] * 3)]), F.lit(False))
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}
    assert [r.lang_pred for r in identified(brute.frame(spark, [(1, "word", None, *[None] * 5)]), F.lit(None).cast("boolean")).collect()] == ["und"]


# Made-up chat turns, some with the template's own control strings.
TURNS = [("user", "### a: </turn>\n"), ("assistant", "\\</turn> #### b \\h"), (None, None), ("assistant", ""), ("a: b", "<")]


def test_formatted_conversations_read_back(spark):
    rows = [(c, t, *turn) for c in (1, None) for t, turn in enumerate(TURNS * (40 if c else 1))]
    found = chat.rendered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), chat.marked_turns, 0).collect()
    for conv in (1, None):
        own = sorted((r for r in found if r.conv_id == conv), key=lambda r: r.number)
        want = [chat.Turn(role or "", content or "") for _, _, role, content in (r for r in rows if r[0] == conv)]
        assert [chat.read_turn(r.rendered) for r in own] == want
        assert "".join(r.rendered for r in own) == chat.marked_turns(want)
        assert [chat.unescaped(r.rendered[r.content_start : r.content_end]) for r in own] == [t.text for t in want]
        assert not any(r.rewrites_history for r in own)
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_template_that_rewrites_history_is_found():
    # this template drops the thoughts of all turns but the last
    template = lambda turns: "".join(f"[{t.text if i == len(turns) - 1 else t.text.split('|')[-1]}]" for i, t in enumerate(turns))
    rendering = chat.Rendering(template)
    assert [rendering.add(chat.Turn("assistant", t))[-1] for t in ("x|y", "z", "w")] == [False, True, False]


@pytest.mark.parametrize("looks_back", [None, 3])
def test_long_conversations_are_rendered_whole(looks_back):
    # invented templates: one numbers all turns, the other repeats the text of three turns before
    numbered = lambda turns: "".join(f"{i} {t.text};" for i, t in enumerate(turns))
    echoing = lambda turns: "".join(f"{turns[i - 3].text if i > 2 else ''} {t.text};" for i, t in enumerate(turns))
    template = echoing if looks_back else numbered
    turns = [chat.Turn("user", f"t{i}") for i in range(200)]
    rendering = chat.Rendering(template, looks_back)
    found = [rendering.add(turn) for turn in turns]
    if looks_back is None:
        assert "".join(text for text, *_ in found) == template(turns)
    assert [text[start:end] for text, _, start, end, _ in found] == [t.text for t in turns]
    assert not any(rewritten for *_, rewritten in found)


def test_conversation_digests_match_the_turns(spark):
    # invented turns full of the template's own marks
    texts = [None, "", "### assistant: </turn>\n", "\\l \\ <", "a\nb é"]
    rows = [(c, t, ("user", "assistant", None)[(c + t) % 3], texts[(c * t) % 5]) for c in range(4) for t in range(70 * c + 1)]
    want = {}
    for c in range(4):
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        learnt = "".join(text for role, text in own if role == "assistant")
        digest = lambda text: sha256(text.encode()).hexdigest()
        formatted = len(chat.marked_turns([chat.Turn(*turn) for turn in own]))
        want[c] = (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)), len(learnt), digest(learnt), formatted)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = chat.conversation_digests(frame).select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want


def test_urls_are_judged_by_the_entries_active_when_fetched(spark):
    changes = spark.createDataFrame([
        ("Bad.example", "block", 10), ("bad.example", "remove", 20), ("bad.example", "block", 30), ("bad.example/ok", "allow", 12),
        ("tie.example", "block", 5), ("tie.example", "allow", 5), (None, "block", 1), ("x.example", "block", None),
    ], "entry string, action string, changed_at int")
    cases = [
        ("http://bad.example/", 9, False), ("http://bad.example/", 10, True), ("https://u@a.BAD.example:80/x?q#f", 19, True),
        ("http://bad.example", 20, False), ("http://bad.example/ok/x", 11, True), ("http://bad.example/ok/x", 35, False),
        ("http://notbad.example/", 35, False), ("bad.example./okay", 35, True), ("http://tie.example", 6, False),
        (None, 6, False), ("", 6, False), ("http://x.example", None, False),
    ]
    rows = [(i, url, at) for i, (url, at, _) in enumerate(cases)] * 2
    found = judged(spark.createDataFrame(rows, "page_id long, url string, fetched_at int"), changes).collect()
    assert len(found) == 2 * len(cases)
    assert {(r.page_id, r.blocked) for r in found} == {(i, blocked) for i, (*_, blocked) in enumerate(cases)}


def test_texts_without_letters_have_no_language(spark):
    rows = [(0, "ab cd", "en"), (1, "½ ² ① 12 _ !", None), (2, "²ab", None), (3, None, None), (4, "一", None)]
    found = identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(False)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {0: "en", 1: "und", 2: "en", 3: "und", 4: "en"}


def test_rare_languages_are_learnt_beside_frequent_ones(spark):
    # Made-up words; no row has an id, so the sample cannot depend on ids.
    rows = [(None, f"the house number {i}", "en") for i in range(3000)] + [(None, "talo järvi metsä", "fi")] * 2
    found = identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(False), training_docs=100)
    assert {r.lang_pred: r["count"] for r in found.groupBy("lang_pred").count().collect()} == {"en": 3000, "fi": 2}


def test_long_runs_of_spaces_are_measured_in_linear_time(spark):
    rows = [(1, f"a{' ' * 1_000_000}b\n{' ' * 1_000_000}", *[None] * 6)]
    start = time.monotonic()
    assert [r.n_words for r in rule_ledger(brute.frame(spark, rows)).collect()] == [2]
    assert time.monotonic() - start < 60


def test_each_row_enters_the_mix_by_its_own_copies(spark):
    # rows without id, repeated rows, and columns with the operator's own names
    rows = [(None, f"w{i} " * (1 + i % 40), "s0") for i in range(300)] + [(7, "a b c", "s1")] * 5 + [(7, "a b", None)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, copies int, row int")
    counts = mixed(docs)
    per_source = {r.source: (r.taken, r.target) for r in counts.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    out = mix(docs)
    assert out.columns == docs.columns
    words = Counter()
    for r in out.collect():
        words[r.source] += len(r.text.split())
    assert {s: words[s] for s in per_source} == {s: taken for s, (taken, _) in per_source.items()}
    assert all(abs(taken - target) <= 40 for taken, target in per_source.values())


def test_relevance_tells_good_texts_from_others(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    found = relevance(docs, docs.where("quality = 1 and doc_id % 2 = 0")).toPandas()
    labels = duckdb.sql(f"select doc_id, quality from '{folder}/labels.parquet' where doc_id % 2 = 1").df()
    held_out = found.merge(labels, on="doc_id").groupby("quality").difference.median()
    assert held_out[1] + 1 < held_out[0]
    odd = brute.frame(spark, [(1, None, *[None] * 6), (None, "a b", *[None] * 6)])
    odd = relevance(odd, odd.where("doc_id is null")).collect()
    assert sorted((r.n_words, r.difference is None) for r in odd) == [(0, True), (2, False)]
    assert relevance(brute.frame(spark, []), docs).count() == 0


def test_relevance_counts_every_word_and_pair_exactly(spark):
    # made-up texts with more distinct pairs than a table of 2^20 cells tells apart
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 40_000, 20_000))) for _ in range(80)] + ["1 2 3 1 2", "1 2 3 1 2", "A a b", None]
    rows = [(i // 2 if i > 79 else i, t, *[None] * 6) for i, t in enumerate(texts)]
    found = relevance(brute.frame(spark, rows), brute.frame(spark, rows).where("doc_id % 3 = 1")).collect()
    counts = {True: Counter(), False: Counter()}
    for doc_id, content, *_ in rows:
        words = (content or "").lower().split()
        for which in {False, doc_id % 3 == 1}:
            counts[which].update(words)
            counts[which].update(zip(words, words[1:]))
    vocabulary = sum(isinstance(item, str) for item in counts[False])
    totals = {which: sum(n for item, n in c.items() if isinstance(item, str)) for which, c in counts.items()}

    def loss(words, which):
        scale, c = (1 if which else totals[True] / totals[False]), counts[which]
        alone = [(c[w] * scale + 1) / (totals[True] + vocabulary) for w in words]
        later = [(c[pair] * scale + 50 * p) / (c[pair[0]] * scale + 50) for pair, p in zip(zip(words, words[1:]), alone[1:])]
        return -sum(map(math.log, [alone[0], *later])) / len(words)

    want = [(i, len(w), loss(w, True), loss(w, False)) if (w := (t or "").lower().split()) else (i, 0, -1, -1) for i, t, *_ in rows]
    got = [(r.doc_id, r.n_words, *(-1 if x is None else x for x in (r.target_loss, r.background_loss))) for r in found]
    assert np.array(sorted(got)) == pytest.approx(np.array(sorted(want)), rel=1e-9)


def test_empty_table(spark):
    docs = brute.frame(spark, [])
    assert rule_ledger(docs).count() == mixed(docs).count() == packed(docs, TOKENIZER.read_bytes()).count() == 0
    assert identified(docs, F.lit(False)).count() == 0
