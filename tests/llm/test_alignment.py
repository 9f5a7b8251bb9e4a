import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlestack.llm.alignment import aligned, default_piece_model, link_quality, shared_ends
from candlestack.llm.packing import default_tokenizer
from tests.llm import brute

FOLDER = Path(os.environ["TOKENIZER_DIR"])


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)))
def test_shared_ends_are_all_common_values(a, b):
    a, b = (np.array(sorted({*s, 61})) for s in (a, b))
    assert a[shared_ends(a, b)].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def plain_alignment(rows):
    """Groups of every text, by stepping through both token lists byte by byte."""
    byte_level = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        a = byte_level.encode(f" {text}", add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        groups = []
        if text and all(b"".join(t for _, t in side) == f" {text}".encode() for side in (a, b)):
            ends = [{int(e) for e in np.cumsum([len(t) for _, t in side])} for side in (a, b)]
            group, at, both = ([], []), [0, 0], ends[0] & ends[1]
            for end in sorted(ends[0] | ends[1]):
                for k, side in enumerate((a, b)):
                    if end in ends[k]:
                        group[k].append(side[at[k]][0])
                        at[k] += 1
                if end in both:
                    groups.append(group)
                    group = ([], [])
        out.append((doc_id, groups))
    return out


def odd_documents():
    texts = ["<|endoftext|> <s> </s> <unk> <0x0A>", "▁ a▁b", "\x00\x01 \r\n\t", "\U0001f600مرحبا Ａ", "  two  spaces ", "a" * 5000, " ", "it's 1234567"]
    return brute.documents() + [(1000 + i, t, *[None] * 6) for i, t in enumerate(texts)] + [(None, "no id", *[None] * 6), (1000, texts[0], *[None] * 6)]


def test_groups_and_link_counts_match_a_plain_walk(spark):
    rows = odd_documents()
    plain = plain_alignment(rows)
    links = Counter((a[-1], b[-1]) for _, groups in plain for a, b in groups)
    best = {}
    for (a, b), n in links.items():
        best[b] = max(n, best.get(b, 0))
    expected = Counter()
    for doc_id, groups in plain:
        counts = [(links[a[-1], b[-1]], b[-1]) for a, b in groups]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        expected[
            doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
            sha256(written.encode()).hexdigest() if groups else "", sum(n == best[b] for n, b in counts), sum(n for n, _ in counts),
        ] += 1
    tokenizers = default_tokenizer(), default_piece_model()
    assert Counter(map(tuple, link_quality(brute.frame(spark, rows), *tokenizers).collect())) == expected
    for r in aligned(brute.frame(spark, rows), *tokenizers).where("doc_id >= 1000").collect():
        a, b = iter(r.a_ids), iter(r.b_ids)
        groups = [([next(a) for _ in range(i)], [next(b) for _ in range(j)]) for i, j in zip(r.a_sizes, r.b_sizes)]
        assert groups == dict(plain)[r.doc_id]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_nothing_to_align(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = link_quality(docs, default_tokenizer(), default_piece_model()).collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0, 0, 0, "", 0, 0)] * len(texts)
