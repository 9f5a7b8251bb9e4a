"""Plain versions of the corpus operators for small inputs, and made-up documents to compare on."""

import random
import re
from collections import Counter
from hashlib import sha256

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, digest string, node long, words string"


def documents() -> list[tuple]:
    """Invented texts: nulls, blanks, repeated rows, edited copies, runs of one word, a very long text."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(900)] + ["É#", "a"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base = [text(n) for n in (4, 30, 60, 150, 150, 400)]
    texts = [None, "", " \n\t ", "One", "a " * 70, "a b " * 40, text(30_000), *base]
    for _ in range(90):
        copy = rng.choice(base).split(" ")
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(rng.choice([" ", "\n", "  "]).join(copy) + rng.choice(["", " " + text(25)]))
    texts += [t.upper() for t in texts[8:14]]
    sources = ["news", "web", None, "books"]
    # columns that clash with names the operators use themselves
    rows = [(i, t, "en", sources[i % 4], len(t or ""), "x", 1, "y") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def repeated_passages(rows, window=20) -> dict:
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i : i + window])
            if passage in seen:
                gone.update(range(i, i + window))
            seen.add(passage)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def near_copies(rows) -> dict:
    sets = {}
    for doc_id, text, *_ in rows:
        w = WORD.findall(lowered(text))
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def exact_copies(rows) -> dict:
    groups: dict = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(sha256(lowered(text).encode()).hexdigest(), []).append(doc_id)
    return {i: (max(ids), len(ids), i == max(ids), digest) for digest, ids in groups.items() for i in ids}


def quality(text: str | None) -> tuple:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
