"""Phrases against a plain count of all of them."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from churnlab.llm import collocations

ROWS = "doc_id long, text string, lang string, n long, phrase string"


def plain_counts(rows, longest=4):
    found = Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            found[lang or "und", ""] += len(words)
            for size in range(1, longest + 1):
                found.update((lang or "und", " ".join(words[i:i + size])) for i in range(len(words) - size + 1))
    return found


def plain_collocations(rows, least, top):
    f = plain_counts(rows)
    out = []
    for lang in sorted({x for x, _ in f}):
        own = {p: n for (x, p), n in f.items() if x == lang and p}
        kept = []
        for phrase, a in own.items():
            words = phrase.split(" ")
            if len(words) < 2 or a < least:
                continue
            around = [n for p, n in own.items() if n >= least and len(p.split(" ")) > len(words) and f" {phrase} " in f" {p} "]
            if any(100 * n >= 80 * a for n in around):
                continue
            cuts = []
            for k in range(1, len(words)):
                left, right = own[" ".join(words[:k])], own[" ".join(words[k:])]
                cuts.append((2_000_000 * a // (left + right), k, left, right))
            score, _, left, right = min(cuts)
            kept.append((-score, -a, phrase.encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, f[lang, ""], -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return out


def made_up(n: int, seed: int = 5):
    """Texts made up from few words, so that many phrases are frequent, with odd rows among them."""
    rng = random.Random(seed)
    words = ["New", "york", "CITY", "of", "the", "é", "naïve", "x y", "a", "b", "c"]
    marks = [" ", " ", "  ", "\t", " ", ", ", ".", "\n", "\r\n", "; "]
    text = lambda: "".join(rng.choice(words[:rng.choice([3, 11])]) + rng.choice(marks) for _ in range(rng.randint(0, 40)))
    rows = [(i, text(), rng.choice(["en", "en", "de", None]), 1, "p") for i in range(n)]
    return rows + rows[:20] + [(None, None, "en", None, None), (1, "", "fr", 1, ""), (2, " .,\n", None, 1, ""), (3, "New York city of " * 3000, "en", 1, "")]


@pytest.mark.parametrize("least, top", [(5, 40), (12, 2000)])
def test_phrases_match_a_plain_count(spark, least, top):
    rows = made_up(300)
    got = sorted(map(tuple, collocations.collocations(spark.createDataFrame(rows, ROWS), least=least, top=top).collect()))
    assert got == plain_collocations(rows, least, top)


def test_phrases_that_the_sample_missed_are_found(spark, monkeypatch):
    """Without any sample, the first pass finds frequent words, and the second all phrases with them."""
    monkeypatch.setattr(collocations, "SAMPLE", 0.0)
    rows = made_up(200, 6)
    found = {(r.lang, r.phrase): r.n for r in collocations.frequent_phrases(spark.createDataFrame(rows, ROWS), least=10).collect()}
    want = {k: n for k, n in plain_counts(rows).items() if n >= 10 or not k[1] and n}
    assert found == want


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], ROWS)).count() == 0
