"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from sensorium.llm import phrases
from sensorium.llm.phrases import collocations

SCHEMA = "doc_id BIGINT, lang STRING, text STRING, phrase STRING, n STRING"


def plain_collocations(rows, least, limit):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        best = []
        for words, a in f.items():
            if len(words) == 1 or a < least:
                continue
            longer = [n for w, n in f.items() if len(w) > len(words) and n >= least
                      and any(w[i:i + len(words)] == words for i in range(len(w)))]
            if any(100 * n >= 50 * a for n in longer):
                continue
            cuts = [(10 ** 6 * a * a // (f[words[:k]] * f[words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            best.append((-score, -a, " ".join(words).encode(), f[words[:k]], f[words[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(best)[:limit])]
    return sorted(found)


def texts(seed: int, n: int):
    rnd = random.Random(seed)
    words = ["the", "The", "of", "Éa", "ea", "x\xa0y", "new", "york", "city", "los", "angeles", "#", "a\x1cb"]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", "\n", "\r\n", "! ", " , ", "\x0b"]
    for i in range(n):
        text = "".join(rnd.choice([*words, "new york city", "los angeles"]) + rnd.choice(ends) for _ in range(rnd.randint(0, 60)))
        yield i, rnd.choice(["en", "en", "de", None]), text


def test_collocations_equal_plain_counting(spark):
    rows = [*texts(3, 300), (900, "en", None), (901, None, ""), (5, "fr", "one two " * 20), (5, "fr", "one two " * 20)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in collocations(docs, least=10, limit=40).collect()]
    assert sorted(got) == plain_collocations(rows, 10, 40) and len(got) > 60


@pytest.mark.parametrize("length", [1, 2, 3])
def test_tries_that_burst_and_spill_count_right(monkeypatch, length):
    monkeypatch.setattr(phrases, "BURST", 4)
    rnd, want, got = random.Random(length), Counter(), Counter()
    trie = phrases.HatTrie(length, None, frozenset([b"w1", b"w2"]))
    for _ in range(60):
        words = [rnd.choice([phrases.BREAK, *(f"w{int(rnd.paretovariate(0.4)) % 300}".encode() for _ in range(9))]) for _ in range(50)]
        want.update(w for i in range(51 - length) if phrases.BREAK not in (w := tuple(words[i:i + length])))
        trie.add(words)
        assert trie.size == sum(map(len, trie.tables)) and trie.starts == sorted(trie.starts)
        if rnd.random() < 0.2 or len(want) and _ == 59:
            for run in trie.runs().to_pylist():
                lines = run["rests"].encode().split(b"\n")
                assert lines == sorted(lines)
                got.update({(run["first"].encode(), *rest.split()): n for rest, n in zip(lines, run["counts"], strict=True)})
    assert got == want


def test_products_beyond_64_bits_are_exact(spark):
    counts = spark.createDataFrame([("en", "a", 3 * 10 ** 12 + 1), ("en", "b", 2 * 10 ** 12 + 7)], "lang STRING, phrase STRING, n BIGINT")
    pair = spark.createDataFrame([("en", "a b", 10 ** 12 + 3)], "lang STRING, phrase STRING, a BIGINT")
    score = 10 ** 6 * (10 ** 12 + 3) ** 2 // ((3 * 10 ** 12 + 1) * (2 * 10 ** 12 + 7))
    assert phrases.scored(pair, counts).first().score == score


def test_no_texts_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, "en", None, "x", "y")], SCHEMA)).count() == 0
