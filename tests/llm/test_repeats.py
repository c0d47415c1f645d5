"""Removal of repeated strings against a plain search for them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sensorium.llm import repeats
from sensorium.llm.repeats import remove_repeated_strings

SCHEMA = "doc_id BIGINT, text STRING, id STRING, copy STRING, ranges STRING"


def plain_removal(rows, size=100):
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - size + 1):
            string = data[at:at + size]
            if string in seen:
                gone[at:at + size] = True
            seen.add(string)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        found[doc_id] = (len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return found


def texts(rnd: random.Random):
    """Made-up texts with copies, near copies, shared passages and runs of one character."""
    def words(n):
        return " ".join("".join(rnd.choices("abcdeé", k=rnd.randint(1, 7))) for _ in range(n))

    passages = [words(40) for _ in range(5)] + ["x" * 130, "ab" * 80, "é" * 70]
    whole = words(300)
    for _ in range(40):
        yield words(rnd.randint(0, 60)) + rnd.choice(passages) + words(rnd.randint(0, 60)) + rnd.choice(passages)[:rnd.randint(80, 200)]
    for _ in range(15):
        at = rnd.randint(0, len(whole) - 1)
        yield whole[:at] + rnd.choice(["", "!", words(2)]) + whole[at + rnd.randint(0, 9):]
    yield from [whole, whole, "", "short", "z" * 99, "z" * 100, "z" * 101, "q" * 5000, None]


@pytest.mark.parametrize("seed", [1, 2])
def test_removal_equals_a_plain_search(spark, seed):
    rnd = random.Random(seed)
    found = list(texts(rnd))
    rnd.shuffle(found)
    rows = [*enumerate(found), (None, found[3])]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in remove_repeated_strings(docs).collect()}
    assert got == plain_removal(rows)


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "a" * 30 + "b" * 100), (1, "a" * 30 + "b" * 100), (1, "c" * 120), (2, "b" * 100)]
    got = remove_repeated_strings(spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA).repartition(3)).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in got) == [(1, 1), (1, 130), (1, 130), (2, 0)]
    assert remove_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("most", repeats.UNITS)
def test_units_cover_all_strings_once(monkeypatch, most):
    data = np.frombuffer(random.Random(3).randbytes(3000), dtype=np.uint8)
    asked = np.arange(3000) <= 2900
    whole = repeats.units(data, asked, most)
    starts = [i for _, _, _, a, b in whole.T.tolist() for i in range(a, b - repeats.SIZE + 1)]
    assert starts == list(range(2901)) and (whole[4] - whole[3]).max() <= repeats.SIZE + most - 1
    monkeypatch.setattr(repeats, "BLOCK", 64)
    cut = repeats.units(data, asked, most)
    assert np.array_equal(cut, whole) if most == 1 else set(cut[0].tolist()) == set(whole[0].tolist())
