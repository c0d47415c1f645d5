"""Line dedup and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from sensorium.llm.components import connected_components
from sensorium.llm.golay import near_patterns
from sensorium.llm.line_dedup import remove_repeated_lines, shorten_documents
from sensorium.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, segment_keys

DOCS = "doc_id BIGINT, text STRING, _row STRING, key STRING"
PASSAGE = "One two three four. Five six seven eight. Nine ten eleven twelve."


def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


def test_line_dedup_equals_brute_force(spark):
    rnd = random.Random(4)
    lines = [" ".join(rnd.choices("alpha beta gamma delta epsilon".split(), k=5)) for _ in range(12)]
    rows = [(i, "".join(rnd.choice(lines) + rnd.choice([". ", "\n", "! "]) for _ in range(rnd.randint(0, 12)))) for i in range(120)]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs(spark, rows)).collect()}
    seen = set()
    for i, text in rows:
        cut = re.split(r"(?<=\n)|(?<=[.!?] )", text)
        gone = set()
        for k in range(len(cut) - 2):
            window = "".join(cut[k:k + 3])
            if window.strip():
                gone |= {k, k + 1, k + 2} if window.strip(" ") in seen else set()
                seen.add(window.strip(" "))
        assert got[i] == ("".join(x for k, x in enumerate(cut) if k not in gone), len(gone))


def test_line_dedup_odd_rows(spark):
    rows = [(1, f"Start here now. {PASSAGE}\nEnd"), (2, f"{PASSAGE}\nNew end."), (2, f"{PASSAGE}\nNew end."),
            (2, "Other text"), (3, None), (4, ""), (None, None), (None, "x")]
    got = sorted(((r.doc_id or 0, r.text, r.key) for r in shorten_documents(docs(spark, rows)).collect()), key=str)
    want = [(0, None, "y"), (0, "x", "y"), (1, rows[0][1], "y"), (2, "New end.", "y"), (2, "New end.", "y"),
            (2, "Other text", "y"), (3, None, "y"), (4, "", "y")]
    assert got == sorted(want, key=str)
    assert shorten_documents(docs(spark, [])).count() == 0


def plain_fingerprint(text: str) -> int:
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in ("", " \n", "One", "one TWO", "a b c", "a b c d É é\x0be f a b c", "x " * 300):
        assert fingerprint(text, 3) % 2 ** 64 == plain_fingerprint(text)


def test_golay_keys_meet_within_three_bits():
    assert near_patterns()[1].min() == 1 and near_patterns()[1].max() == 6
    rnd = np.random.default_rng(1)
    left = rnd.integers(-2 ** 63, 2 ** 63 - 1, 5000)
    right = left.copy()
    for _ in range(3):
        right ^= np.left_shift(np.int64(1), rnd.integers(0, 64, len(left)))
    keys = [set(zip(*(x.tolist() for x in segment_keys(v, p)), strict=True)) for v, p in ((left, False), (right, True))]
    assert len({at for at, _ in keys[0] & keys[1]}) == len(left)


def test_near_duplicate_groups_equal_brute_force(spark):
    rnd = random.Random(2)
    texts = []
    for _ in range(40):
        words = [rnd.choice("abcdefgh") * rnd.randint(1, 4) for _ in range(rnd.choice([2, 60, 200]))]
        texts += [" ".join(words[:-1] + [rnd.choice(words)]) for _ in range(rnd.randint(1, 4))]
    rows = [*enumerate(texts), (900, None), (901, ""), (None, ""), (0, texts[0])]
    got = near_duplicates(docs(spark, rows)).collect()
    prints = {i: plain_fingerprint(t or "") for i, t in rows if i is not None}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] > group[b]:
                    group[a], changed = group[b], True
    assert len(got) == len(rows)
    for r in got:
        assert (r.component_id, int(r.fingerprint, 16)) == ((900, 0) if r.doc_id is None else (group[r.doc_id], prints[r.doc_id]))
    kept = [r.doc_id for r in keep_one_of_each(docs(spark, rows)).collect()]
    assert sorted(kept) == sorted([*set(group.values()), 0])  # the repeated row of document 0 stays with it
    assert near_duplicates(docs(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 1)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()}
    assert got == {**dict.fromkeys(range(101, 141), 100), **dict.fromkeys(range(200, 260), 7)}


def test_near_duplicates_broadcast_nothing(spark):
    """What is broadcast passes through the driver."""
    texts = spark.createDataFrame([(i, f"a text about the number {i // 2}") for i in range(20)], "doc_id BIGINT, text STRING")
    for found in (near_duplicates(texts), keep_one_of_each(texts)):
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
