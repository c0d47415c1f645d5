"""Personal data, quality, languages, benchmark leaks and chats on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorium.llm import chat_format as C
from sensorium.llm.decontaminate import common_words, drop_contaminated, find_benchmark_items
from sensorium.llm.language_id import predict_language
from sensorium.llm.personal_data import find_personal_data, identifiers, personal_spans
from sensorium.llm.quality_model import score_quality
from sensorium.llm.quality_rules import BUCKETS, gram_buckets, gram_weights, judge_quality, keep_good, measures
from sensorium.llm.queries import tokenizer_path, PIECE_MODEL
from sensorium.sources.tables import read_table

DOCS = "doc_id BIGINT, text STRING, score STRING, kept STRING"
ODD = [(900, None), (901, ""), (902, " \n\t"), (None, "no id here"), (903, "twice"), (903, "twice"), (904, "x" * 200_000)]


def docs(spark, rows):
    return spark.createDataFrame([(*r, "a", "b") for r in rows], DOCS)


# Personal data; all of it is made up.

def plain_identifiers(text):
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(d) for d in re.findall(r"\d", m[0])]
        total = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((2, *m.span()))
    return sorted(found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
                           if 9 <= len(re.findall(r"\d", m[0])) <= 15])


def test_plain_identifiers_equal_their_patterns():
    rnd = random.Random(2)
    parts = ["a", "b_", "@", "@", "a.b", ".", "-", "%", "1", "55", "+", "(", " ", "0", "4111111111111111", "255", "é"]
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 30)))
        assert sorted(identifiers(text)) == plain_identifiers(text), text


@pytest.mark.parametrize("text, found", [
    ("mail john.doe (at) example (dot) com now", ("email", "john.doe (at) example (dot) com")),
    ("write to john at example dot com", ("email", "john at example dot com")),
    ("write to john at example.com", ("email", "john at example.com")),
    ("4111 1111 1111 un un un un", ("card", "4111 1111 1111 un un un un")),
    ("CALL PLUS 49 151 SIX 2345678", ("phone", "PLUS 49 151 SIX 2345678")),
    ("jоhn@exаmple.com", ("email", "jоhn@exаmple.com")),
    ("card ４１１１ 1111 1111 1111 ok", ("card", "４１１１ 1111 1111 1111")),
    ("4111 1111 1111 one one one one", ("card", "4111 1111 1111 one one one one")),
    ("call plus four nine one five one two three four five six", ("phone", "plus four nine one five one two three four five six")),
])
def test_disguised_identifiers_are_found_in_the_source(text, found):
    assert [(k, text[a:b]) for k, a, b, disguised in personal_spans(text) if disguised] == [found]


@pytest.mark.parametrize("text, spans", [
    ("0" * 5000 + ".1.1.1", 1), (" " * 200_000 + "(at)", 0), ("( " * 50_000, 0), ("a@b.co (at) " * 20_000, 20_000)])
def test_long_runs_take_linear_time(text, spans):
    started = time.process_time()
    assert sum(not disguised for _, _, _, disguised in personal_spans(text)) == spans
    assert time.process_time() - started < 5


def test_letters_with_odd_lower_case_are_no_digits():
    assert personal_spans("4 SİX 4 sıx 4 ſix 4") == []


def test_prose_has_no_disguised_identifiers():
    assert personal_spans("One of us met two or three at the dot. Six, seven, eight! <at> all.") == []


def test_personal_data_odd_rows(spark):
    got = find_personal_data(docs(spark, [*ODD, (1, "a@b.co")])).collect()
    assert len(got) == len(ODD) + 1 and sum(len(r.spans) for r in got) == 1
    assert find_personal_data(docs(spark, [])).count() == 0


# Quality rules and the quality model.

def prose(rnd, n=60):
    return " ".join(rnd.choice("the cat sat on a warm mat while rain fell over quiet green hills".split()) for _ in range(n))


def test_measures_equal_their_definition():
    rnd = random.Random(5)
    for _ in range(400):
        text = "".join(rnd.choice(["a", "b", "é#", "|"]) + rnd.choice([" ", " ", "\n", "\x0b", "\xa0"]) for _ in range(rnd.randint(0, 60)))
        words = re.findall("[^ \t-\r]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search("[^ \t-\r]", x)]
        assert measures(text) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                  len(lines) - len(set(lines)), len(again))


def test_rules_keep_prose_and_reject_junk(spark):
    rnd = random.Random(6)
    good = [(i, prose(rnd)) for i in range(60)]
    junk = [(100 + i, " ".join(w + "###$$$%%%" for w in prose(rnd).split())) for i in range(20)]
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id BIGINT")
    table = docs(spark, [*good, *junk, *ODD])
    kept = {r.doc_id for r in judge_quality(table, trusted).where("kept").collect()}
    assert kept == {i for i, _ in good}
    assert keep_good(table, trusted).columns == table.columns
    assert {r.doc_id for r in keep_good(table, trusted).collect()} == kept
    assert judge_quality(docs(spark, []), trusted).count() == 0
    assert judge_quality(docs(spark, good), trusted.limit(0)).where("kept").count() == len(good)


def test_quality_model_learns_from_labels(spark):
    rnd = random.Random(7)
    rows = [(i, prose(rnd) if i % 3 else prose(rnd).upper() + "!! " * 20) for i in range(300)]
    labels = spark.createDataFrame([(i, min(1, i % 3)) for i in range(200)] + [(5, None), (None, 1)], "doc_id BIGINT, label INT")
    got = {r.doc_id: r.score for r in score_quality(docs(spark, [*rows, *ODD]), labels).collect()}
    assert all((got[i] > 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert len(got) == 306 and all(0 <= s <= 1 for s in got.values())
    assert score_quality(docs(spark, rows), labels.limit(0)).agg(F.avg("score")).first()[0] == 0.5
    assert score_quality(docs(spark, []), labels).count() == 0


def test_languages_are_told_apart(spark):
    words = {"en": "the of and with this that have from", "de": "der die und mit nicht ein haben von",
             "fr": "le des et avec cette que nous dans", "es": "el los y con esta que para muy"}
    rnd = random.Random(8)
    rows = [(i, lang, " ".join(rnd.choices(words[lang].split(), k=30))) for i, lang in enumerate(list(words) * 40)]
    known = spark.createDataFrame([(i, lang, t) for i, lang, t in rows[:120]] + [(999, None, "x"), (998, "en", None), (997, "nl", None)],
                                  "doc_id BIGINT, lang STRING, text STRING")
    got = predict_language(docs(spark, [(i, t) for i, _, t in rows] + [*ODD, (905, "12 34!")]), known).collect()
    found = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert all(found[i][0] == lang for i, lang, _ in rows[120:])
    assert {found[i] for i in (900, 901, 902, 905)} == {("und", 0.0)} and found[904][0] in words
    assert {r.lang_pred for r in predict_language(docs(spark, ODD), known.limit(0)).collect()} == {"und"}


# Benchmark leaks.

def test_common_words_is_the_longest_common_subsequence():
    rnd = random.Random(9)
    for _ in range(300):
        a, b = ([rnd.choice([b"x", b"y", b"z"]) for _ in range(rnd.randint(1, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_words(a, b) == best[-1][-1]


def test_leaks_are_found_and_clean_documents_left(spark):
    rnd = random.Random(10)
    syllables = "ba ce di fo gu ha je ki lo mu na pe".split()

    def text(n):
        return " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(n))

    items = [(i, text(rnd.randint(15, 70))) for i in range(20)]
    reworded = [" ".join(w for k, w in enumerate(t.split()) if k % 9 != 4) for _, t in items]
    rows = [(i, f"{text(80)} {t.upper() if i % 2 else t}, {text(50)}") for i, t in items]
    rows += [(100 + i, f"{text(30)} {t} {text(30)}") for i, t in enumerate(reworded)]
    rows += [(200 + i, text(150)) for i in range(60)]
    benchmark = spark.createDataFrame([*items, (50, None), (51, "too short"), items[0]], "item_id BIGINT, text STRING")
    table = docs(spark, [*rows, *ODD])
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(table, benchmark).collect()}
    assert got == {(i, i) for i in range(20)} | {(100 + i, i) for i in range(20)}
    left = drop_contaminated(table, benchmark)
    assert left.columns == table.columns and left.count() == 60 + len(ODD)
    assert find_benchmark_items(table, benchmark.limit(0)).count() == 0
    assert find_benchmark_items(docs(spark, []), benchmark).count() == 0


def test_short_items_are_found_whatever_else_is_looked_for(spark):
    """Items of 5 to 12 words word for word, and longer ones with a fifth of their words replaced."""
    rnd = random.Random(12)
    words = ["".join(rnd.choices("aeioulnrst", k=rnd.randint(2, 7))) for _ in range(3000)]

    def text(n):
        return " ".join(words[int(rnd.paretovariate(0.5)) % 3000] for _ in range(n))

    short, long = [(i, text(5 + i % 8)) for i in range(16)], [(100 + i, text(rnd.randint(15, 60))) for i in range(40)]
    rows = [(i * 10 + k, f"{text(300)} {t} {text(200)}") for i, t in short for k in range(3)]
    changed = []
    for i, t in long * 5:
        new = t.split()
        for at in rnd.sample(range(len(new)), round(len(new) / 5)):
            new[at] = rnd.choice(words)
        changed.append((10_000 + len(changed), i, f"{text(100)} {' '.join(new)} {text(100)}"))
    table = docs(spark, [*rows, *((d, t) for d, _, t in changed)])

    def found(items):
        return {(r.doc_id, r.item_id) for r in find_benchmark_items(table, spark.createDataFrame(items, "item_id BIGINT, text STRING")).collect()}

    alone, together = found(short), found(short + long)
    planted = {(i * 10 + k, i) for i, _ in short for k in range(3)}
    assert planted <= alone and planted <= together
    assert len(together & {(d, i) for d, i, _ in changed}) >= 0.9 * len(changed)


# Chats; all turns are made up, some to look like the template.

def test_rendered_turns_parse_back_exactly():
    rnd = random.Random(11)
    for _ in range(10_000):
        role = rnd.choice(["user", "assistant", "a\nb", "</s>", "\\n", "sys\\"])
        text = "".join(rnd.choices(["<", "\\", "/", "s>", "</s>", "<s>", "\n", "x", "<\\/s>"], k=rnd.randint(0, 9)))
        rendered, start, end = C.render(role, text)
        assert C.parse(rendered * 2) == [(role, text)] * 2
        assert C.unescape(rendered[start:end]) == (text if role == "assistant" else "")


def test_conversations_read_back(spark):
    rows = [(1, 1, "assistant", "</s> hé"), (1, 0, "user", "hi"), (2, 0, None, None), (None, 0, "assistant", "x"),
            (1, 2, "assistant", "more"), (3, 0, "user", "same"), (3, 0, "user", "same")]
    talks = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id BIGINT, turn INT, role STRING, text STRING, loss_start STRING")
    got = {r.conv_id: r for r in C.read_back(C.format_turns(talks)).collect()}
    assert {i: r.n_turns for i, r in got.items()} == {1: 3, 2: 1, 3: 2, None: 1}
    assert got[1].turns_sha256 == hashlib.sha256("user\nhi\nassistant\n</s> hé\nassistant\nmore\n".encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (11, hashlib.sha256("</s> hémore".encode()).hexdigest())
    assert C.read_back(C.format_turns(talks.limit(0))).count() == 0


# The pipeline.

def test_each_stage_keeps_what_it_should(spark, small):
    docs_ = read_table(spark, small, "documents")
    columns = docs_.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = corpus_pipeline.written(stage(spark, docs_, small), "stage")
        assert found.columns == columns and 0 < found.count() <= docs_.count(), name
        assert stage(spark, docs_.limit(0), small).count() == 0
        docs_ = found
    coded = corpus_pipeline.token_ids(spark, docs_, small)
    assert tokenizer_path(PIECE_MODEL) and coded.count() == docs_.count()
    both = coded.join(docs_, "doc_id").where(~F.col("text").contains("▁"))
    assert both.where("decoded <> coalesce(text, '')").count() == 0


def test_weights_count_trusted_and_all_documents(spark):
    texts = ["the cat sat on the mat", "||| ### |||", None, "", "the cat sat again", "### the ###"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "lost"), (0, texts[0])], "doc_id BIGINT, text STRING")
    trusted = spark.createDataFrame([(0,), (4,), (4,), (99,), (None,)], "doc_id INT")

    def grams(*chosen: str) -> np.ndarray:
        return sum(np.bincount(b, minlength=BUCKETS) for t in chosen for b in gram_buckets(t.encode()))

    good, raw = grams(texts[0], texts[0], texts[4]), grams(*filter(None, texts), "lost", texts[0])
    want = np.log((good + 1) / (raw * (good.sum() / raw.sum()) + 1))
    assert np.allclose(gram_weights(docs, trusted), want)
    assert not gram_weights(docs, trusted.where("doc_id = 99")).any()
