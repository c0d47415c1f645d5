"""Token ids and counts against the libraries that define them."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
import sentencepiece
import tokenizers

from sensorium.llm.merging import PairTable, merge
from sensorium.llm.piece_codec import PieceCodec, encode_decode
from sensorium.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from sensorium.llm.token_counts import TokenCounter, count_tokens

# Made-up fragments: control strings, rare characters, runs and odd spaces.
FRAGMENTS = ["a", "b", " ", "  ", "\n", "\t", "é", "é", "<s>", "</s>", "<unk>", "<0x0A>", "▁", "<|endoftext|>",
             "'s", "'re", "12", "½", "漢", "🎉", "​", "\xa0", "the", " then", "ing", "...", "--", "aaaa", "\r\n", "\x00", "ﬁ"]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rnd = random.Random(1)
    odd = ["".join(rnd.choices(FRAGMENTS, k=rnd.randint(0, 40))) for _ in range(1500)]
    return [*odd, "", "a" * 3001, " " * 999, "the" * 2000, "word " * 5000]


def test_ids_and_decoded_texts_equal_the_library(texts):
    model = tokenizer_path(PIECE_MODEL)
    library, codec = sentencepiece.SentencePieceProcessor(model_file=model), PieceCodec(model)
    want = library.encode(texts)
    ids = codec.encode(texts)
    assert [i.tolist() for i in ids] == want
    assert [codec.decode(i) for i in ids] == library.decode(want)


def test_counts_equal_the_library(texts):
    path = tokenizer_path(BYTE_TOKENIZER)
    library = tokenizers.Tokenizer.from_file(path)
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(path).count(texts) == want


def test_every_letter_and_digit_is_cut_as_in_the_library():
    path = tokenizer_path(BYTE_TOKENIZER)
    library, counter = tokenizers.Tokenizer.from_file(path), TokenCounter(path)
    common = [chr(c) for c in range(0x80, 0x40000, 29) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}1{c} {c}{c}!{c}" for c in [*common, *counter.differing]]
    assert counter.count(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_long_unbroken_texts_equal_the_library():
    rnd = random.Random(2)
    texts = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyzé漢", k=60_000)), "ab" * 30_000, "x" * 50_000]
    model = tokenizer_path(PIECE_MODEL)
    started = time.process_time()
    assert [i.tolist() for i in PieceCodec(model).encode(texts)] == sentencepiece.SentencePieceProcessor(model_file=model).encode(texts)
    assert time.process_time() - started < 30


def test_long_texts_are_cut_between_words(monkeypatch, texts):
    model = tokenizer_path(PIECE_MODEL)
    codec, text = PieceCodec(model), " ".join(texts)
    whole = codec.encode([text])[0]
    monkeypatch.setattr("sensorium.llm.piece_codec.BLOCK", 100)
    assert np.array_equal(codec.encode([text])[0], whole)
    assert codec.decode(whole) == text.replace("▁", " ")


def test_merging_follows_ranks_from_the_left():
    # Symbols 0 and 1; 0+0 gives 2 first, then 2+1 gives 3.
    table = PairTable.build([0, 2], [0, 1], [2, 3], [0, 1], base=4)
    symbols, sequence = merge(np.array([0, 0, 0, 1, 0, 0, 1]), np.array([0, 0, 0, 0, 1, 1, 1]), table)
    assert symbols.tolist() == [2, 0, 1, 3] and sequence.tolist() == [0, 0, 0, 1]


@pytest.mark.parametrize("operator, file, last", [(encode_decode, PIECE_MODEL, "decoded"), (count_tokens, BYTE_TOKENIZER, "n_tokens")])
def test_odd_rows(spark, operator, file, last):
    rows = [(1, None, "x"), (1, "", "x"), (None, "hi there", "x"), (2, "hi there", "x"), (2, "hi there", "x")]
    schema = f"doc_id BIGINT, text STRING, {last} STRING"
    got = operator(spark.createDataFrame(rows, schema), os.path.join(os.environ["TOKENIZER_DIR"], file)).collect()
    assert sorted((r.doc_id or 0, r[last]) for r in got) == (
        [(0, "hi there"), (1, ""), (1, ""), (2, "hi there"), (2, "hi there")] if last == "decoded"
        else [(0, 2), (1, 0), (1, 0), (2, 2), (2, 2)])
    assert operator(spark.createDataFrame([], schema), os.path.join(os.environ["TOKENIZER_DIR"], file)).count() == 0
