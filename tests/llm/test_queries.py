"""The columns that queries derive from their operators, against the same columns computed plainly."""

from __future__ import annotations

import hashlib
import zlib

import pytest
import sentencepiece
import tokenizers

from sensorium.llm import queries as Q
from sensorium.sources.tables import read_table
from tests.llm.test_texts import plain_identifiers

KINDS = ("email", "ip", "card", "phone")
# Made-up identifiers, plain and disguised.
EXTRA = ["Write to ann@example.org or call +44 20 7946 0000, host 10.0.0.1.", "é 4111 1111 1111 1111 bob@a.b",
         "mail carl [at] example [dot] org", "", None]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def folder(spark, small, tmp_path_factory) -> str:
    """The documents and labels of the smallest tables, and a few more documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = read_table(spark, small, "documents")
    more = spark.createDataFrame([(10_000_000 + i, t) for i, t in enumerate(EXTRA)], "doc_id BIGINT, text STRING")
    docs.unionByName(more, allowMissingColumns=True).write.parquet(f"{path}/documents.parquet")
    read_table(spark, small, "labels").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}


def test_personal_data_digests(spark, folder, texts):
    rows = Q.personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = sorted((start, kind, end) for kind, start, end in plain_identifiers(texts[r.doc_id]))
        plain = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found]
        spans = r.spans.split(",") if r.spans else []
        assert r.base_sha256 == sha(",".join(plain)) and set(plain) <= set(spans)
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s.startswith(k) for s in spans) for k in KINDS]
    assert {r.doc_id: r.spans for r in rows}[10_000_002].startswith("email:5:")


def test_piece_digests(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=Q.tokenizer_path(Q.PIECE_MODEL))
    want = {i: library.encode(t) for i, t in texts.items()}
    got = {r.doc_id: tuple(r)[1:] for r in Q.piece_round_trip(spark, folder).collect()}
    assert got == {i: (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))) for i, ids in want.items()}


def test_token_budget(spark, folder, texts):
    library = tokenizers.Tokenizer.from_file(Q.tokenizer_path(Q.BYTE_TOKENIZER))
    want = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    got = {r.doc_id: tuple(r)[1:] for r in Q.token_budget(spark, folder).collect()}
    assert got == {i: (len(texts[i].encode()), n, n > 512) for i, n in want.items()}


def test_quality_scores_and_languages_name_their_fold(spark, folder, texts):
    scores, languages = Q.quality_scores(spark, folder).collect(), Q.languages(spark, folder).collect()
    assert len(scores) == len(languages) == len(texts)
    assert all(r.held_out == held_out(r.doc_id) for r in [*scores, *languages])
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scores)
    assert {r.lang_pred for r in languages if not texts[r.doc_id]} == {"und"}
