"""Encode texts to SentencePiece ids and decode ids to text, in vectorised merge rounds.

A model of type BPE splits a text at its word marks. The distinct words of a batch go
through :func:`sensorium.llm.merging.merge` together; a bounded table keeps the ids of
words already seen. Characters without a piece become byte pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from sensorium.llm.batches import map_texts
from sensorium.llm.merging import PairTable, merge, with_learned

MARK = "▁"
#: A long text is cut at word starts into blocks of about this many characters.
BLOCK = 1 << 20


class PieceCodec:
    """The tables of one model: pairs, characters and the bytes of each piece."""

    def __init__(self, model_file: str):
        library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        plain = [not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i)
                      or library.is_unused(i)) for i in range(size)]
        ids = {p: i for i, p in enumerate(pieces) if plain[i]}
        scores = np.array([library.get_score(i) for i in range(size)])
        ranks = np.unique(-scores, return_inverse=True)[1]
        splits = [(ids[p[:k]], ids[p[k:]], i, ranks[i]) for p, i in ids.items()
                  for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        self.table = PairTable.build(*zip(*splits, strict=True), base=size)
        self.size = size
        self.symbol = np.arange(0x110000, dtype=np.int64) + size
        for p, i in ids.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        byte_ids = [i for i in range(size) if library.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte pieces for characters that it does not know")
        self.byte_piece = np.empty(256, dtype=np.int64)
        raw = [b""] * size
        for i in byte_ids:
            value = int(pieces[i][3:5], 16)
            self.byte_piece[value], raw[i] = i, bytes([value])
        for p, i in ids.items():
            raw[i] = p.replace(MARK, " ").encode()
        self.piece_bytes = np.frombuffer(b"".join(raw), dtype=np.uint8)
        self.piece_length = np.array([len(b) for b in raw])
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        joined = any("\n" in p and len(p) > 1 for p in ids)
        inner = any(MARK in p.lstrip(MARK) for p in ids)
        if inner:
            raise ValueError("the model has pieces that reach over a word start")
        self.words = f"{MARK}*[^{MARK}]+|{MARK}+" if joined else f"{MARK}*[^{MARK}\n]+|{MARK}+|\n"
        for text in (" a  b ", "ﬁ① \t x", "Á"):
            if self.encode([text])[0].tolist() != library.encode(text):
                raise ValueError("the model rewrites texts before it encodes them")

    def encode(self, texts: list[str | None], known: dict[str, bytes] | None = None) -> list[np.ndarray]:
        """The ids of each text as int32; a null text has none. ``known`` carries words over to later calls."""
        known = {} if known is None else known
        find = re.compile(self.words).findall
        lists = ((i, find(block)) for i, text in enumerate(texts) if text
                 for block in word_blocks(MARK + text.replace(" ", MARK)))
        blocks: list[list[bytes]] = [[] for _ in texts]
        for i, words in with_learned(lists, known, self.learn):
            blocks[i].append(b"".join(map(known.__getitem__, words)))
        return [np.frombuffer(b"".join(x), dtype=np.int32) for x in blocks]

    def learn(self, words: list[str], known: dict[str, bytes]) -> None:
        """Merge new words together and note the ids of each."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        sequence = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols, sequence = merge(self.symbol[points], sequence, self.table)
        strange = np.flatnonzero(symbols >= self.size)
        if len(strange):
            spelled = [chr(c).encode() for c in (symbols[strange] - self.size).tolist()]
            times = np.ones(len(symbols), dtype=np.int64)
            times[strange] = [len(b) for b in spelled]
            where = np.repeat(symbols >= self.size, times)
            symbols, sequence = np.repeat(symbols, times), np.repeat(sequence, times)
            symbols[where] = self.byte_piece[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        ends = np.cumsum(np.bincount(sequence, minlength=len(words))) * 4
        data, start = symbols.astype(np.int32).tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            known[word] = data[start:end]
            start = end

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space that encoding puts first."""
        blocks = []
        for start in range(0, len(ids), BLOCK):
            part = ids[start:start + BLOCK]
            lengths = self.piece_length[part]
            shift = self.piece_start[part] - (np.cumsum(lengths) - lengths)
            blocks.append(self.piece_bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes())
        text = b"".join(blocks).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def word_blocks(marked: str) -> Iterator[str]:
    """Cut a marked text before word starts, so that no word is split."""
    start, begins = 0, re.compile(f"(?<!{MARK}){MARK}")
    while len(marked) - start > BLOCK:
        cut = begins.search(marked, start + BLOCK)
        if not cut:
            break
        yield marked[start:cut.start()]
        start = cut.start()
    yield marked[start:]


def encode_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids and decoded text of every document: ``doc_id, ids array<int>, decoded string``.

    The ids are those of the sentencepiece library without begin or end ids. Null and
    empty texts have no ids and decode to an empty text. Repeated rows and null ids keep
    one result row each; other columns are not read. The model file is read once, where
    this function is called.
    """
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(model_file))

    def prepare():
        known: dict[str, bytes] = {}

        def work(texts: list) -> dict:
            ids = codec.value.encode(texts, known)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32))
            return {"ids": pa.ListArray.from_arrays(pa.array(ends), flat),
                    "decoded": [codec.value.decode(x) for x in ids]}
        return work

    return map_texts(docs, id_col, text_col, "ids array<int>, decoded string", prepare)
