"""Count byte-level BPE tokens without building them, by rank-synchronous array merging.

The pre-tokens of a batch lie in one ragged numpy array of byte symbols. In each round
every pre-token merges its lowest-ranked pair; the symbols that survive are its tokens.
"""

from __future__ import annotations

import json

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from sensorium.llm.batches import map_texts
from sensorium.llm.merging import PairTable, merge, with_learned

LETTERS, DIGITS = r"\p{L}", r"\p{N}"


def pre_tokens(letters: str = LETTERS, digits: str = DIGITS) -> str:
    """How byte-level BPE cuts a text before merging: contractions, letters, digits, other signs, white space."""
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^\s{letters}{digits}]+|\s+(?!\S)|\s+"


def library_classes() -> tuple[list[str], frozenset[str]]:
    """Letters and digits as the ``tokenizers`` library has them, as ranges, and the characters that ``regex`` sorts differently.

    The two libraries can follow different versions of Unicode. Planes above the third have neither letters nor digits.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    ranges, differing = [], set()
    for name in (LETTERS, DIGITS):
        runs = [span for _, span in Split(Regex(f"{name}+"), "removed", invert=True).pre_tokenize_str(every)]
        ranges.append("".join(f"{every[start]}-{every[end - 1]}" for start, end in runs))
        differing |= {c for start, end in runs for c in every[start:end]} ^ set(regex.findall(name, every))
    return ranges, frozenset(differing)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in such vocabularies: itself if printable, else from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TokenCounter:
    """The merge table of one ``tokenizers`` file with a byte-level BPE model."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        cut, model = spec["pre_tokenizer"], spec["model"]
        if (model["type"], cut["type"], cut["add_prefix_space"], spec["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("only byte-level BPE without a normaliser or prefix space is supported")
        vocabulary = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.table = PairTable.build([vocabulary[a] for a, _ in merges], [vocabulary[b] for _, b in merges],
                                     [vocabulary[a + b] for a, b in merges], range(len(merges)),
                                     base=max(vocabulary.values()) + 1)
        self.symbol = np.array([vocabulary[c] for c in byte_letters()])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = "|".join(map(regex.escape, special))
        self.ranges, self.differing = library_classes()

    def count(self, texts: list[str | None], known: dict[str, int] | None = None) -> list[int]:
        """Tokens of each text; a special token's string counts as one. A null text has none."""
        known = {} if known is None else known
        quick, special = regex.compile(pre_tokens()).findall, regex.compile(self.special or r"(?!)")

        def find(run: str) -> list[str]:
            if run.isascii() or self.differing.isdisjoint(run):
                return quick(run)
            return regex.findall(pre_tokens(*self.ranges), run)

        runs = [special.split(text or "") for text in texts]
        totals = [len(r) - 1 for r in runs]
        lists = ((i, find(run)) for i, r in enumerate(runs) for run in r)
        for i, words in with_learned(lists, known, self.learn):
            totals[i] += sum(map(known.__getitem__, words))
        return totals

    def learn(self, words: list[str], known: dict[str, int]) -> None:
        """Merge new pre-tokens together and note how many symbols are left of each."""
        spelled = [w.encode() for w in words]
        symbols = self.symbol[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        sequence = np.repeat(np.arange(len(words)), [len(b) for b in spelled])
        left = np.bincount(merge(symbols, sequence, self.table)[1], minlength=len(words))
        known.update(zip(words, left.tolist(), strict=True))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every document: ``doc_id, n_bytes bigint, n_tokens bigint``.

    The counts are those of the ``tokenizers`` library without added special tokens,
    truncation or padding. Null and empty texts count 0. Repeated rows and null ids keep
    one result row each; other columns are not read. The file is read once, where this
    function is called.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_file))

    def prepare():
        known: dict[str, int] = {}

        def work(texts: list) -> dict:
            return {"n_bytes": [len((t or "").encode()) for t in texts],
                    "n_tokens": counter.value.count(texts, known)}
        return work

    return map_texts(docs, id_col, text_col, "n_bytes bigint, n_tokens bigint", prepare)
