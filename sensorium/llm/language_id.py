"""Predict the language of texts in two steps: first the family, then the language within it.

Linear support vector machines on hashed letter n-grams decide both steps, one for each pair of
families and one for each pair of languages of a family. Close relatives are thus told apart by
machines that have seen nothing else.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.batches import map_texts
from sensorium.sources.stores import written

#: Languages by family, as ISO 639-1 codes. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc", "la"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "baltic": ("lt", "lv"),
    "celtic": ("ga", "gd", "cy", "br"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "indic": ("hi", "bn", "ur", "pa", "mr", "gu", "ne", "si"),
    "iranian": ("fa", "ps", "ku", "tg"),
    "semitic": ("ar", "he", "mt", "am"),
    "malayic": ("id", "ms", "jv", "tl"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
BUCKETS = 1 << 11
BLOCK = 1 << 20
#: The machines learn from about this many documents of each language, chosen by a hash of the id.
SAMPLE = 1500
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: ASCII signs other than letters separate words.
LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def n_grams(text: str) -> np.ndarray:
    """Square roots of the shares of hashed two and three byte runs, scaled to length one."""
    data = np.frombuffer(b" " + text.lower().encode().translate(LETTERS) + b" ", dtype=np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, len(data) - 1, BLOCK):
        block = data[start:start + BLOCK + 2].astype(np.uint32)
        two = block[:-1] << np.uint32(8) | block[1:]
        for grams in (two[two != 0x2020] + np.uint32(1 << 24), two[:-1] << np.uint32(8) | block[2:]):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS)
    counts[int(np.uint32(0x202020 * 2654435761 % 2 ** 32) >> np.uint32(21))] = 0
    return np.sqrt(counts / max(1.0, counts.sum()))


def literal_map(values: dict) -> Column:
    return F.create_map(*(F.lit(x) for item in values.items() for x in item))


class Machines:
    """The fitted machines of all pairs; names win over each other by pairwise votes."""

    def __init__(self):
        self.pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = {}

    def choose(self, names: list[str], grams: np.ndarray) -> tuple[str, float]:
        """The name with most votes, the larger margins deciding ties, and how sure its closest duel was."""
        votes = dict.fromkeys(names, 0.0)
        margins: dict[str, list[float]] = {n: [] for n in names}
        for a, b in combinations(names, 2):
            weights, shift = self.pairs[a, b]
            margin = float(grams @ weights + shift)  # above 0 for b
            votes[b if margin > 0 else a] += 1
            margins[a].append(-margin)
            margins[b].append(margin)
        best = max(names, key=lambda n: (votes[n], sum(margins[n]), n))
        return best, 1 / (1 + np.exp(-3 * min(margins[best], default=10.0)))


def fit_machine(rows: DataFrame, group: str, pair: tuple[str, str]) -> tuple[np.ndarray, float]:
    """A linear machine that tells two values of the column ``group`` apart."""
    known = rows.where(F.col(group).isin(*pair)).select("grams", (F.col(group) == pair[1]).cast("double").alias("label"))
    model = LinearSVC(featuresCol="grams", maxIter=40, regParam=1e-3, standardization=False).fit(known)
    return model.coefficients.toArray(), model.intercept


def predict_language(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     sample: int = SAMPLE) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document.

    ``known`` has ``doc_id``, ``text`` and ``lang`` of the documents to learn from; about ``sample``
    of each language are used, rows with a null are not. Texts that are null or have no letter get
    ``und`` and score 0, and so does every text if there is nothing to learn from. Repeated rows and
    null ids keep one result row each; other columns are not read.
    """
    known = known.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    sizes = dict(map(tuple, known.groupBy("lang").count().collect()))
    family = {lang: FAMILY_OF.get(lang, lang) for lang in sorted(sizes)}
    machines = Machines()
    if len(family) > 1:
        share = literal_map({lang: min(1.0, sample / n) for lang, n in sizes.items()})
        picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000
        code = F.lit(list(family))
        chosen = known.where(picked).select(F.array_position(code, F.col("lang")).alias("n"), "text")

        def read():
            return lambda texts: {"grams": pa.array([n_grams(t) for t in texts], pa.list_(pa.float64()))}

        rows = map_texts(chosen, "n", "text", "grams array<double>", read)
        rows = written(rows.select(F.element_at(code, F.col("doc_id").cast("int")).alias("lang"), "grams"), "language-sample")
        rows = rows.withColumn("family", F.element_at(literal_map(family), F.col("lang")))
        rows = rows.withColumn("grams", array_to_vector("grams")).coalesce(8).persist()
        families = sorted(set(family.values()))
        for pair in combinations(families, 2):
            machines.pairs[pair] = fit_machine(rows, "family", pair)
        for one in families:
            for pair in combinations([lang for lang in family if family[lang] == one], 2):
                machines.pairs[pair] = fit_machine(rows, "lang", pair)
        rows.unpersist()
    shared = docs.sparkSession.sparkContext.broadcast(machines)

    def prepare():
        families = sorted(set(family.values()))
        members = {f: [lang for lang in family if family[lang] == f] for f in families}

        def predict(text: str | None) -> tuple[str, float]:
            if not families or not text or not LETTER.search(text):
                return UNKNOWN, 0.0
            grams = n_grams(text)
            first, sure = shared.value.choose(families, grams)
            lang, surer = shared.value.choose(members[first], grams)
            return lang, float(sure * surer)

        def work(texts: list) -> dict:
            found = [predict(t) for t in texts]
            return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
        return work

    return map_texts(docs, id_col, text_col, "lang_pred string, score double", prepare)
