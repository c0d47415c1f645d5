"""Remove passages that repeat across a corpus, by overlapping windows of three lines.

A text is cut into lines; a paragraph stored as one line counts a line per sentence.
Every three consecutive lines form a window. A window found before, in a document with a
smaller id or earlier in the same one, marks its three lines; the marked positions of a
document are merged into runs and cut out. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.sources.stores import written

#: A line ends after a line break, or after the space that follows a sentence.
LINE_ENDS = ("\n", ". ", "! ", "? ")
#: Marks line ends while a text is cut; Unicode reserves it for such internal use.
CUT = "\uffff"
WINDOW = 3
#: The same ends as a pattern, for texts that have the mark themselves.
AFTER_ENDS = r"(?<=\n)|(?<=[.!?] )"
#: Windows of nothing but white space are no passages.
MIN_CHARS = 1


def _lines(text: str) -> Column:
    """The lines of a text, each with its line end, so that they join to the text again."""
    marked = F.col(text)
    for end in LINE_ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + CUT))
    return F.when(F.contains(F.col(text), F.lit(CUT)), F.split(text, AFTER_ENDS)).otherwise(F.split(marked, CUT))


def repeated_windows(docs: DataFrame, min_chars: int) -> DataFrame:
    """Places (``_id, _copy, _at``) of windows that have occurred before; the least place of each is left out.

    ``_copy`` tells apart texts that share an id.
    """
    windows = docs.select("_id", F.hash("_text").alias("_copy"), _lines("_text").alias("_lines")).select(
        "_id", "_copy", F.posexplode(F.when(F.size("_lines") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("_lines") - WINDOW),
            lambda i: F.concat(*(F.col("_lines")[i + k] for k in range(WINDOW)))))).alias("_at", "_window"))
    content = F.btrim("_window")
    windows = windows.select(
        F.xxhash64(content).alias("_key"), F.xxhash64(F.lit(WINDOW), content).alias("_key2"), "_id",
        (F.shiftleft(F.col("_copy").cast("bigint"), 32) + F.col("_at")).alias("_place"),
        ((F.length("_window") >= min_chars) & F.col("_window").rlike(r"\S")).alias("_counts")).where("_counts").drop("_counts")
    place = F.struct("_id", "_place")
    keys = ["_key", "_key2"]
    first = windows.groupBy(*keys).agg(F.min(place).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    # Written out, so that the join has two plain inputs, of which Spark splits the part of a very common window.
    later = windows.join(written(first.drop("_n"), "repeated-windows"), keys).where(~place.eqNullSafe(F.col("_first")))
    return later.select("_id", F.shiftright("_place", 32).cast("int").alias("_copy"),
                        F.col("_place").bitwiseAND(0xFFFFFFFF).cast("int").alias("_at"))


def _cut(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """Each row as a struct ``_row``, with its shortened ``text``, ``n_lines`` and ``n_removed``."""
    docs = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    marked = repeated_windows(docs, min_chars).groupBy("_id", "_copy").agg(
        F.array_sort(F.collect_set("_at")).alias("_at"))
    at, last = F.col("_at"), F.size("_at") - 1
    runs = marked.select(
        F.col("_id").alias("_marked"), F.col("_copy").alias("_marked_copy"),
        F.filter(at, lambda p, i: (i == 0) | (p > F.get(at, i - 1) + WINDOW)).alias("_from"),
        F.transform(F.filter(at, lambda p, i: (i == last) | (F.get(at, i + 1) > p + WINDOW)),
                    lambda p: p + WINDOW).alias("_to"))
    both = docs.drop("_text").join(runs, F.col("_id").eqNullSafe(F.col("_marked"))
                                   & (F.hash(F.col("_row")[text_col]) == F.col("_marked_copy")), "left")
    both = both.withColumn("_text", F.col("_row")[text_col]).withColumn("_lines", _lines("_text"))
    lines, size = F.col("_lines"), F.size("_lines")
    starts = F.concat(F.array(F.lit(0)), F.col("_to"))
    ends = F.concat(F.col("_from"), F.array(size))
    kept = F.zip_with(starts, ends, lambda a, b: F.array_join(F.slice(lines, a + 1, b - a), ""))
    removed = F.aggregate(F.zip_with("_to", "_from", lambda b, a: b - a), F.lit(0), lambda x, y: x + y)
    return both.select(
        "_row", F.when(F.col("_from").isNull(), F.col("_text")).otherwise(F.array_join(kept, "")).alias("text"),
        F.when(F.col("_text").isNull(), 0).otherwise(size).cast("bigint").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("bigint").alias("n_removed"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, text, n_lines, n_removed`` for every document, without passages seen before.

    A window counts from ``min_chars`` characters on, if it is more than white space. Texts of fewer than three lines stay as they are, and so do empty
    and null texts. Documents are compared in the order of their ids, null first. Rows equal
    in id and text are one document and get the same result. Other columns are not read.
    """
    cut = _cut(docs.select(id_col, text_col), id_col, text_col, min_chars)
    return cut.select(F.col("_row")[id_col].alias("doc_id"), "text", "n_lines", "n_removed")


def shorten_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the same rows and columns, but the texts of :func:`remove_repeated_lines`."""
    cut = _cut(docs, id_col, text_col, min_chars)
    return cut.select(*(F.col("text").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns))
