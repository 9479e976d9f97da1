"""Removing runs of lines that were seen before, anywhere in a corpus.

Every three consecutive lines of a document form a window; windows overlap.  The
first occurrence of a window, by ``doc_id`` and line, stays.  Later ones are
removed, and windows that overlap are removed as one stretch.  A single line
that documents share, such as a heading, is no reason to remove it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINES = 3


def _windows(documents: DataFrame, lines: int) -> DataFrame:
    """``doc_id``, a hash of the text, position and two independent hashes of every window that has more than white space."""
    line = F.split("text", "\n")
    hashed = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id",
        F.xxhash64("text").alias("row"),
        F.transform(line, lambda x: F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"), F.length(F.trim(x)).alias("n"))).alias("line"),
    )

    def window(i):
        parts = [F.get("line", i + k) for k in range(lines)]
        size = sum((p["n"] for p in parts[1:]), parts[0]["n"])
        return F.struct(i.alias("at"), F.xxhash64(*[p["a"] for p in parts]).alias("a"), F.xxhash64(*[p["b"] for p in parts]).alias("b"), size.alias("n"))

    positions = F.sequence(F.lit(0), F.size("line") - lines)
    found = hashed.where(F.size("line") >= lines).select("doc_id", "row", F.explode(F.transform(positions, window)).alias("w"))
    return found.where("w.n > 0").select("doc_id", "row", "w.at", "w.a", "w.b")


def repeated_lines(documents: DataFrame, lines: int = LINES) -> DataFrame:
    """``doc_id``, ``row`` (a hash of the text) and ``covered``: ranges of line numbers (first, last + 1) that repeat an earlier window."""
    windows = _windows(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), lines)
    # One row for each repeated window, written first so that a very common one can be split in the join.
    first = windows.groupBy("a", "b").agg(F.min(F.struct("doc_id", "row", "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint()
    later = windows.join(first, ["a", "b"]).where(F.struct("doc_id", "row", "at") > F.col("first"))
    # Where a window overlaps its own first occurrence, the lines of that one stay.
    start = F.when((F.col("doc_id") == F.col("first.doc_id")) & (F.col("row") == F.col("first.row")), F.greatest("at", F.col("first.at") + lines)).otherwise(F.col("at"))
    return later.groupBy("doc_id", "row").agg(F.collect_set(F.struct(start.alias("start"), (F.col("at") + lines).alias("stop"))).alias("covered"))


def remove_repeated_lines(documents: DataFrame, lines: int = LINES) -> DataFrame:
    """All rows and columns of ``documents``, ``text`` without repeated windows, and ``lines_removed``.

    Lines end at line feeds and are compared as they are; windows of blank
    lines are never repeats.  Texts of fewer lines than a window, null texts
    and rows with a null ``doc_id`` stay as they are.  Different texts under one
    ``doc_id`` are documents of their own, in a fixed order; rows that are equal
    in both stay alike.
    """
    found = repeated_lines(documents, lines).select(F.col("doc_id").alias("_id"), F.col("row").alias("_text"), "covered")
    columns = [c for c in documents.columns if c != "lines_removed"]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64(F.col("text").cast("string")).alias("_text"))
    joined = rows.join(found, ["_id", "_text"], "left")
    line = F.split(F.col("_row.text").cast("string"), "\n")
    gone = F.array_distinct(F.flatten(F.transform("covered", lambda r: F.when(r["start"] < r["stop"], F.sequence(r["start"], r["stop"] - 1)).otherwise(F.array().cast("array<int>")))))
    marked = joined.withColumn("_line", F.when(F.col("covered").isNotNull(), line)).withColumn("_gone", gone)
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_line") - 1), "_gone"), lambda i: F.get("_line", i))
    text = F.when(F.col("covered").isNull(), F.col("_row.text")).otherwise(F.array_join(kept, "\n"))
    removed = F.coalesce(F.cardinality("_gone"), F.lit(0)).cast("long")
    return marked.select(*[(text if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in columns], removed.alias("lines_removed"))
