"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, root)``.  ``docs`` is what the stage before has
kept, with the columns of the documents table; ``root`` is the dataset folder.
Stages read ``docs`` more than once, so :func:`run` writes each result as Parquet
in the session's checkpoint folder before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import decontamination, language_id, line_dedup, packing, simhash
from freightlens.llm.queries import table
from freightlens.session import checkpoint_root, fresh_dir

# A prediction less likely than this is no language the corpus is made of.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language of the corpus; texts without letters go."""
    checkpoint_root(spark)
    predicted = language_id.identify(docs, language_id.train(docs))
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("lang_score") >= MIN_LANGUAGE_SCORE)
    return predicted.where(known).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without runs of lines that an earlier one has; those with nothing left go."""
    checkpoint_root(spark)
    cleaned = line_dedup.remove_repeated_lines(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike("\\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, or any if none has one."""
    checkpoint_root(spark)
    # Ids can be missing or repeated, so rows get numbers, which must stay the same when they are read again.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")).checkpoint()
    groups = simhash.near_duplicate_groups(numbered.select(F.col("row").alias("doc_id"), "document.text"), shingle=4, distance=4)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(numbered.select("row", "document.doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first"))
    return numbered.join(first.select("first.row"), "row", "left_semi").select("document.*")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item; ids can be missing or repeated, so each text answers for itself."""
    key = F.xxhash64("doc_id", "text")
    found = decontamination.find_benchmark_items(docs.select(key.alias("doc_id"), "text"), table(spark, root, "benchmark"))
    leaking = found.select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaking, key == F.col("_leaking"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents with their tokens and places in sequences of 2,048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, capacity=2048)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
