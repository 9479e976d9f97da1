"""The operators applied to a dataset folder with their production parameters.

Each job takes ``(spark, root)``, reads whole tables of ``root`` and returns one
result.  Hashes stand for texts and token ids, so that results can be compared
and joined cheaply; the operators themselves return the data.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import byte_pairs, decontamination, language_id, license_scan, line_dedup, packing, quality_rules, simhash, substring_dedup, suffix_array_dedup, token_files
from freightlens.session import checkpoint_root, fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    checkpoint_root(spark)  # operators cut their lineage there
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "documents").select("doc_id", "text")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids_crc32(ids: Column) -> Column:
    return F.crc32(ids).alias("ids_crc32")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in documents, with the share matched and the words spanned."""
    return license_scan.find_licenses(_texts(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of each document, and whether base and learned rules keep it."""
    judged = quality_rules.judge(table(spark, root, "documents"), table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repeated_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Documents without runs of lines that were seen before."""
    return line_dedup.remove_repeated_lines(_texts(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(_texts(spark, root), _tokenizer("word_bpe_49k.json"), end_id=1, capacity=2048)
    return pieces.select("doc_id", "start", "length", _ids_crc32(F.col("ids")), "doc_tokens", "sequence_id", "offset")


def token_stream(spark: SparkSession, root: str) -> DataFrame:
    """Documents as read back from token files in ``doc_id`` order."""
    folder = fresh_dir(spark, "token-files")
    files = token_files.write_token_files(_texts(spark, root), folder, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_documents(files).select("doc_id", "start", "n_tokens", _ids_crc32(F.col("ids")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with scores and overlaps."""
    return decontamination.find_benchmark_items(_texts(spark, root), table(spark, root, "benchmark"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Words left of each document once 50-word passages of earlier documents are gone."""
    out = substring_dedup.remove_repeated_passages(_texts(spark, root), window=50)
    kept = F.expr("substring(kept, 1, greatest(octet_length(kept) - 1, 0))")
    return out.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of each document; fingerprints link at four or fewer differing bits."""
    groups = simhash.near_duplicate_groups(_texts(spark, root), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of them."""
    documents = table(spark, root, "documents")
    unseen = language_id.held_out(F.col("doc_id"))
    model = language_id.train(documents.where(~unseen))
    predicted = language_id.identify(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", unseen.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def repeated_bytes_removed(spark: SparkSession, root: str) -> DataFrame:
    """Bytes left of each document once 50-byte strings of earlier documents are gone."""
    out = suffix_array_dedup.remove_repeated_bytes(_texts(spark, root), window=50)
    return out.select(
        "doc_id",
        F.col("n_units").alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Ids of each document and the bytes they are decoded to, as digests."""
    path = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(_texts(spark, root), path), path)
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
