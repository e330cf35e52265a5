"""The corpus operators applied to a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.llm import codec, languages, leaks, likelihood, lines, near_copies, packing, privacy, quality, repeats


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document once passages of 100 bytes or more that stand
    earlier in the corpus are removed: sizes, and a digest of the kept bytes."""
    found = repeats.remove_repeats(_documents(spark, sf_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: documents that share
    85 of 100 three-word shingles, directly or over others."""
    return near_copies.near_copies(_documents(spark, sf_dir), words=3, percent=85)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind it."""
    judged = quality.judge(_documents(spark, sf_dir))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failure_rate"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of tokens of each text, with digests of its ids and of the text
    decoded from them."""
    decoded = codec.decode(codec.encode(_documents(spark, sf_dir)))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The bytes and tokens of each text, and whether it exceeds a context of 2,048 tokens."""
    counts = codec.count_tokens(_documents(spark, sf_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each text without the lines that repeat an earlier one, with the number of lines removed."""
    return lines.remove_repeated_lines(_documents(spark, sf_dir))


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each text's probability under a model that learns from nine tenths of the
    documents, beside that of a plain word count."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return likelihood.score_texts(_documents(spark, sf_dir), held_out)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each text, learned from two thirds of the documents."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = languages.identify(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold a passage of the benchmark, with the item they hold."""
    return leaks.find_leaks(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def private_data_replaced(spark: SparkSession, sf_dir: str, key: str = "civitas") -> DataFrame:
    """Each text with surrogates in place of personal data.  Whoever publishes the
    texts passes a ``key`` of their own and keeps it secret."""
    return privacy.replace_private_data(_documents(spark, sf_dir).select("doc_id", "text"), key)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens,
    with a checksum of its ids."""
    pieces = packing.pack(_documents(spark, sf_dir))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
