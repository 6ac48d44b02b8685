"""Ready-to-run jobs over the tables `documents`, `pages`, `benchmark` and `embeddings`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm import (
    bpe_codec, decontamination, html_extraction, language_id, language_model, line_dedup, quality, sentencepiece_codec, sharding, simhash,
    token_alignment, whitening,
)
from ledgerscore.session import ensure_checkpoint_dir
from ledgerscore.sources.tables import table_path

NEAR_DUPLICATE_SHINGLE = 3
NEAR_DUPLICATE_BITS = 3
TRAINING_SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(key: str = "doc_id") -> F.Column:
    """One of five folds of the rows, by a checksum of the key."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = html_extraction.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SHINGLE, NEAR_DUPLICATE_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard of every document."""
    return sharding.place_on_shards(read_table(spark, data_dir, "documents").select("doc_id"), TRAINING_SHARDS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; one fold of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", F.coalesce(fold() == 0, F.lit(False)))
    model = language_id.fit_language_model(docs.where(~F.col("held_out")))
    found = language_id.predict_language(docs.drop("lang"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.rejected")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's piece ids and decoded text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentencepiece_codec.encode_and_decode(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return pieces.select(
        "doc_id",
        (F.octet_length("pieces.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("pieces.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    stats = quality.text_statistics(read_table(spark, data_dir, "documents")).drop("text")
    ensure_checkpoint_dir(spark)
    stats = stats.checkpoint()
    judged = quality.judge(stats, quality.fit_outlier_limits(stats))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that an earlier document or line has, give or take a word."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "lines_removed")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how well it matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks")).withColumnRenamed("item", "item_id")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; one fold of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", F.coalesce(fold() == 1, F.lit(False)))
    return language_model.score_documents(docs, docs.where(~F.col("held_out"))).select("doc_id", "held_out", "lm.*")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's word-based BPE ids and decoded text."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = bpe_codec.encode_and_decode(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return found.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("tokens.ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in its eight leading whitened components."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How each document's tokens line up in two tokenizers, with a digest of the aligned groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                         os.path.join(folder, "piece_bpe_32k.model"), digest_groups=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
