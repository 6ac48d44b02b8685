"""From raw documents to token ids for training, in five stages.

Each stage is a function of the session, the documents so far and the folder of input tables. Its
result is written as Parquet and read again as the next stage's documents, so a lost executor
never costs more than the running stage. All stages but the last return the columns of
`documents`, further ones unchanged whatever their names. Null texts and texts without enough words leave in the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm import decontamination, line_dedup, quality, sentencepiece_codec, simhash
from ledgerscore.session import work_dir
from ledgerscore.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Columns that the stages work on.
CORE = ("doc_id", "text", "lang", "source")
#: Shorter benchmark items are phrases that clean documents hold too.
LEAKED_WORDS = 5


def _pack(docs: DataFrame) -> DataFrame:
    """The core columns, and all others in one, so that no name clashes with those of a stage."""
    return docs.select(*CORE, F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in CORE]).alias("others"))


def _unpack(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """Packed rows with the columns of `docs` again."""
    return packed.select(*[F.col(c) if c in CORE else F.col("others").getField(c).alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    folder = work_dir(spark, "text-statistics")
    quality.text_statistics(_pack(docs)).write.parquet(folder)
    stats = spark.read.parquet(folder)
    return _unpack(quality.judge(stats, quality.fit_outlier_limits(stats)).where("kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines; those that only had such lines are gone."""
    rest = line_dedup.remove_repeated_lines(_pack(docs)).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return _unpack(rest, docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once."""
    rows = _pack(docs).withColumn("_row", F.struct(F.isnull("doc_id").alias("last"), "doc_id", F.xxhash64("text").alias("digest")))
    groups = simhash.near_duplicate_groups(rows, SHINGLE_WORDS, MAX_BITS, key="_row")
    return _unpack(rows.join(groups.select(F.col("component_id").alias("_row")).distinct(), "_row").dropDuplicates(["_row"]), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of `LEAKED_WORDS` words or more."""
    items = spark.read.parquet(table_path(data_dir, "benchmark")).where(F.regexp_count("text", F.lit(r"\S+")) >= LEAKED_WORDS)
    return _unpack(decontamination.find_leaks(_pack(docs), items).where(F.size("leaks") == 0), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document, packed as little-endian 32-bit integers, and their number."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentencepiece_codec.encode_and_decode(docs, model)
    return pieces.select("doc_id", "lang", "source", F.col("pieces.ids").alias("ids"),
                         (F.octet_length("pieces.ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir` and return the last one's rows."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
