"""From raw documents to token files for training, stage by stage.

Each stage takes the documents that the one before has kept, and is written before the
next one starts, so that a failure costs one stage at most.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.llm.leaks import leaks
from orderly.llm.mixing import copies
from orderly.llm.near_duplicates import near_duplicates
from orderly.llm.queries import documents, tokenizer_file
from orderly.llm.repetition import quality
from orderly.llm.token_files import read_token_files, write_token_files
from orderly.session import new_run_dir
from orderly.sources.tables import table_path


def row_key() -> F.Column:
    """A number for each document, equal for repeated rows."""
    return F.xxhash64("doc_id", "source", "text", F.isnull("source"))  # hashes skip nulls


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and garbled documents."""
    return quality(docs).where("quality.kept").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id, or any if none has an id."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key().alias("key"))
    found = near_duplicates(docs.select(order.alias("id"), "text"), max_bits=3, shingle=3, id="id")
    chosen = found.select(F.col("component_id.key").alias("key")).distinct()
    return docs.withColumn("key", row_key()).join(chosen, "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    keyed = docs.withColumn("key", row_key())
    folder = new_run_dir(spark, "leaking-documents")
    leaks(keyed, benchmark, id="key").select("key").distinct().write.parquet(folder)
    return keyed.join(spark.read.parquet(folder), "key", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask for: not at all, once or twice."""
    folder = new_run_dir(spark, "taken-documents")
    copies(docs, row_key()).where("copies > 0").select("key", "copies").write.parquet(folder)
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return docs.withColumn("key", row_key()).join(spark.read.parquet(folder), "key").withColumn("copy", times).select(docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token files, and return where each lies in them."""
    folder = new_run_dir(spark, "corpus")
    write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder)


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_leaks),
    ("source mix", mixed),
    ("token files", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs, folder = documents(spark, tables_dir), new_run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
