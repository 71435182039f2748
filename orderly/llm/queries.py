"""Jobs that apply each operator, with production settings, to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.llm.alignment import align
from orderly.llm.conversation_trie import trie, turn_lists
from orderly.llm.language_model import score
from orderly.llm.leaks import leaks
from orderly.llm.mixing import copies
from orderly.llm.near_duplicates import near_duplicates
from orderly.llm.repetition import quality
from orderly.llm.secrets import secrets
from orderly.llm.sharding import shard
from orderly.llm.token_counts import token_counts
from orderly.llm.token_files import read_token_files, write_token_files
from orderly.llm.toxicity import toxicity, train
from orderly.session import new_run_dir
from orderly.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document, to plan context lengths and training budgets."""
    return token_counts(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as fixed-length token sequences on disk, and where each document lies in them."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(documents(spark, tables_dir), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol and repetition figures per document, and whether it is good enough to train on."""
    return quality(documents(spark, tables_dir)).select("doc_id", "quality.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are copies of each other but for a few words, for keeping one of each."""
    found = near_duplicates(documents(spark, tables_dir), max_bits=3, shingle=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training mix of one and a half times the corpus, with a set weight per source: the words taken of each document."""
    taken = copies(documents(spark, tables_dir), F.col("doc_id"))
    taken = taken.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("equal_rows"))))  # repeated documents
    words = (F.col("size") * F.col("copies")).alias("taken")
    return taken.select(F.col("key").alias("doc_id"), "size", "source_size", "target", words, "copies")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in documents, by kind and place, so that they can be masked before training."""
    found = secrets(documents(spark, tables_dir).select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    digest = F.sha2(listed(base), 256).alias("base_sha256")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest, listed("secrets").alias("spans"))


def held_out(parts: int):
    """Whether a document is kept back from training: remainder 2 of the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents that aren't held out."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    model = train(docs, labels.where(~held_out(4)))
    return toxicity(docs.withColumn("held_out", held_out(4)), model)


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable each document is, from the documents that aren't held out."""
    docs = documents(spark, tables_dir)
    found = score(docs, ~held_out(7))
    return found.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain passages of the evaluation benchmark, and which."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return leaks(documents(spark, tables_dir), benchmark)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes among 40 training shards of near-equal bytes."""
    found = shard(documents(spark, tables_dir), 40)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", law, "shard", F.col("position").alias("slot"), grown, F.col("slot").alias("virtual_slot"), "version")


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two vocabularies' tokens stand for each other in all documents, for moving a model to another tokenizer."""
    return align(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def rebuilt_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that share beginnings as branched chats do: each starts with up to 5 turns of the one that heads its hundred.

    ``turns`` is written first, since both the conversations and their heads come from it.
    """
    folder = new_run_dir(turns.sparkSession, "conversations")
    turn_lists(turns).write.parquet(folder)
    own = turns.sparkSession.read.parquet(folder)
    heads = own.where("id % 100 = 0").select(F.col("id").alias("head"), F.slice("turns", 1, 5).alias("shared"))
    taken = F.coalesce((F.crc32(F.col("id").cast("string")) % 6).cast("int"), F.lit(0))
    start = F.coalesce(F.slice("shared", F.lit(1), taken), F.slice("turns", 1, 0))
    rest = F.slice("turns", taken + 1, F.size("turns"))
    return own.join(heads, F.col("id") - F.col("id") % 100 == F.col("head"), "left").select("id", F.concat(start, rest).alias("turns"))


def conversation_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every start that conversations share, and the characters that a cache of it saves."""
    turns = spark.read.parquet(table_path(tables_dir, "conversations"))
    return trie(rebuilt_conversations(turns)).withColumnRenamed("saved", "saved_tokens")
