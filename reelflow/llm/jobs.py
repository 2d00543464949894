"""The text operators as jobs over a folder of tables, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.archives import read_archives, write_archives
from reelflow.llm.collocations import mine_collocations
from reelflow.llm.common import table
from reelflow.llm.exact_duplicates import label_exact_duplicates
from reelflow.llm.exact_search import top_inner_products
from reelflow.llm.line_duplicates import drop_repeated_lines
from reelflow.llm.near_duplicates import near_duplicate_groups
from reelflow.llm.neighbours import nearest_neighbours
from reelflow.llm.packing import pack_documents
from reelflow.llm.quality import score_quality, train_quality
from reelflow.llm.sentencepiece_codec import encode_documents
from reelflow.llm.sharding import shard_by_bytes
from reelflow.llm.toxicity import score_toxicity, train_toxicity
from reelflow.session import fresh_run_folder


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text (ignoring the case of A-Z), and which row of each text stays."""
    return label_exact_duplicates(table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with a checksum of its ids."""
    return pack_documents(table(spark, root, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 24 shards of nearly equal bytes."""
    return shard_by_bytes(table(spark, root, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sentencepiece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to the same text."""
    return encode_documents(table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write every page into Zstandard-compressed web archives, then read them back record by record."""
    pages = table(spark, root, "pages")
    id_type = pages.schema["page_id"].dataType
    archives = write_archives(pages, fresh_run_folder(spark, "page-archives"))
    return read_archives(archives, payloads=False).select(
        F.col("id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"), "url",
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labels of four documents in five.

    The fifth is held out: documents whose id, as text, has a CRC-32 divisible by 5.
    """
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = docs.select("doc_id", "text").join(
        table(spark, root, "labels").where(~held_out).select("doc_id", "toxic"), "doc_id"
    )
    score = F.col("toxicity")
    return score_toxicity(docs.select("doc_id", "text"), train_toxicity(labelled)).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, judged by a model that no hand-made label has touched."""
    docs = table(spark, root, "documents")
    score = F.col("quality")
    return score_quality(docs.select("doc_id", "text"), train_quality(docs)).select(
        "doc_id", score.alias("score"), (score >= 0.5).alias("kept")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every vector whose id is divisible by 50."""
    vectors = table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def greatest_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten other vectors with the greatest inner product with every vector whose id is divisible by 100."""
    vectors = table(spark, root, "embeddings")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word runs, directly or through others."""
    return near_duplicate_groups(table(spark, root, "documents"), words=3, percent=90)


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one; n_chars is counted anew."""
    return drop_repeated_lines(table(spark, root, "documents")).withColumn("n_chars", F.length("text"))


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2000 phrases whose words meet far more often than by chance."""
    return mine_collocations(table(spark, root, "documents"))
