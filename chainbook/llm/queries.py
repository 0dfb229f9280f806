"""The text operators applied to whole tables: functions of ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``pages`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.llm import (
    class_model,
    exact_duplicates,
    html_text,
    license_scan,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    sharding,
    subwords,
    toxicity,
    whitening,
)

SHARDS = 16
SEQUENCE_LENGTH = 1024
SEGMENTATIONS = 2
COMPONENTS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file, in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the weakly supervised verdict on every document."""
    return quality_rules.judge(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def document_log_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under the class-based bigram model."""
    return class_model.score_texts(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one more."""
    placed = sharding.shard_rows(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it is linked to."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with its text."""
    return exact_duplicates.duplicate_report(_table(spark, data_dir, "documents"))


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sampled segmentations of every document into subwords."""
    return subwords.sample_segmentations(
        _table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), SEGMENTATIONS
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences: where every piece of every document stands."""
    return packing.pack_documents(
        _table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), SEQUENCE_LENGTH
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mixture of sources takes."""
    plan = mixing.mixture_plan(_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding on the leading components, a row for each."""
    vectors = _table(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(vectors, components=COMPONENTS)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    error = whitening.identity_error(vectors, model)
    shares = F.array(*[F.lit(float(value / model.trace)) for value in model.values]).cast("array<double>")
    return (
        whitening.whiten(vectors, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(model.rows).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
