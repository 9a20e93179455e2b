"""Pipeline from raw documents to packed training sequences, built on ``shelfwave.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``documents`` and ``labels``
tables. Every stage except the last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shelfwave.llm import queries
from shelfwave.llm.compression_quality import drop_low_quality
from shelfwave.llm.jaccard_join import drop_near_duplicates
from shelfwave.llm.mixing import SourceMix
from shelfwave.llm.personal_data import mask_spans, detect_pii_spans
from shelfwave.llm.staging import stage
from shelfwave.sources.datasets import DataFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier rejects."""
    return drop_low_quality(docs, queries.fit_quality_classifier(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags such as ``<EMAIL>``."""
    text = col("text")
    masked_df = docs.withColumn("text", mask_spans(text, detect_pii_spans(text)))
    return masked_df.withColumn("n_chars", length(text).cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source matches its target weight."""
    return SourceMix(docs, queries.weights_in_turn).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences. An upsampled document is packed once per copy."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet."""
    docs = DataFolder(spark, sf_dir).read("documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
