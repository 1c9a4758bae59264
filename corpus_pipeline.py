"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last filters ``docs`` without changing its columns.
See ``clientela.llm.corpus`` for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.corpus import materialise
from clientela.llm.decontamination import drop_contaminated
from clientela.llm.exact_dedup import drop_exact_duplicates
from clientela.llm.near_dedup import drop_near_duplicates
from clientela.llm.packing import pack_documents
from clientela.llm.quality import drop_low_quality, train_quality_model
from clientela.llm.queries import (
    PACKING_END_ID,
    PACKING_VOCABULARY,
    read_labels,
    read_table,
)
from clientela.llm.tokenizing import get_vocabulary_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labels in ``sf_dir`` and keep documents scoring at least 0.5."""
    training_data = read_table(spark, sf_dir, "documents"), read_labels(
        spark, sf_dir, "quality"
    )
    return drop_low_quality(docs, train_quality_model(*training_data))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity of five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with less than 5% overlap with benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized documents into 4,096-token sequences, with a checksum per piece."""
    pieces = pack_documents(
        docs, get_vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
