"""Predefined corpus queries over a directory of Parquet tables.

Each takes ``(spark, data_dir)``, applies one operator to a whole table and returns flat columns,
with digests in place of long values. The tables are ``documents`` (doc_id, text), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.decontamination import find_contamination
from clientela.llm.exact_dedup import find_exact_duplicates
from clientela.llm.license_templates import BASE_PHRASES
from clientela.llm.licenses import scan_licenses
from clientela.llm.near_dedup import find_near_duplicates
from clientela.llm.packing import pack_documents
from clientela.llm.quality import score_quality, train_quality_model
from clientela.llm.substring_dedup import remove_duplicate_substrings
from clientela.llm.token_files import read_token_files, write_token_files
from clientela.llm.tokenizing import get_vocabulary_path
from clientela.llm.toxicity import score_toxicity, train_toxicity_model
from clientela.llm.warc_pages import archive_pages, restore_pages
from clientela.plans.staging import new_scratch_folder

# Vocabularies and end-of-document token ids for packed sequences and token files.
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
FILE_VOCABULARY = "byte_bpe_50k.json"
FILE_END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and ``column`` (aliased to ``label``) from the ``labels`` table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def round_trip_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``output`` and read them back."""
    output_dir = output or new_scratch_folder(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), output_dir)
    size = F.length("payload").cast("bigint")
    digests = {"payload_bytes": size, "payload_digest": F.sha1("payload")}
    restored = restore_pages(spark, output_dir, **digests)
    return restored.select("page_id", *digests, "record_type", "refers_to")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the copy to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions, with base phrase counts and positions.

    ``score`` is the similarity of the document's best match, or 0 if it has none.
    """

    def join_labels(matches_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(matches_column)["label"])), ","
        )

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and flag contaminated documents."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=4).drop("text_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in spans of 13 or more that duplicate an earlier document."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    model = train_quality_model(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _with_prediction(score_quality(docs, model), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and nearest example, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    model = train_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    nearest_example = F.get("evidence", 0)["doc_id"].alias("nearest_example")
    return _with_prediction(score_toxicity(docs, model), held_out, nearest_example)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    return _with_checksum(
        pack_documents(docs, get_vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID)
    )


def round_trip_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files in ``output`` and read them back."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = output or new_scratch_folder(spark, "tokens")
    write_token_files(
        docs, output_dir, get_vocabulary_path(FILE_VOCABULARY), FILE_END_ID
    )
    return _with_checksum(read_token_files(spark, output_dir))


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _with_prediction(
    scores: DataFrame, held_out: Column, *extra_columns: Column
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return scores.select("doc_id", is_held_out, "score", predicted, *extra_columns)
