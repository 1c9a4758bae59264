"""Bin-pack tokenized documents into fixed-length sequences, splitting only oversized documents.

Spark tokenizes the documents, splits them into pieces and builds a histogram of piece lengths. The
plan computed from that histogram (see ``packing_plan``) places each piece by its rank among pieces
of equal length. The rank is the piece's rank within its partition plus the counts from preceding
partitions. This avoids shuffling all pieces of one length to a single task, even under heavy skew.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.llm import scanning
from clientela.llm.corpus import broadcast_if_small, materialise, texts
from clientela.llm.packing_plan import Configuration, plan_sequences
from clientela.llm.tokenizing import broadcast_encoder
from clientela.plans.joins import lookup_join
from clientela.sources.task_files import Batches

SEQUENCE_TOKENS = 4096
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, turn bigint"
SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_at",
)


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per document piece, with its assigned ``sequence_id`` and ``offset``.

    Each document's token ids end with ``end_id``, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split, into full pieces and a remainder. Each row has the
    ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, its ``length`` and its
    ``ids`` as little-endian uint32 values. Rows with null or duplicate ids are packed normally.
    The placement of equal-length pieces depends on how the input is partitioned.
    """
    spark = docs.sparkSession
    pieces = materialise(_split_into_pieces(docs, vocabulary, end_id, capacity))
    partition_counts = materialise(pieces.groupBy("length", "task").count())
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in partition_counts.groupBy("length").sum("count").collect():
        histogram[length] = count

    length_window = Window.partitionBy("length").orderBy("task")
    rank_offset = (F.sum("count").over(length_window) - F.col("count")).alias("before")
    partition_offsets = broadcast_if_small(
        partition_counts.select("length", "task", rank_offset)
    )
    ranked = lookup_join(pieces, partition_offsets, ["length", "task"])
    rank = F.col("before") + F.col("turn")
    # Safe to broadcast: the plan size is bounded by the capacity, regardless of data volume.
    slots = F.broadcast(
        spark.createDataFrame(_build_slot_table(plan_sequences(histogram)))
    )
    in_slot = (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    assigned = ranked.join(slots, (F.col("length") == F.col("slot_length")) & in_slot)
    return assigned.withColumn("nth", rank - F.col("first_rank")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        F.expr("first_sequence + nth div per_sequence").alias("sequence_id"),
        F.expr("first_at + nth % per_sequence * length").alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into per-sequence ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    ``task`` is the partition id, and ``turn`` is the rank among its pieces of equal length.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def tokenize_and_split(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        running_counts = np.zeros(capacity + 1, np.int64)
        for chunk in scanning.iter_chunks(batches):
            ids, doc_bounds = encoder().encode(chunk["text"], end_id)
            piece_counts = -(-np.diff(doc_bounds) // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = scanning.concat_ranges(
                np.zeros_like(piece_counts), piece_counts
            )
            piece_bounds = np.append(
                doc_bounds[doc_indices] + piece_indices * capacity, doc_bounds[-1]
            )
            lengths = np.diff(piece_bounds)
            length_counts = np.bincount(lengths, minlength=capacity + 1)
            local_ranks = np.empty_like(lengths)
            local_ranks[np.argsort(lengths, kind="stable")] = scanning.concat_ranges(
                running_counts, length_counts
            )
            running_counts += length_counts
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": scanning.to_binary_column(ids, piece_bounds),
                    "task": np.full(len(doc_indices), partition_id, np.int32),
                    "turn": local_ranks,
                }
            )

    return (
        texts(docs)
        .select("doc_id", "text")
        .mapInArrow(tokenize_and_split, PIECE_SCHEMA)
    )


def _build_slot_table(plan: list[tuple[Configuration, int]]) -> pa.Table:
    """Map piece rank ranges to sequence positions, with one row per configuration and length."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for lengths, n_sequences in plan:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * n_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return pa.table(dict(zip(SLOT_COLUMNS, columns)))
