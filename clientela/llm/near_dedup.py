"""Cluster near-duplicate documents using MinHash LSH, odd sketches and exact Jaccard similarity.

Documents with identical shingle sets become one node, and nodes with a matching band share a
bucket. Only connected components are needed, so a bucket's pairs are never enumerated. The first
pass compares each node with the pivot (minimum node) of each of its buckets, which resolves large
clusters in linear time. In buckets that still span several components, the second pass compares
nodes outside the largest component with all other nodes, covering every edge that could merge two
components. Where boilerplate has skewed a bucket with unrelated nodes, those with too many unique
shingles to match are pruned first.

Each comparison group (``room``) has probe nodes (``is_seeker``) that are compared with its other
nodes, in tiles of bounded size. Odd sketches select the candidates in each tile. Text is fetched
only for those candidates, and a tile emits only edges that merge components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm import minhash, scanning
from clientela.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    materialise,
    texts,
    exclude_docs,
)
from clientela.plans.components import connected_components
from clientela.plans.joins import lookup_join
from clientela.plans.staging import repartition_for_fanout
from clientela.sources.task_files import Batches

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80
# Each side of a tile holds about this many shingles, and at most about this many nodes.
TILE_SHINGLES = 500_000
TILE_NODES = 500
SIGNATURE_SCHEMA = """doc_id bigint, text_key bigint, n_shingles bigint, set_key binary,
    bands array<bigint>, sketch binary"""
TILE_MEMBER_COLUMNS = [
    "tile",
    "node",
    "component",
    "is_seeker",
    "seeks",
    "is_sought",
    "n_shingles",
    "sketch",
]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than a
    shingle yields one shingle; null or blank texts match nothing. Each row gets ``n_shingles``,
    ``component_id`` (the minimum ``doc_id`` in its component) and ``kept`` (whether that is its own
    id), so duplicate rows get the same result. Every edge is verified on the full sets; the false
    negative rate at the threshold is below 1 in 100,000. ``tile_nodes`` affects only performance.
    """
    compute_signatures = partial(
        _compute_signature_batches,
        width=shingle_words,
        band=minhash.choose_band_width(percent / 100),
    )
    signatures = materialise(
        texts(docs).mapInArrow(compute_signatures, SIGNATURE_SCHEMA)
    )
    nodes = materialise(_deduplicate_shingle_sets(signatures))
    bucket_members = materialise(_find_shared_buckets(nodes))
    candidate_nodes = materialise(
        nodes.drop("bands").join(
            bucket_members.select("node").distinct(), "node", "semi"
        )
    )
    node_lookup = broadcast_if_small(candidate_nodes.select(*ROW_KEY, "node"))
    candidate_texts = lookup_join(texts(docs), node_lookup, ROW_KEY).select(
        "node", "text"
    )
    node_texts = materialise(candidate_texts.dropDuplicates(["node"]))

    def merge_components(components: DataFrame, rooms: DataFrame) -> DataFrame:
        tile_members = _seats(lookup_join(rooms, components, ["node"]), tile_nodes)
        candidates = _partition_by_tile(tile_members).mapInArrow(
            partial(_filter_candidates, percent=percent), tile_members.schema
        )
        verify = partial(_verify_candidates, width=shingle_words, percent=percent)
        edges = _partition_by_tile(
            lookup_join(candidates, node_texts, ["node"])
        ).mapInArrow(verify, "a long, b long")
        roots = connected_components(edges).withColumnRenamed("node", "component")
        with_roots = lookup_join(components, roots, ["component"], "left")
        return materialise(
            with_roots.withColumn("component", F.coalesce("root", "component")).drop(
                "root"
            )
        )

    components = merge_components(
        candidate_nodes.withColumn("component", F.col("node")),
        _build_pivot_groups(bucket_members),
    )
    groups = materialise(_build_cross_component_groups(bucket_members, components))
    is_skewed = F.col("seekers") > tile_nodes
    if not (skewed_groups := groups.filter(is_skewed)).isEmpty():
        linkable_nodes = _filter_linkable_nodes(
            skewed_groups, node_texts, shingle_words, percent
        )
        groups = groups.filter(~is_skewed).union(
            lookup_join(skewed_groups, linkable_nodes, ["node"], "left_semi")
        )
    components = merge_components(components, groups.drop("component"))
    return _assign_component_ids(signatures, nodes, components)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep only the minimum ``doc_id`` in each cluster found by :func:`find_near_duplicates`."""
    return exclude_docs(
        docs, find_near_duplicates(docs, shingle_words, percent).filter(~F.col("kept"))
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty shingle set, keeping its first document."""
    first_doc = F.min(
        F.struct(F.col("doc_id").isNull(), *ROW_KEY, "n_shingles", "bands", "sketch")
    )
    return (
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(first_doc.alias("first"))
        .select(F.monotonically_increasing_id().alias("node"), "set_key", "first.*")
        .drop("col1")
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's minimum node as ``pivot``."""
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    aggregations = F.min("node").alias("pivot"), F.count("*").alias("size")
    buckets = entries.groupBy("bucket").agg(*aggregations)
    return lookup_join(
        entries,
        broadcast_if_small(buckets.filter(F.col("size") > 1).drop("size")),
        ["bucket"],
    )


def _build_pivot_groups(bucket_members: DataFrame) -> DataFrame:
    """Build a comparison group from each pivot's buckets, with the pivot as the only probe."""
    is_pivot = F.col("node") == F.col("pivot")
    groups = bucket_members.select(
        F.col("pivot").alias("room"), "node", is_pivot.alias("is_seeker")
    )
    return groups.distinct()


def _build_cross_component_groups(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Build a comparison group for each bucket that still spans multiple components.

    Nodes outside the largest component are the probes. The pivot is excluded because it has
    already been compared with the whole bucket.
    """
    non_pivots = bucket_members.filter(F.col("node") != F.col("pivot"))
    with_components = lookup_join(
        non_pivots, components.select("node", "component"), ["node"]
    )
    largest = F.max(F.struct("count", "component")).alias("largest")
    unresolved_buckets = (
        with_components.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest, (F.sum("count") - F.max("count")).alias("seekers"))
        .filter(F.col("seekers") > 0)
    )
    is_probe = F.col("component") != F.col("largest.component")
    return lookup_join(with_components, unresolved_buckets, ["bucket"]).select(
        F.col("bucket").alias("room"),
        "node",
        "component",
        "seekers",
        is_probe.alias("is_seeker"),
    )


def _filter_linkable_nodes(
    skewed_groups: DataFrame, node_texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Keep nodes that could match: at least ``percent`` of their shingles are in other components."""

    def extract_shingles(batches: Batches) -> Batches:
        for chunk in scanning.iter_chunks(batches):
            shingle_sets = minhash.build_shingle_sets(chunk["text"], width)
            shingle_lists = pa.array(
                [shingles.view(np.int64) for shingles in shingle_sets],
                pa.list_(pa.int64()),
            )
            yield chunk.drop_columns("text").append_column("shingles", shingle_lists)

    shingles = (
        node_texts.join(skewed_groups.select("node", "component").distinct(), "node")
        .mapInArrow(
            extract_shingles, "node bigint, component bigint, shingles array<bigint>"
        )
        .withColumn("size", F.size("shingles"))
        .select("node", "component", "size", F.explode("shingles").alias("shingle"))
    )
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    shared_shingles = shingles.groupBy("shingle").agg(is_shared).filter("is_shared")
    shared_counts = (
        lookup_join(shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("node", "size")
        .count()
    )
    return shared_counts.filter(100 * F.col("count") >= percent * F.col("size"))


def _seats(rooms: DataFrame, tile_nodes: int) -> DataFrame:
    """Split each comparison group into tiles that pair every probe block with every node block."""
    rooms = materialise(
        rooms.select("room", "node", "component", "is_seeker", "n_shingles", "sketch")
    )
    weight = F.least(
        F.greatest("n_shingles", F.lit(TILE_SHINGLES // tile_nodes)),
        F.lit(TILE_SHINGLES),
    )
    grid_sizes = rooms.groupBy("room").agg(
        F.ceil(F.sum(F.when(F.col("is_seeker"), weight)) / TILE_SHINGLES).alias("rows"),
        F.ceil(F.sum(weight) / TILE_SHINGLES).alias("columns"),
    )
    row, column = (
        F.pmod(F.xxhash64("node"), F.col(dimension))
        for dimension in ("rows", "columns")
    )

    def make_coordinate(i: Column, j: Column) -> Column:
        return F.struct(i.alias("i"), j.alias("j"))

    column_tiles = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1), lambda i: make_coordinate(i, column)
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1), lambda j: make_coordinate(row, j)
    )
    coordinates = F.when(
        F.col("is_seeker"), F.array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    member_columns = {
        "tile": F.xxhash64("room", "i", "j"),
        "seeks": F.col("is_seeker") & (F.col("i") == row),
        "is_sought": F.col("j") == column,
    }
    tile_members = lookup_join(rooms, grid_sizes, ["room"]).select(
        "*", F.inline(coordinates)
    )
    return tile_members.withColumns(member_columns).select(*TILE_MEMBER_COLUMNS)


def _partition_by_tile(tile_members: DataFrame) -> DataFrame:
    return repartition_for_fanout(tile_members, "tile").sortWithinPartitions(
        "tile", "node"
    )


def _assign_component_ids(
    signatures: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    ids_by_component = components.groupBy("component").agg(
        F.min("doc_id").alias("linked_id")
    )
    ids_by_node = lookup_join(components, ids_by_component, ["component"]).select(
        "node", "linked_id"
    )
    ids_by_set = lookup_join(nodes, ids_by_node, ["node"], "left").select(
        "set_key", F.coalesce("linked_id", "doc_id").alias("lowest_id")
    )
    component_id = F.coalesce("lowest_id", "doc_id")
    return lookup_join(signatures, ids_by_set, ["set_key"], "left").select(
        *ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _compute_signature_batches(batches: Batches, width: int, band: int) -> Batches:
    for chunk in scanning.iter_chunks(batches):
        shingle_sets = minhash.build_shingle_sets(chunk["text"], width)
        signatures = minhash.compute_signatures(shingle_sets)
        bands = minhash.bands(signatures, band)
        sketches = minhash.compute_odd_sketches(signatures)
        row_offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32)
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ROW_KEY},
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_key": pa.array(
                    [xxhash.xxh3_128_digest(s.tobytes()) for s in shingle_sets]
                ),
                "bands": pa.ListArray.from_arrays(
                    row_offsets * bands.shape[1], bands.ravel()
                ),
                "sketch": scanning.to_binary_column(
                    sketches.ravel(), row_offsets * sketches.shape[1]
                ),
            }
        )


class _Tile:
    """The members of one tile, with the set sizes and odd sketches used to prune candidate pairs."""

    def __init__(self, members: pa.RecordBatch, percent: int):
        self.seats, self.percent = members, percent
        self.limit = minhash.sketch_distance_limit(percent / 100)
        self.nodes, self.sizes, self.is_seeker, self.is_sought = (
            np.asarray(members[name])
            for name in ("node", "n_shingles", "is_seeker", "is_sought")
        )
        self.components = np.array(members["component"])
        self.seekers = np.flatnonzero(np.asarray(members["seeks"]))
        sketches = np.frombuffer(b"".join(members["sketch"].to_pylist()), np.uint64)
        self.sketches = sketches.reshape(members.num_rows, -1)

    def partners(self, probe: int) -> np.ndarray:
        """Return candidate row indices in other components; two probes are paired only once."""
        is_eligible = self.is_sought & (
            ~self.is_seeker | (self.nodes > self.nodes[probe])
        )
        size = self.sizes[probe]
        is_similar_size = 100 * np.minimum(
            self.sizes, size
        ) >= self.percent * np.maximum(self.sizes, size)
        candidates = np.flatnonzero(
            is_eligible & is_similar_size & (self.components != self.components[probe])
        )
        distances = np.bitwise_count(
            self.sketches[candidates] ^ self.sketches[probe]
        ).sum(axis=1)
        return candidates[distances <= self.limit]


def _iter_tiles(batches: Batches, percent: int) -> Iterator[_Tile]:
    def iter_tile_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            tile_ids = batch["tile"].to_numpy()
            for start, end in pairwise(scanning.run_bounds(tile_ids).tolist()):
                yield tile_ids[start], batch.slice(start, end - start)

    for _, parts in groupby(iter_tile_slices(), itemgetter(0)):
        yield _Tile(pa.concat_batches([part for _, part in parts]), percent)


def _filter_candidates(batches: Batches, percent: int) -> Batches:
    """Yield the rows that belong to at least one candidate pair in their tile."""
    buffer, buffered_rows = [], 0
    for tile in _iter_tiles(batches, percent):
        is_candidate = np.zeros(tile.seats.num_rows, bool)
        for probe in tile.seekers:
            candidates = tile.partners(probe)
            is_candidate[candidates] = True
            is_candidate[probe] |= len(candidates) > 0
        if is_candidate.any():
            buffer.append(tile.seats.filter(is_candidate))
            buffered_rows += is_candidate.sum()
        if buffered_rows >= TILE_NODES:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _verify_candidates(batches: Batches, width: int, percent: int) -> Batches:
    """Yield component edges verified by exact Jaccard similarity; a tile has fewer edges than rows."""
    for tile in _iter_tiles(batches, percent):
        shingle_sets = minhash.build_shingle_sets(tile.seats["text"], width)
        shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets = np.split(shingle_ids, np.cumsum(tile.sizes)[:-1])
        in_probe_set = np.zeros(len(shingles), bool)
        edges = []
        for probe in tile.seekers:
            candidates = tile.partners(probe)
            in_probe_set[shingle_sets[probe]] = True
            intersection_sizes = np.array(
                [
                    np.count_nonzero(in_probe_set[shingle_sets[other]])
                    for other in candidates
                ]
            )
            in_probe_set[shingle_sets[probe]] = False
            union_sizes = (
                tile.sizes[probe] + tile.sizes[candidates] - intersection_sizes
            )
            matches = candidates[100 * intersection_sizes >= percent * union_sizes]
            if len(matches):
                root, *other_components = scanning.distinct(
                    tile.components[[probe, *matches]]
                ).tolist()
                edges += [(other, root) for other in other_components]
                tile.components[np.isin(tile.components, other_components)] = root
        if edges:
            yield pa.record_batch(list(map(pa.array, zip(*edges))), ["a", "b"])
