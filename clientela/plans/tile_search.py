"""Final stage of the set similarity join: compute Jaccard similarity within each shuffled tile."""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Keeps floating-point error from ruling out a pair that lies exactly on the threshold.
EPSILON = 1e-9
# Cost of assigning a set to one more bucket, measured in sketch comparisons.
SPLIT_COST = 12
# A split is discarded if more than this fraction of the comparisons remains.
MAX_SPLIT_WORK_RATIO = 0.9
# Approximate number of pairs or tokens processed per chunk, to bound memory usage.
STEP = 1 << 17
SKETCH_SEEDS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def similar_in_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the similar pairs in each tile. Rows must be sorted by ``tile`` and token count."""
    for table in _iter_complete_tiles(batches):
        token_sets = _TokenSets(table, threshold)
        ids = table["id"].combine_chunks()
        columns = (table[name].to_numpy() for name in ("tile", "place", "skipped"))
        for members in token_sets.split(
            token_sets.members(np.arange(len(table)), *columns)
        ):
            for a, b, similarity in token_sets.compare(members):
                pairs = {"a": ids.take(a), "b": ids.take(b), "similarity": similarity}
                yield pa.record_batch(pairs)


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, last_tile = [], None
    for batch in filter(len, batches):
        tile = batch["tile"].to_numpy()
        split_idx = int(np.searchsorted(tile, tile[-1]))
        if split_idx or (buffered and tile[-1] != last_tile):
            yield pa.Table.from_batches([*buffered, batch[:split_idx]])
            buffered = []
        buffered.append(batch[split_idx:])
        last_tile = tile[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


class _BucketMembers(NamedTuple):
    """Sets sorted by bucket and length. Each is compared with the next ``partners`` sets."""

    row: np.ndarray
    bucket: np.ndarray
    place: np.ndarray
    skipped: np.ndarray
    partners: np.ndarray


class _TokenSets:
    """Token sets of one or more tiles, flattened into a single array."""

    def __init__(self, table: pa.Table, threshold: float):
        token_lists = table["tokens"].combine_chunks()
        sizes = token_lists.value_lengths().to_numpy()
        self.threshold = threshold
        self.tokens = token_lists.flatten().to_numpy()
        self.slack = table["slack"].to_numpy()
        self.side = table["side"].to_numpy()
        self.length = sizes - 1
        self.end = np.cumsum(sizes)
        self.start = self.end - sizes
        self.index = np.repeat(np.arange(len(sizes)) << 32, sizes) + self.tokens
        # Each token flips one sketch bit, so the Hamming distance between two sketches is a lower
        # bound on the size of their sets' symmetric difference.
        tokens_u64 = np.append(0, self.tokens).view(np.uint64)
        bits = (
            np.uint64(1) << (tokens_u64 * np.uint64(seed) >> 58)
            for seed in SKETCH_SEEDS
        )
        self.sketches = [np.bitwise_xor.accumulate(bit) for bit in bits]

    def members(
        self, row: np.ndarray, key: np.ndarray, place: np.ndarray, skipped: np.ndarray
    ) -> _BucketMembers:
        """Bucket sets by consecutive equal ``key`` and count candidates using a length filter.

        The more tokens a set has skipped, the lower the maximum length of its candidates.
        """
        bucket = np.cumsum(np.append(False, key[1:] != key[:-1]))
        length = self.length[row]
        overlap_ratio = max(self.threshold / (1 + self.threshold), EPSILON)
        max_length = (
            ((length - skipped + EPSILON) / overlap_ratio - length)
            .clip(0, 2**31)
            .astype(np.int64)
        )
        last_idx = (
            np.searchsorted(
                (bucket << 32) + length, (bucket << 32) + max_length, "right"
            )
            - 1
        )
        return _BucketMembers(
            row, bucket, place, skipped, (last_idx - np.arange(len(row))).clip(0)
        )

    def split(self, members: _BucketMembers) -> Iterator[_BucketMembers]:
        """Recursively split buckets by their next token while doing so reduces comparisons."""
        row, bucket, place, skipped, partners = members
        fanout = np.minimum(self.slack[row] - skipped, self.length[row] - place) + 1
        pair_counts = np.bincount(bucket, partners)
        cost = np.bincount(bucket, fanout)
        should_split = (cost > 0) & (pair_counts > cost * SPLIT_COST)
        to_split = np.flatnonzero(should_split[bucket])
        for chunk in _split_by_workload(
            to_split, np.cumsum(cost * should_split)[bucket[to_split]]
        ):
            idx, skip = _repeat_with_index(chunk, fanout[chunk])
            key = (bucket[idx] << 32) + self.tokens[
                self.start[row[idx]] + place[idx] + skip
            ]
            order = np.argsort(key, kind="stable")
            idx = idx[order]
            skip = skip[order]
            key = key[order]
            children = self.members(
                row[idx], key, place[idx] + skip + 1, skipped[idx] + skip
            )
            should_split &= (
                np.bincount(key >> 32, children.partners, len(pair_counts))
                <= pair_counts * MAX_SPLIT_WORK_RATIO
            )
            yield from self.split(
                children._replace(partners=children.partners * should_split[key >> 32])
            )
        yield members._replace(partners=partners * ~should_split[bucket])

    def compare(self, members: _BucketMembers) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row pairs that meet the threshold, with their Jaccard similarity.

        To avoid duplicates, a pair is emitted only from the bucket of its first common tokens.
        """
        for left, right in self._candidates(members):
            a = members.row[left]
            b = members.row[right]
            place = members.place[left]
            pair_idx, offset = _repeat_with_index(np.arange(len(a)), self.length[a] + 1)
            lookup_keys = (b[pair_idx] << 32) + self.tokens[
                self.start[a][pair_idx] + offset
            ]
            found = self.index[np.searchsorted(self.index, lookup_keys)] == lookup_keys
            overlap = np.bincount(pair_idx, found) - 1
            similarity = overlap / (self.length[a] + self.length[b] - overlap)
            prefix_overlap = np.bincount(pair_idx, found & (offset < place[pair_idx]))
            mask = (similarity >= self.threshold) & (
                prefix_overlap == place - members.skipped[left]
            )
            if mask.any():
                yield a[mask], b[mask], similarity[mask]

    def _candidates(
        self, members: _BucketMembers
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs, pruned by the Hamming distance between their suffix sketches."""
        row, _, place, skipped, partners = members
        max_diff = (
            self.length[row] * (1 - self.threshold) / (1 + self.threshold)
            - skipped
            + EPSILON
        )
        start = self.start[row] + place
        end = self.end[row]
        suffix_sketches = [sketch[start] ^ sketch[end] for sketch in self.sketches]
        probes = np.flatnonzero(partners)
        for chunk in _split_by_workload(probes, np.cumsum(partners[probes])):
            a, offset = _repeat_with_index(chunk, partners[chunk])
            b = a + offset + 1
            for suffix in suffix_sketches:
                passed = np.flatnonzero(
                    np.bitwise_count(suffix[a] ^ suffix[b]) <= max_diff[a] + max_diff[b]
                )
                a, b = a[passed], b[passed]
            joinable = np.flatnonzero(self.side[row[a]] + self.side[row[b]] == 0)
            for pair_chunk in _split_by_workload(
                joinable, np.cumsum(self.length[row[a[joinable]]])
            ):
                yield a[pair_chunk], b[pair_chunk]


def _split_by_workload(
    values: np.ndarray, cumulative_work: np.ndarray
) -> list[np.ndarray]:
    return (
        np.split(values, np.flatnonzero(np.diff(cumulative_work // STEP)) + 1)
        if len(values)
        else []
    )


def _repeat_with_index(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value repeated ``counts`` times, with the zero-based index of each copy."""
    repeated = np.repeat(values, counts)
    return repeated, np.arange(len(repeated)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )
