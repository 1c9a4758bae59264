"""Write a corpus as compressed token ids in ``doc_id`` order, and read it back.

The output folder contains ``part-*.pfor`` files, whose names sort in token stream order, and a
Parquet ``manifest`` table with each file's ``start`` offset in the global stream. The manifest is
written last, so a folder without one is incomplete. File layout::

    blocks of 128 ids (see `pfor`), which may span document boundaries
    byte offset of each block, plus the final end offset           i64 each
    for each document: doc_id i64 | has_id u8 | n_tokens i64
    number of blocks i64 | number of documents i64 | "PFORTOK1"
"""

import struct
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm import pfor, scanning
from clientela.llm.corpus import texts
from clientela.llm.tokenizing import TOKEN_ID_DTYPE, broadcast_encoder
from clientela.plans.ordering import add_running_totals
from clientela.plans.staging import repartition_for_fanout
from clientela.sources.task_files import (
    Batches,
    TaskFolder,
    resolve_task_folder,
    write_files,
)

MAGIC = b"PFORTOK1"
FOOTER_FORMAT = "<qq8s"
BLOCK_OFFSET_DTYPE = np.dtype("<i8")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
TOKENS_PER_FILE = 1 << 26
TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the ids to a new ``folder``.

    A null or empty text produces only ``end_id``. Rows that share a ``doc_id`` are all written,
    in an order determined by their texts, and null ids sort last. Documents never span files, and
    files roll over soon after reaching ``tokens_per_file`` ids. Empty input produces no token files.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def write_partition(target: TaskFolder, batches: Batches) -> Batches:
        chunks = scanning.iter_chunks(batches)
        for file_index, first_chunk in enumerate(chunks):
            temp_file, stream = target.create_draft()
            with stream:
                writer = _FileWriter(stream)
                for chunk in chain([first_chunk], chunks):
                    writer.add(
                        chunk["doc_id"], *get_encoder().encode(chunk["text"], end_id)
                    )
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
            name = f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}.pfor"
            yield pa.record_batch(
                {"draft": [temp_file], "name": [name], "n_tokens": [writer.n_tokens]}
            )

    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("text_key")]
    sorted_docs = (
        texts(docs).repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    files = write_files(sorted_docs, folder, write_partition, "n_tokens bigint")
    file_offsets = add_running_totals(files, [], ["name"], end=F.col("n_tokens"))
    manifest = file_offsets.select(
        "name", (F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary value of packed little-endian unsigned 32-bit integers.
    """
    source = resolve_task_folder(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        filesystem, path = source.connect()
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['name']}") as stream:
                yield from TokenFile(stream).batches(entry["start"])

    manifest = repartition_for_fanout(spark.read.parquet(f"{folder}/manifest"), "name")
    return manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access token file reader that decodes only the blocks it needs."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        footer_offset = stream.size() - struct.calcsize(FOOTER_FORMAT)
        footer = stream.read_at(struct.calcsize(FOOTER_FORMAT), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, _ = struct.unpack(FOOTER_FORMAT, footer)
        index_size = (n_blocks + 1) * BLOCK_OFFSET_DTYPE.itemsize
        metadata_size = index_size + n_documents * DOCUMENT_DTYPE.itemsize
        metadata = stream.read_at(metadata_size, footer_offset - metadata_size)
        self._block_starts = np.frombuffer(metadata[:index_size], BLOCK_OFFSET_DTYPE)
        self.documents = np.frombuffer(metadata[index_size:], DOCUMENT_DTYPE)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the file's token ids in the range ``[start, end)``."""
        first_block, offset = divmod(start, pfor.BLOCK_SIZE)
        bounds = self._block_starts[first_block : -(-end // pfor.BLOCK_SIZE) + 1]
        data = self._stream.read_at(bounds[-1] - bounds[0], bounds[0])
        return pfor.decode(data, bounds[:-1] - bounds[0])[offset : offset + end - start]

    def batches(self, file_start: int) -> Batches:
        """Yield the file's documents in batches of roughly ``TOKENS_PER_READ`` tokens."""
        bounds = scanning.lengths_to_bounds(self.documents["n_tokens"])
        for start, end in pairwise(
            scanning.run_bounds(bounds[:-1] // TOKENS_PER_READ).tolist()
        ):
            documents = self.documents[start:end]
            batch_bounds = bounds[start : end + 1]
            ids = self.ids(batch_bounds[0], batch_bounds[-1]).astype(
                TOKEN_ID_DTYPE, copy=False
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": batch_bounds[:-1] + file_start,
                    "n_tokens": np.diff(batch_bounds),
                    "ids": scanning.to_binary_column(
                        ids, batch_bounds - batch_bounds[0]
                    ),
                }
            )


class _FileWriter:
    """Writes blocks as they fill, buffering the block index and document table until ``finish``."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, self.n_tokens = stream, 0
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._block_starts = [np.zeros(1, BLOCK_OFFSET_DTYPE)]
        self._documents = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        documents = np.empty(len(doc_ids), DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        documents["n_tokens"] = np.diff(bounds)
        self._documents.append(documents)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(
            ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._pending)
        index = np.concatenate(self._block_starts).astype(BLOCK_OFFSET_DTYPE)
        documents = np.concatenate(self._documents)
        self._stream.write(index.tobytes() + documents.tobytes())
        self._stream.write(
            struct.pack(FOOTER_FORMAT, len(index) - 1, len(documents), MAGIC)
        )

    def _write_blocks(self, ids: np.ndarray) -> None:
        if len(ids):
            data, bounds = pfor.encode(ids)
            self._stream.write(data)
            self._block_starts.append(self._block_starts[-1][-1] + bounds[1:])
