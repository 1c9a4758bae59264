"""A Spark data source for WARC files that reads headers first and payloads only on demand.

Files are grouped into partitions of similar size. Filters on ``path`` prune files, and filters on
header columns are evaluated before a record's block is read.
"""

import heapq
import io
import json
import operator
import zlib
from collections.abc import Iterator, Sequence
from math import ceil

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clientela.llm.warc_records import parse_http_message, read_records
from clientela.plans.projection import with_pushdown_barrier
from clientela.sources.task_files import TaskFolder, resolve_task_folder

COLUMNS = {
    "path": "string",
    "record_index": "bigint",
    "record_type": "string",
    "record_id": "string",
    "date": "string",
    "target_uri": "string",
    "refers_to": "string",
    "payload_digest": "string",
    "content_type": "string",
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_status": "int",
    "payload": "binary",
}
# Columns that map directly to a single WARC header.
HEADER_NAMES = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "content_type": "content-type",
}
PUSHDOWN_COLUMNS = {"path", "record_index", "content_length", *HEADER_NAMES}
COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
SUFFIXES = (".warc", ".warc.gz")
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 4 << 20
RECORD_BYTES = 1024


def read_warc(
    spark: SparkSession,
    location: str,
    predicate: Column | str = "true",
    columns: Sequence[str] = tuple(COLUMNS),
) -> DataFrame:
    """Read a WARC file, or all ``.warc`` and ``.warc.gz`` files in a folder, as one row per record.

    ``payload`` is the body for HTTP messages and the whole block otherwise. Blocks are only read if
    ``columns`` includes ``payload`` or ``http_status``. Missing headers are null. An empty file or
    folder produces no rows, and a corrupt file fails the job with an error that names the file.

    Only records matching ``predicate`` are returned, and it is pushed down. Later filters are not:
    Spark caches the filters last pushed into a loaded Python source, and would apply one query's
    filter to the next. ``spark.read.format("warc")`` has no pushdown barrier, so load it once per
    query.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    folder = resolve_task_folder(spark, location)
    records = spark.read.load(
        folder.uri,
        WarcSource.name(),
        ", ".join(f"{name} {COLUMNS[name]}" for name in columns),
        # Spark redacts options with "secret" in their name from its logs.
        secretSettings=json.dumps(folder.settings),
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    return with_pushdown_barrier(records.where(predicate))


class WarcSource(DataSource):
    """The ``warc`` data source. Options: ``path``, ``minPartitions`` and ``partitionBytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)


class WarcReader(DataSourceReader):
    """Plans and reads the input partitions of a single scan."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema, self._filters = schema, []
        self._folder = TaskFolder(
            options["path"], json.loads(options.get("secretSettings", "{}"))
        )
        self._min_partitions = int(options.get("minPartitions", 1))
        self._partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Push down filters on ``PUSHDOWN_COLUMNS`` and return the rest for Spark to evaluate."""
        self._filters = [
            f for f in filters if _get_filter_column(f) in PUSHDOWN_COLUMNS
        ]
        return [f for f in filters if _get_filter_column(f) not in PUSHDOWN_COLUMNS]

    def partitions(self) -> list[InputPartition]:
        """Greedily assign whole files, largest first, to the currently smallest partition."""
        path_filters = [f for f in self._filters if _get_filter_column(f) == "path"]
        matching_files = [
            (file.size, file.path)
            for file in self._archives()
            if all(_evaluate_filter(f, {"path": file.path}) for f in path_filters)
        ]
        num_partitions = ceil(
            sum(size for size, _ in matching_files) / self._partition_bytes
        )
        num_partitions = max(
            min(max(num_partitions, self._min_partitions), len(matching_files)), 1
        )
        size_heap = [(0, index) for index in range(num_partitions)]
        paths = [[] for _ in range(num_partitions)]
        for size, path in sorted(matching_files, reverse=True):
            partition_size, index = size_heap[0]
            paths[index].append(path)
            heapq.heapreplace(size_heap, (partition_size + size, index))
        return list(map(InputPartition, paths))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield matching records from the partition's files in Arrow batches of bounded size."""
        schema = to_arrow_schema(self._schema)
        rows = []
        buffered_bytes = 0
        filesystem, _ = self._folder.connect()
        for path in partition.value:
            for row in self._rows(filesystem, path):
                rows.append(row)
                buffered_bytes += RECORD_BYTES + len(row.get("payload", b""))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _archives(self) -> list[pyarrow.fs.FileInfo]:
        filesystem, root = self._folder.connect()
        if (root_info := filesystem.get_file_info(root)).is_file:
            return [root_info]
        entries = filesystem.get_file_info(
            pyarrow.fs.FileSelector(root, recursive=True)
        )
        return [
            file
            for file in entries
            if file.is_file and file.path.lower().endswith(SUFFIXES)
        ]

    def _rows(self, filesystem: pyarrow.fs.FileSystem, path: str) -> Iterator[dict]:
        needs_block = {"payload", "http_status"} & set(self._schema.names)
        try:
            with io.BufferedReader(filesystem.open_input_file(path), 1 << 18) as file:
                for index, (headers, read_block) in enumerate(read_records(file)):
                    row = {
                        column: headers.get(name)
                        for column, name in HEADER_NAMES.items()
                    }
                    row["content_length"] = int(headers["content-length"])
                    row.update(path=path, record_index=index, headers=headers)
                    if not all(_evaluate_filter(f, row) for f in self._filters):
                        continue
                    if needs_block:
                        row["payload"] = read_block()
                        if (
                            headers.get("content-type", "")
                            .lower()
                            .startswith("application/http")
                        ):
                            row["http_status"], row["payload"] = parse_http_message(
                                row["payload"]
                            )
                    yield row
        except (ValueError, EOFError, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def _get_filter_column(condition: Filter) -> str:
    is_negation = isinstance(condition, datasource.Not)
    return (
        _get_filter_column(condition.child)
        if is_negation
        else ".".join(condition.attribute)
    )


def _evaluate_filter(condition: Filter, row: dict) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, where comparing with null returns ``None``."""
    if isinstance(condition, datasource.Not):
        result = _evaluate_filter(condition.child, row)
        return None if result is None else not result
    value = row[condition.attribute[0]]
    if isinstance(condition, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(condition, datasource.IsNull)
    if isinstance(condition, datasource.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, datasource.In):
        return value in condition.value or (None if None in condition.value else False)
    return COMPARISONS[type(condition)](value, condition.value)
