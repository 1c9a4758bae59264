"""Direct file listing and I/O from Python tasks, for cases Spark's data sources cannot handle.

Tasks write to uniquely named hidden temporary files. Only files from attempts that Spark accepts
get their final names, so retried and speculative tasks produce no duplicate output.
"""

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from clientela.plans.staging import repartition_for_fanout, stage_as_table
from clientela.sources.filesystem import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

S3_SCHEMES = ("s3", "s3a", "s3n")
# Maps Arrow's S3 options to the equivalent Hadoop configuration keys.
S3_OPTIONS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "role_arn": "fs.s3a.assumed.role.arn",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}

LISTING_SCHEMA = (
    "path string, is_folder boolean, modificationTime timestamp, length bigint"
)
LISTING_BATCH_SIZE = 10_000
READ_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TaskFolder:
    """A folder URI and the cluster's file system ``settings`` that a task needs to access it."""

    uri: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def path(self) -> str:
        """The path in the format its file system expects."""
        scheme, host, path, *_ = urlsplit(self.uri)
        return (
            (host if scheme in S3_SCHEMES else "") + unquote(path)
            if scheme
            else self.uri
        )

    def connect(self) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return the Arrow file system and path. Schemes other than local and S3 need libhdfs."""
        scheme, host, *_ = urlsplit(self.uri)
        if scheme in ("", "file"):
            return pyarrow.fs.LocalFileSystem(), self.path
        if scheme in S3_SCHEMES:
            options = {
                option: self.settings.get(name) for option, name in S3_OPTIONS.items()
            }
            return pyarrow.fs.S3FileSystem(**options), self.path
        server = f"{scheme}://{host}"
        settings = dict(self.settings)
        return pyarrow.fs.HadoopFileSystem(server, 0, extra_conf=settings), self.path

    def create_draft(self) -> tuple[str, pa.NativeFile]:
        """Create a uniquely named hidden temporary file and return its name and output stream."""
        fs, path = self.connect()
        temp_name = f"_draft-{uuid.uuid4().hex}"
        return temp_name, fs.open_output_stream(
            f"{path}/{temp_name}", buffer_size=1 << 20
        )


def resolve_task_folder(spark: SparkSession, location: str) -> TaskFolder:
    """Resolve ``location`` for use in tasks, failing fast if Python cannot access it."""
    uri = Folder(spark, location).uri()
    settings = {}
    if not uri.startswith("file:"):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        settings = dict(hadoop_conf.getValByRegex(r"^d?fs\."))
    folder = TaskFolder(uri, settings)
    try:
        folder.connect()
    except OSError as error:
        raise ValueError(f"Python tasks cannot reach {uri}: {error}") from error
    return folder


def read_files(spark: SparkSession, location: str, suffix: str) -> DataFrame:
    """Recursively read the files at ``location`` whose lowercased names end in ``suffix``.

    The schema matches Spark's ``binaryFile`` source, but that source skips empty files and names
    starting with ``_`` or a dot. Subfolder listing is distributed across tasks.
    """
    folder = resolve_task_folder(spark, location)
    roots = [TaskFolder(uri).path for uri in Folder(spark, location).matches()]
    if not roots:
        raise FileNotFoundError(location)

    def build_listing(entries: list[pyarrow.fs.FileInfo]) -> pa.RecordBatch:
        matches = [
            e for e in entries if not e.is_file or e.path.lower().endswith(suffix)
        ]
        return pa.record_batch(
            {
                "path": pa.array([entry.path for entry in matches], pa.string()),
                "is_folder": pa.array(
                    [not entry.is_file for entry in matches], pa.bool_()
                ),
                "modificationTime": pa.array(
                    [e.mtime for e in matches], pa.timestamp("us", "UTC")
                ),
                "length": pa.array([entry.size for entry in matches], pa.int64()),
            }
        )

    def expand_folders(batches: Batches, recursive: bool) -> Batches:
        fs, _ = folder.connect()
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            for path in batch.filter(batch["is_folder"])["path"].to_pylist():
                entries = fs.get_file_info(
                    pyarrow.fs.FileSelector(path, recursive=recursive)
                )
                for start in range(0, len(entries), LISTING_BATCH_SIZE):
                    yield build_listing(
                        entries[start : start + LISTING_BATCH_SIZE]
                    ).cast(batch.schema)

    def read_contents(batches: Batches) -> Batches:
        fs, _ = folder.connect()
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(batch["path"].to_pylist(), 1):
                with fs.open_input_stream(path, compression=None) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= READ_BYTES or files_read == batch.num_rows:
                    metadata = batch[files_read - len(contents) : files_read]
                    yield metadata.append_column("content", pa.array(contents))
                    contents, buffered_bytes = [], 0

    root_listing = build_listing(folder.connect()[0].get_file_info(roots))
    listing = spark.createDataFrame(pa.Table.from_batches([root_listing]))
    for recursive in (False, True):
        listing = listing.mapInArrow(
            partial(expand_folders, recursive=recursive), LISTING_SCHEMA
        )
        listing = repartition_for_fanout(stage_as_table(listing), "path")
    files = listing.filter("NOT is_folder")
    return files.mapInArrow(read_contents, f"{LISTING_SCHEMA}, content binary").drop(
        "is_folder"
    )


def write_files(
    df: DataFrame,
    location: str,
    write_fn: Callable[[TaskFolder, Batches], Batches],
    extra_schema: str = "",
) -> DataFrame:
    """Write each partition to files in a new folder using ``write_fn``, and return the file list.

    ``write_fn`` yields one row per file: its temporary name (``draft``), its final ``name`` and the
    columns in ``extra_schema``. Renaming also runs in tasks and is idempotent, so retries are safe.
    """
    spark = df.sparkSession
    if Folder(spark, location).exists():
        raise FileExistsError(location)
    folder = resolve_task_folder(spark, location)
    driver_fs, root = folder.connect()
    driver_fs.create_dir(root)

    def rename_temp_files(batches: Batches) -> Batches:
        fs, path = folder.connect()
        for batch in batches:
            for temp_name, final_name in zip(
                batch["draft"].to_pylist(), batch["name"].to_pylist()
            ):
                if not fs.get_file_info(f"{path}/{final_name}").is_file:
                    fs.move(f"{path}/{temp_name}", f"{path}/{final_name}")
            yield batch

    schema = ", ".join(filter(None, ["draft string, name string", extra_schema]))
    temp_files = stage_as_table(
        df.mapInArrow(lambda batches: write_fn(folder, batches), schema)
    )
    temp_files.mapInArrow(rename_temp_files, schema).write.format("noop").mode(
        "append"
    ).save()
    return temp_files.drop("draft")
