"""Small-file I/O and directory listings on any file system Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Its methods never delete or overwrite a file."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether any path matches this location, which may be a glob pattern."""
        return bool(self._files.globStatus(self._root))

    def matches(self) -> list[str]:
        """Expand the location as a glob and return the full URI of each matching file or folder."""
        statuses = self._files.globStatus(self._root) or ()
        return [status.getPath().toUri().toASCIIString() for status in statuses]

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._path(self._root, name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(self._root, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the target already exists."""
        source = self._path(self._root, old_name)
        target = self._path(self._root, new_name)
        if self._files.exists(target):
            raise FileExistsError(target.toString())
        if not self._files.rename(source, target):
            raise OSError(f"could not rename {source.toString()} to {new_name}")
