"""Listing, renaming and small-file I/O on any file system that Spark supports."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``. Table data never passes through it."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, which does not depend on the default file system."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the folder's entries, skipping hidden files as Spark does; empty if it is missing."""
        path = self._path(folder)
        if not self._hadoop.exists(path):
            return []
        entries = (
            status.getPath().getName() for status in self._hadoop.listStatus(path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder, failing if the target already exists."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            error_cls = FileExistsError if self.exists(target) else OSError
            raise error_cls(f"cannot rename {source} to {target}")

    def files_starting_with(self, path: str, prefix: bytes) -> dict[str, bool]:
        """Map a file, or each file in a folder, to whether its content starts with ``prefix``."""
        is_folder = self._hadoop.getFileStatus(self._path(path)).isDirectory()
        has_prefix = {}
        for file in (
            [f"{path}/{name}" for name in self.names(path)] if is_folder else [path]
        ):
            stream = self._hadoop.open(self._path(file))
            try:
                has_prefix[file] = bytes(stream.readNBytes(len(prefix))) == prefix
            finally:
                stream.close()
        return has_prefix

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def discard(self, path: str) -> None:
        """Recursively delete a scratch folder. Only for folders the caller created in this run."""
        self._hadoop.delete(self._path(path), True)
