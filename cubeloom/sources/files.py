"""File operations not covered by the DataFrame API, for any file system that Spark can access.

This is the only module that calls the Hadoop API directly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def get_input_files(df: DataFrame) -> Sequence[str]:
    """Like ``df.inputFiles()``, but avoids copying a potentially huge list of paths into Python."""
    return df._jdf.inputFiles()


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def holds(self, path: str, file_uri: str) -> bool:
        """Return whether ``file_uri`` is ``path`` itself or is located under it."""
        return f"{self._from_uri(file_uri).toString()}/".startswith(
            f"{self.absolute(path)}/"
        )

    def names_in(self, path: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, destination: str) -> None:
        """Move a file or directory to a path that does not exist yet."""
        target = self._path(destination)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path(source), target):
            raise OSError(f"cannot move {source} to {destination}")

    def delete(self, path: str) -> None:
        """Recursively delete a directory. Use only on scratch directories created by this run."""
        self._fs.delete(self._path(path), True)

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._fs.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def parquet_columns(self, file_uri: str) -> list[str]:
        """Read the column names from a Parquet file's footer without starting a Spark job."""
        path = self._from_uri(file_uri)
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        schema = reader.readFooter(self._conf, path).getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]

    def _from_uri(self, uri: str):
        return self._path(self._java("java.net.URI")(uri))

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
