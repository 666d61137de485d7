"""Basic file operations on any file system that Spark can access."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._hadoop.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def delete_folder(self, directory: str) -> None:
        self._hadoop.delete(self._path(directory), True)

    def rename_if_absent(self, path: str, new_path: str) -> bool:
        """Rename a file unless ``new_path`` exists, and return whether it was renamed."""
        return not self.exists(new_path) and self._hadoop.rename(
            self._path(path), self._path(new_path)
        )
