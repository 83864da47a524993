"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._at("")).toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in ascending order."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None."""
        statuses = self._files.globStatus(self._at(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._at(name))) as input_stream:
            return self._jvm.org.apache.commons.io.IOUtils.toString(
                input_stream, "UTF-8"
            )

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        with closing(self._files.create(self._at(name), False)) as output_stream:
            output_stream.write(text.encode())

    def discard(self, staging_dir: str) -> None:
        """Delete a staging folder that the caller has just written and will not publish."""
        self._files.delete(self._at(staging_dir), True)

    def publish(self, staging_dir: str, name: str) -> None:
        """Rename a completed staging folder to ``name``, which must not already exist."""
        target = self._at(name)
        renamed = not self._files.exists(target) and self._files.rename(
            self._at(staging_dir), target
        )
        # If the target was created concurrently, the rename moves the source inside it.
        if not renamed or self._files.exists(
            self._at(f"{name}/{staging_dir.rpartition('/')[2]}")
        ):
            raise FileExistsError(f"Another writer has committed {self.path}/{name}")
