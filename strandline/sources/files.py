"""File operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import batched

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from strandline.plans.workspace import new_temp_path

_CAN_CONCAT = "fs.capability.paths.concat"
_FILE_THREADS = 16
# Maximum part files per copy job, which keeps the query plan small regardless of the total part count.
PARTS_PER_COPY = 64


class HadoopFolder:
    """A directory on a Hadoop file system. Part files to be concatenated must end with `line_sep`."""

    def __init__(self, spark: SparkSession, path: str, line_sep: str = "\n"):
        self._spark, self._line_end = spark, line_sep
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_class = self._hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()
        self._system = self._path_class(path).getFileSystem(self._configuration)
        self.path = (
            self._system.makeQualified(self._path_class(path)).toString().rstrip("/")
        )

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this directory."""
        statuses = self._system.globStatus(self._child(pattern)) or []
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def write_text(self, name: str, text: str) -> None:
        stream = self._system.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(self._hadoop.io.IOUtils.readFullyToByteArray(stream)).decode()
        finally:
            stream.close()

    def can_concatenate(self) -> bool:
        """Return whether the file system supports native concatenation, as HDFS does by relinking blocks."""
        return self._system.hasPathCapability(self._path_class(self.path), _CAN_CONCAT)

    def concatenate(self, parts_by_name: dict[str, list[str]]) -> None:
        """Merge newly written part files into one file per name, removing the parts.

        A single part is just renamed. Multiple parts are concatenated natively if `can_concatenate` is true.
        Otherwise an executor streams them into the file, after long lists are merged in parallel batches.
        """
        concatenate_file = inheritable_thread_target(self._spark)(self._concatenate)
        with ThreadPoolExecutor(
            min(_FILE_THREADS, self._spark.sparkContext.defaultParallelism)
        ) as pool:
            list(pool.map(concatenate_file, parts_by_name, parts_by_name.values()))

    def _concatenate(self, name: str, parts: list[str]) -> None:
        if len(parts) == 1:
            self._publish(parts[0], name)
        elif self.can_concatenate():
            self._relink(name, parts)
        elif len(parts) <= PARTS_PER_COPY:
            self._stream(name, parts)
        else:
            batches = {
                f"{batch[0]}.joined": list(batch)
                for batch in batched(parts, PARTS_PER_COPY)
            }
            self.concatenate(batches)
            self._concatenate(name, list(batches))
            return
        for part in parts:
            self._system.delete(self._child(part), False)

    def _relink(self, name: str, parts: list[str]) -> None:
        merged_file = f"{parts[0]}.joined"
        self._system.create(self._child(merged_file), True).close()
        non_empty_parts = [self._child(part) for part in parts if self._size(part)]
        self._system.concat(
            self._child(merged_file), self._array(self._path_class, non_empty_parts)
        )
        self._publish(merged_file, name)

    def _stream(self, name: str, parts: list[str]) -> None:
        """Merge text parts without a shuffle. Each has its own scan, as a shared scan would order them by size."""
        staging_dir = f"_joining-{uuid.uuid4().hex}"
        scans = [
            self._spark.read.text(f"{self.path}/{part}", lineSep=self._line_end)
            for part in parts
        ]
        lines = reduce(
            DataFrame.union, [scan.select("value") for scan in scans]
        ).coalesce(1)
        lines.write.option("maxRecordsPerFile", 0).text(
            f"{self.path}/{staging_dir}", lineSep=self._line_end
        )
        [merged_file] = self.glob(f"{staging_dir}/part-*")
        if self._size(merged_file) != sum(map(self._size, parts)):
            raise OSError(
                f"the copy for {self.path}/{name} is not as long as its parts"
            )
        self._publish(merged_file, name)
        self._system.delete(self._child(staging_dir), True)

    def _publish(self, source: str, target: str) -> None:
        if not self._system.rename(self._child(source), self._child(target)):
            raise OSError(f"could not publish {self.path}/{target}")

    def _size(self, name: str) -> int:
        return self._system.getFileStatus(self._child(name)).getLen()

    def _array(self, java_class, items: list):
        array = self._spark.sparkContext._gateway.new_array(java_class, len(items))
        for i, item in enumerate(items):
            array[i] = item
        return array


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory that is deleted on success and kept for debugging on failure."""
    path = new_temp_path(spark, label)
    yield path
    folder = HadoopFolder(spark, path)
    folder._system.delete(folder._path_class(path), True)
