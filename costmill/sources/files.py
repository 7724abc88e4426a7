"""File operations that Spark's readers and writers do not offer."""

from __future__ import annotations

import codecs
import posixpath
import uuid
from collections.abc import Sequence
from itertools import count

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File names, as a sequence or a DataFrame with a ``name`` column.
Names = Sequence[str] | DataFrame

MAX_NAME_BYTES = 255
# Target input size per task when reading text files.
BYTES_PER_TASK = 16 * 2**20
# Name prefix for files that are still being written.
_TEMP_FILE_PREFIX = ".unfinished-"
_TEMP_FILE_PATTERN = rf"(\A|/)\{_TEMP_FILE_PREFIX}[0-9a-f]{{32}}\z"


class Folder:
    """A folder on any Hadoop-compatible file system, with helpers for listing, renaming and small-file I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(location).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of the folder or a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of a subfolder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create a file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, folder: Folder, new_name: str) -> None:
        """Move a file into ``folder``, failing if the destination already exists."""
        target = folder._at(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{folder.path}/{new_name}")
        if not self._fs.rename(self._at(name), target):
            raise OSError(f"cannot move {self.path}/{name} to {folder.path}/{new_name}")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def write_text_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``text`` as a UTF-8 file at its relative ``path`` under ``folder``.

    Tasks write in parallel to temporary files and rename them on completion, so readers never
    see a partial file. Writes are idempotent to allow task retries: an existing file is skipped
    if its content matches, and raises an error otherwise.
    """
    target = Folder(files.sparkSession, folder)
    target.make()
    location = _arrow_location(target)

    def write_file(file_system: FileSystem, path: str, content: pa.Buffer) -> None:
        if file_system.get_file_info(path).is_file:
            with file_system.open_input_stream(path, compression=None) as stream:
                if stream.read() != content.to_pybytes():
                    raise FileExistsError(path)
            return
        temp_path = f"{posixpath.dirname(path)}/{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
        file_system.create_dir(posixpath.dirname(path))
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        file_system.move(temp_path, path)

    def write_partition(batches):
        file_system, root = FileSystem.from_uri(location)
        for batch in batches:
            for name, text in zip(batch["path"].to_pylist(), batch["text"]):
                path = posixpath.normpath(f"{root}/{name}")
                if not path.startswith(f"{root}/"):
                    raise ValueError(f"{name!r} lies outside {location}")
                write_file(file_system, path, text.as_buffer())
            yield batch.select(["path"])

    files.select("path", "text").mapInArrow(
        write_partition, "path string"
    ).write.format("noop").mode("append").save()


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List the relative ``path``, ``size`` and ``modified`` time (epoch seconds) of completed files in ``folder``.

    Spark's built-in readers skip empty files and names starting with '.' or '_', which are exactly the
    files that need reporting. One task lists the top level; if ``recursive``, subfolders are listed in parallel.
    """
    source = Folder(spark, folder)
    if not source.exists():
        raise FileNotFoundError(source.path)
    location = _arrow_location(source)
    schema = "path string, size bigint, modified bigint"

    def list_entries(subfolder: str, recurse: bool) -> pa.RecordBatch:
        file_system, root = FileSystem.from_uri(location)
        file_infos = file_system.get_file_info(
            FileSelector(posixpath.join(root, subfolder).rstrip("/"), recursive=recurse)
        )
        return pa.record_batch(
            {
                "path": pa.array(
                    [info.path[len(root) + 1 :] for info in file_infos], pa.string()
                ),
                "size": pa.array(
                    [info.size if info.is_file else None for info in file_infos],
                    pa.int64(),
                ),
                "modified": pa.array(
                    [(info.mtime_ns or 0) // 10**9 for info in file_infos], pa.int64()
                ),
            }
        )

    def expand_subfolders(batches):
        for batch in batches:
            yield batch
            yield from (
                list_entries(path, True)
                for path in batch["path"].filter(batch["size"].is_null()).to_pylist()
            )

    entries = spark.range(1, numPartitions=1).mapInArrow(
        lambda batches: (list_entries("", False) for _ in batches), schema
    )
    if recursive:
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "path"
        ).mapInArrow(expand_subfolders, schema)
    return entries.filter(
        F.col("size").isNotNull() & ~F.col("path").rlike(_TEMP_FILE_PATTERN)
    )


def move_files(names: DataFrame, source: Folder, target: Folder) -> None:
    """Move the named files in parallel, skipping missing files and adding a numeric suffix on name collisions."""
    target.make()
    locations = _arrow_location(source), _arrow_location(target)

    def move_partition(batches):
        (file_system, source_root), (_, target_root) = map(
            FileSystem.from_uri, locations
        )

        def exists(path: str) -> bool:
            return file_system.get_file_info(path).is_file

        for batch in batches:
            for name in batch["name"].to_pylist():
                candidates = (
                    name if suffix == 1 else f"{name}.{suffix}" for suffix in count(1)
                )
                target_name = next(
                    candidate
                    for candidate in candidates
                    if not exists(f"{target_root}/{candidate}")
                )
                # Hadoop's local file system writes a checksum sidecar. Move it too, so that a later file
                # with the same name does not inherit a stale checksum.
                for old_name, new_name in (
                    (f".{name}.crc", f".{target_name}.crc"),
                    (name, target_name),
                ):
                    if len(old_name.encode()) <= MAX_NAME_BYTES and exists(
                        f"{source_root}/{old_name}"
                    ):
                        file_system.move(
                            f"{source_root}/{old_name}", f"{target_root}/{new_name}"
                        )
            yield batch

    partitioned = names.select("name").repartition(
        names.sparkSession.sparkContext.defaultParallelism, "name"
    )
    partitioned.mapInArrow(move_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` in parallel, returning their ``path``, ``modified`` time and ``text``."""
    location = _arrow_location(Folder(spark, folder))

    def read_partition(batches):
        file_system, root = FileSystem.from_uri(location)
        for batch in batches:
            for offset in range(0, batch.num_rows, 64):
                chunk, contents = batch.slice(offset, 64), []
                for path in chunk["path"].to_pylist():
                    with file_system.open_input_stream(
                        f"{root}/{path}", compression=None
                    ) as stream:
                        contents.append(stream.read())
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    return (
        list_files(spark, folder, recursive=True)
        .select("path", "modified")
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(read_partition, "path string, modified bigint, content binary")
        .selectExpr("path", "modified", "make_valid_utf8(string(content)) AS text")
    )


def estimate_task_count(files: DataFrame) -> int:
    """Estimate the number of read tasks from the total file ``size`` rather than the file count."""
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    return max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_TASK,
    )


def read_small_files(files: DataFrame, folder: Folder) -> DataFrame:
    """Read files listed by ``name`` and ``size`` into one row per ``line``, in order, like Spark's text reader.

    The built-in reader needs all file names on the driver and launches a task for every few files.
    """
    location = _arrow_location(folder)

    def read_partition(batches):
        file_system, root = FileSystem.from_uri(location)
        for batch in batches:
            for offset in range(0, batch.num_rows, 16):
                chunk, lines = batch.slice(offset, 16), []
                for name in chunk["name"].to_pylist():
                    with file_system.open_input_stream(
                        f"{root}/{name}", compression=None
                    ) as stream:
                        content = stream.read().removeprefix(codecs.BOM_UTF8)
                    lines.append(
                        content.removesuffix(b"\n").split(b"\n") if content else []
                    )
                yield chunk.append_column(
                    "lines", pa.array(lines, pa.list_(pa.binary()))
                )

    return (
        files.select("name", "size")
        .repartition(estimate_task_count(files), "name")
        .mapInArrow(read_partition, "name string, size bigint, lines array<binary>")
        .selectExpr("name", "size", "explode(cast(lines AS array<string>)) AS line")
    )


def names_to_dataframe(spark: SparkSession, names: Names) -> DataFrame:
    """Convert file names to a DataFrame with a single ``name`` column."""
    if isinstance(names, DataFrame):
        return names.select("name")
    return spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())}))


def _arrow_location(folder: Folder) -> str:
    return folder.path.removeprefix("file:").replace("s3a://", "s3://", 1)
