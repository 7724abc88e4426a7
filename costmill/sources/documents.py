"""Read and write commentary as folders of Markdown files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costmill.frames import project, update
from costmill.functions.markers import parse_file_month
from costmill.functions.text import regexp_extract, regexp_replace
from costmill.sources.files import MAX_NAME_BYTES, read_text_files, write_text_files

# Documents are sharded across this many subfolders, which are listed in parallel.
NUM_SHARDS = 256

_DOC_PATH_PATTERN = r"(?:\A|/)doc_id=(-?[0-9]+)/((?:[^/]*%01/)*[^/]*)\z"


def write_documents(comments: DataFrame, folder: str) -> None:
    """Write each ``text`` to ``<shard>/doc_id=<id>/<file_name>``, since file names are not unique.

    Escaping is limited to percent signs, slashes, NULs, and names that are empty or could be mistaken
    for a folder or temporary file. Names over the length limit are split across nested subfolders.
    """
    escaped_name = (
        "replace(replace(replace(file_name, '%', '%25'), '/', '%2F'), chr(0), '%02')"
    )
    name = regexp_replace(escaped_name, r"\A(?=\.|\z)", "%00")
    name = f"if(octet_length({name}) > {MAX_NAME_BYTES}, {regexp_replace(name, '(?s).{60}(?=.)', '$0%01/')}, {name})"
    path = f"concat(pmod(doc_id, {NUM_SHARDS}), '/doc_id=', doc_id, '/', {name})"
    write_text_files(project(comments, "text", path=path), folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file under ``folder``. Files with invalid names are kept with a null ``target_month``.

    ``doc_id`` is parsed from the file's ``doc_id=<id>`` folder, falling back to a hash of its path.
    """
    escaped_name = f"coalesce(nullif({regexp_extract('path', _DOC_PATH_PATTERN, 2)}, ''), substring_index(path, '/', -1))"
    files = project(
        read_text_files(spark, folder),
        "path",
        "text",
        written_at="to_timestamp_ntz(timestamp_seconds(modified))",
        doc_id=f"coalesce(try_cast({regexp_extract('path', _DOC_PATH_PATTERN, 1)} AS bigint), xxhash64(path))",
        file_name=f"replace(replace(replace({regexp_replace(escaped_name, '%01/')}, '%00'), '%02', chr(0)), '%2F', '/')",
    )
    files = update(files, file_name="replace(file_name, '%25', '%')")
    month = parse_file_month("file_name")
    metadata_cols = ["doc_id", "path", "written_at", "file_name"]
    return project(
        files,
        *metadata_cols,
        name_ok=f"{month} IS NOT NULL",
        target_month=month,
        chars="length(text)",
        text="text",
    )
