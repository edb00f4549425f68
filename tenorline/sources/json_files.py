"""Read and write one JSON file per series or economy, for static sites and archives.

Spark's writers generate their own file names, and its readers list every file on the driver. To
avoid both, tasks write, list and read the files directly, sharded across up to 256 subfolders.
"""

import hashlib
import math
import re
import uuid
from collections.abc import Iterator
from functools import cache
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tenorline.sources.folders import Folder

# Invalid file name characters, hidden-file prefixes, and the escape character itself.
_UNSAFE_CHARS = re.compile(r'[\x00-\x1f/\\:*?"<>|%]|\A[._]')
_MAX_NAME_BYTES = 250
_BYTES_PER_BATCH = 8 << 20


def write_json_files(
    rows: DataFrame, name_col: str, text_col: str, location: str
) -> Row:
    """Write each row's ``text_col`` value to the ``file_path`` of its ``name_col`` value.

    Each file is moved into place only once complete, so readers never see partial files and
    tasks are safe to retry. Existing files not named in ``rows`` are left unchanged. Returns
    a row with the ``files`` count and the sum of every other column.
    """
    folder = Folder(rows.sparkSession, location)
    folder.make()
    uri = folder.arrow_uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        ensure_folder = cache(file_system.create_dir)
        for batch in batches:
            for stem, content in zip(batch[name_col], batch[text_col]):
                path = f"{root}/{file_path(stem.as_py())}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                ensure_folder(path.rpartition("/")[0])
                file_system.move(temp_path, path)
            yield batch.drop_columns([text_col])

    files_df = rows.withColumn(name_col, F.col(name_col).cast("string"))
    written_df = files_df.mapInArrow(write_partition, files_df.drop(text_col).schema)
    totals = [
        zeroifnull(F.sum(col)).alias(col) for col in written_df.drop(name_col).columns
    ]
    return written_df.agg(count("*").alias("files"), *totals).first()


def read_json_files(
    spark: SparkSession, location: str, name_col: str, text_col: str
) -> DataFrame:
    """Return one row per JSON file, with its stem in ``name_col`` and contents in ``text_col``.

    Includes empty files and files that other tools have written directly to the root folder.
    """
    folder = Folder(spark, location)
    uri = folder.arrow_uri
    num_tasks = spark.sparkContext.defaultParallelism
    subfolders = ["", *(f"/{shard:02x}" for shard in range(256))]
    splits_per_folder = math.ceil(num_tasks / len(subfolders))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        buffer, buffered_bytes = [], 0
        for split_id in (
            split_id for batch in batches for split_id in batch["id"].to_pylist()
        ):
            base = root + subfolders[split_id // splits_per_folder]
            selector = FileSelector(
                base, allow_not_found=base != root, recursive=base != root
            )
            all_paths = (
                entry.path
                for entry in file_system.get_file_info(selector)
                if entry.is_file
            )
            json_paths = sorted(path for path in all_paths if path.endswith(".json"))
            for path in json_paths[split_id % splits_per_folder :: splits_per_folder]:
                with file_system.open_input_file(path) as file:
                    content = file.read()
                stem = path.removeprefix(base).removesuffix(".json").replace("/", "")
                buffer.append({name_col: unquote(stem), text_col: content})
                if (
                    buffered_bytes := buffered_bytes + len(path) + len(content)
                ) >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    splits_df = spark.range(
        0, len(subfolders) * splits_per_folder, numPartitions=num_tasks
    )
    files_df = splits_df.mapInArrow(
        read_partition, f"{name_col} string, {text_col} binary"
    )
    return files_df.withColumn(text_col, F.col(text_col).cast("string"))


def file_path(stem: str) -> str:
    """Return ``<xx>/<stem>.json``, where ``xx`` is the first two hex digits of the stem's MD5.

    Characters that are unsafe in file names are percent-encoded. A stem that exceeds the file name
    length limit is split across nested folders.
    """
    escaped = _UNSAFE_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", stem)
    if len(escaped.encode()) > _MAX_NAME_BYTES:
        step = _MAX_NAME_BYTES // 4
        escaped = "/".join(
            escaped[start : start + step] for start in range(0, len(escaped), step)
        )
    return f"{hashlib.md5(stem.encode(), usedforsecurity=False).hexdigest()[:2]}/{escaped}.json"
