"""Read delivered files into DataFrames.

All export loaders expect one row per file: ``file_id``, ``delivery_id``, ``listener_id``,
``folder``, ``file_name`` and the full text as ``content``. These rows come from the ``inbox_files``
table, which avoids the small files problem in large deployments, or from the directory trees read
by this module. In a directory tree, a re-uploaded file gets a new ``file_id``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    element_at,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    url_decode,
    xxhash64,
)

from spinledger.functions import all_not_null
from spinledger.operators.merging import union_all
from spinledger.schemas import DELIVERY, LISTENER, TEXT, TIME, struct
from spinledger.sources.folders import Folder
from spinledger.sources.tables import empty_dataframe

FILES_PER_MICRO_BATCH = 100_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``root/<listener_id>/<delivery_id>/``."""
    return _parse_delivery_paths(_read_tree(spark, root), Folder(spark, root).depth())


def read_export(
    spark: SparkSession, root: str, listener_id: int, delivery_id: int
) -> DataFrame:
    """Read the files of one unpacked export, tagged with the given listener and delivery IDs."""
    id_parts = array(lit(str(listener_id)), lit(str(delivery_id)))
    return _parse_delivery_paths(
        _read_tree(spark, root), Folder(spark, root).depth(), id_parts
    )


def stream_inbox(
    spark: SparkSession, root: str, files_per_batch: int = FILES_PER_MICRO_BATCH
) -> DataFrame:
    """Stream the inbox in the same format as :func:`read_inbox`, processing each path once.

    Exports reuse file names, so each delivery needs its own directory. Files must be written
    atomically, and Spark's file stream source skips zero-byte files.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).load(root)
    return _parse_delivery_paths(_decode_content(files), Folder(spark, root).depth())


def _read_tree(spark: SparkSession, root: str) -> DataFrame:
    folder = Folder(spark, root)
    if folder.is_file():
        raise NotADirectoryError(f"Expected a folder of delivered files: {root}")
    if not folder.exists():
        return empty_dataframe(
            spark, struct(url=TEXT, modificationTime=TIME, content=TEXT)
        )
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    scanned_files = _decode_content(files)
    # The scan skips zero-byte files. Add them back so they are reported as invalid deliveries.
    empty_files = (
        _list_files(files)
        .select(_url_path("url").alias("url"))
        .join(scanned_files, "url", "left_anti")
    )
    return union_all([scanned_files, empty_files.withColumn("content", lit(""))])


def _list_files(files: DataFrame) -> DataFrame:
    """Return the ``url`` of every file in the scan's file index, keeping the list in the JVM."""
    spark = files.sparkSession
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(urls, encoder).toDF(), spark
    ).toDF("url")


def _url_path(url_col: str) -> Column:
    return regexp_replace(url_col, r"\A[^/]*(//[^/]*)?/", "")


def _decode_content(files: DataFrame) -> DataFrame:
    return files.select(
        _url_path("_metadata.file_path").alias("url"),
        "modificationTime",
        col("content").cast("string"),
    )


def _parse_delivery_paths(
    files: DataFrame, root_depth: int, id_parts: Column | None = None
) -> DataFrame:
    path_parts = split(url_decode(replace("url", lit("+"), lit("%2B"))), "/")
    relative_parts = F.slice(path_parts, root_depth + 1, size(path_parts))
    parts = col("parts")
    return (
        files.withColumn(
            "parts",
            relative_parts if id_parts is None else concat(id_parts, relative_parts),
        )
        .where(size(parts) >= 3)
        .select(
            xxhash64(parts, "modificationTime").alias("file_id"),
            get(parts, 1).try_cast("long").alias(DELIVERY),
            get(parts, 0).try_cast("long").alias(LISTENER),
            array_join(F.slice(parts, 3, size(parts) - 3), "/").alias("folder"),
            element_at(parts, -1).alias("file_name"),
            "content",
        )
        .where(all_not_null(LISTENER, DELIVERY))
    )
