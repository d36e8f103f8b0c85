"""Jobs that preview delivered data as typed rows without loading it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spinledger import schemas
from spinledger.analytics import cleaning
from spinledger.functions.clock import DEFAULT_OFFSET_MINUTES
from spinledger.operators.merging import union_all
from spinledger.sources import exports
from spinledger.sources.inputs import read_input


def _parse_inbox_files(
    spark: SparkSession, data_dir: str, kind: exports.FileKind
) -> DataFrame:
    return exports.parse_files(read_input(spark, data_dir, "inbox_files"), kind)


def scan_extended_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plays in the inbox's well-formed extended history files, including duplicates."""
    return exports.play_rows(_parse_inbox_files(spark, data_dir, exports.EXTENDED))


def scan_basic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plays in the inbox's well-formed basic history files, including duplicates."""
    return exports.extract_basic_plays(
        _parse_inbox_files(spark, data_dir, exports.BASIC)
    )


def scan_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct entries of each delivered library by ``section``.

    The ``name`` column holds an artist name, so it is renamed to ``artist``.
    """
    documents = exports.library_documents(
        _parse_inbox_files(spark, data_dir, exports.LIBRARY)
    )
    return union_all(
        exports.extract_library_entries(documents, section)
        .withColumnRenamed("name", "artist")
        .withColumn("section", lit(section))
        for section in schemas.LIBRARY.names
    ).distinct()


def clean_basic_plays(
    spark: SparkSession, data_dir: str, offset_minutes: int = DEFAULT_OFFSET_MINUTES
) -> DataFrame:
    """Return the parsed basic history of all deliveries, with local times and duration units."""
    return cleaning.clean_basic_plays(
        read_input(spark, data_dir, "basic_plays"), offset_minutes
    )
