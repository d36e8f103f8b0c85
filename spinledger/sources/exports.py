"""Parse the three kinds of JSON file in an export into typed rows.

Fields are read as strings and cast afterwards, so an invalid value doesn't fail the whole file.
Objects and arrays are invalid values for every declared field, including string fields.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    explode,
    from_json,
    inline,
    lit,
    map_from_entries,
    regexp_substr,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from spinledger import schemas
from spinledger.functions import bind_once, evaluate_once
from spinledger.functions.json_text import (
    NESTED_MARKER,
    mark_nested,
    object_entries,
    parse_document,
    parse_records,
    strip_nested_markers,
)
from spinledger.functions.parsing import parse_json_as
from spinledger.schemas import DELIVERY, LISTENER

FILE_COLUMNS = ["file_id", LISTENER, DELIVERY, "folder", "file_name"]


@dataclass(frozen=True)
class FileKind:
    """Location and parser for one kind of export file. Malformed content parses to null.

    ``pattern`` is an exact file name or a prefix followed by ``*``. Matching is case-sensitive.
    """

    name: str
    folder: str
    pattern: str
    parse: Callable[[str], Column]

    def matches(self) -> Column:
        """Return a predicate that selects delivered files of this kind."""
        file_name = col("file_name")
        prefix = self.pattern.removesuffix("*")
        name_matches = (
            file_name == prefix
            if prefix == self.pattern
            else file_name.startswith(prefix)
        )
        return (col("folder") == self.folder) & name_matches


def with_uri_prefix(schema: StructType, uri_prefix: str) -> StructType:
    """Return ``schema`` with a service-specific prefix on ``track_uri`` and ``episode_uri``."""
    prefixed_names = {name: uri_prefix + name for name in ("track_uri", "episode_uri")}
    return schemas.struct(
        **{prefixed_names.get(f.name, f.name): f.dataType for f in schema}
    )


def _parse_flat_records(text: str, schema: StructType) -> Column:
    return parse_records(
        mark_nested(text, schema.names), schemas.to_string_schema(schema)
    )


def _parse_plays(text: str, uri_prefix: str = "") -> Column:
    records = _parse_flat_records(text, with_uri_prefix(schemas.PLAY, uri_prefix))
    return records.cast(ArrayType(schemas.to_string_schema(schemas.PLAY)))


def _parse_basic_plays(text: str) -> Column:
    return _parse_flat_records(text, schemas.BASIC_PLAY)


def _parse_library(text: str) -> Column:
    """Parse a ``schemas.LIBRARY`` document entry by entry, so a bad entry can't fail its array."""

    def parse_section(document: Column, name: str) -> Column:
        entry_schema = schemas.LIBRARY_ENTRIES[name]
        return transform(
            document[name], lambda entry: from_json(entry, entry_schema)
        ).alias(name)

    def parse_all_sections(document: Column) -> Column:
        sections = [parse_section(document, name) for name in schemas.LIBRARY.names]
        return when(document.isNotNull(), struct(*sections))

    raw_schema = schemas.struct(
        **dict.fromkeys(schemas.LIBRARY.names, ArrayType(schemas.TEXT))
    )
    field_names = [
        name for entry in schemas.LIBRARY_ENTRIES.values() for name in entry.names
    ]
    return bind_once(
        parse_document(mark_nested(text, field_names), raw_schema), parse_all_sections
    )


# Directory layout and file name patterns of an export.
EXTENDED = FileKind(
    "extended", "extended_stream_history", "Streaming_History*", _parse_plays
)
BASIC = FileKind(
    "basic", "stream_history", "StreamingHistory_music*", _parse_basic_plays
)
LIBRARY = FileKind("library", "metadata", "YourLibrary.json", _parse_library)


def prefixed_history(uri_prefix: str) -> FileKind:
    """Return a play history ``FileKind`` with prefixed URI fields (see :func:`with_uri_prefix`)."""
    return replace(EXTENDED, parse=lambda text: _parse_plays(text, uri_prefix))


def detect_uri_prefix(files: DataFrame) -> str:
    """Detect the ``track_uri`` field prefix, which must be the same in all history files."""
    uri_key = regexp_substr("content", lit(r'"(\w+_)?track_uri(?="\s*:)'))
    matches = (
        files.where(EXTENDED.matches())
        .select(uri_key.alias("name"))
        .dropna()
        .distinct()
        .take(2)
    )
    prefixes = sorted(row.name[1:].removesuffix("track_uri") for row in matches)
    if len(prefixes) > 1:
        raise ValueError(
            f"The history files disagree on the text before track_uri: {prefixes}."
        )
    return prefixes[0] if prefixes else ""


def schemaless_history(value_type: DataType = schemas.TEXT) -> FileKind:
    """Return a play history ``FileKind`` that parses records as maps to keep undeclared fields."""

    def parse(text: str) -> Column:
        json_col = (
            mark_nested(text, schemas.PLAY.names)
            if value_type == schemas.TEXT
            else text
        )
        return parse_records(json_col, MapType(schemas.TEXT, value_type))

    return replace(EXTENDED, parse=parse)


def parse_files(files: DataFrame, kind: FileKind) -> DataFrame:
    """Parse files of the given kind into a ``document`` column, which is null if malformed."""
    document = evaluate_once(kind.parse("content"))
    return files.where(kind.matches()).select(*FILE_COLUMNS, document.alias("document"))


def _cast_fields(record: Column, schema: StructType) -> list[Column]:
    return [parse_json_as(record[f.name], f.dataType).alias(f.name) for f in schema]


def _explode_records(parsed: DataFrame) -> DataFrame:
    return parsed.select(*FILE_COLUMNS, explode("document").alias("record"))


def play_rows(parsed: DataFrame) -> DataFrame:
    """Explode parsed ``EXTENDED`` files into one typed row per play."""
    return _explode_records(parsed).select(
        LISTENER, DELIVERY, *_cast_fields(col("record"), schemas.PLAY)
    )


def extract_batch_rows(parsed: DataFrame) -> DataFrame:
    """Extract plays like :func:`play_rows`, adding ``source_file`` to match ``play_batches``."""
    source_cols = [DELIVERY, LISTENER, col("file_name").alias("source_file")]
    return _explode_records(parsed).select(
        *source_cols, *_cast_fields(col("record"), schemas.PLAY)
    )


def extract_basic_plays(parsed: DataFrame) -> DataFrame:
    """Explode parsed ``BASIC`` files into one row per record, using the ``basic_plays`` schema."""
    plays = _explode_records(parsed).select(
        DELIVERY, LISTENER, *_cast_fields(col("record"), schemas.BASIC_PLAY)
    )
    return plays.toDF(*[name.lower() for name in plays.columns])


def open_play_rows(parsed: DataFrame) -> DataFrame:
    """Extract plays like :func:`play_rows` from :func:`schemaless_history` files.

    Adds ``extra_fields``, a sorted array of 'name=value' strings for undeclared non-null fields,
    so new export versions don't require changes to the table schema or this code.
    """
    known_keys = [
        name + suffix for name in schemas.PLAY.names for suffix in ("", NESTED_MARKER)
    ]
    extra_entries = F.filter(
        "members", lambda kv: kv["value"].isNotNull() & ~kv["key"].isin(known_keys)
    )
    extra_fields = transform(
        extra_entries,
        lambda kv: concat(kv["key"], lit("="), strip_nested_markers(kv["value"])),
    )
    return (
        _explode_records(parsed)
        .withColumn("members", object_entries("record"))
        .withColumn("record", map_from_entries("members"))
        .select(
            LISTENER,
            DELIVERY,
            *_cast_fields(col("record"), schemas.PLAY),
            sort_array(extra_fields).alias("extra_fields"),
        )
    )


def library_documents(parsed: DataFrame) -> DataFrame:
    """Return successfully parsed ``LIBRARY`` files with one array column per section."""
    return parsed.where(col("document").isNotNull()).select(
        LISTENER, DELIVERY, "document.*"
    )


def extract_library_entries(documents: DataFrame, section: str) -> DataFrame:
    """Explode ``tracks``, ``albums`` or ``artists``, dropping nulls and keeping duplicates."""
    return documents.select(LISTENER, DELIVERY, inline(array_compact(section)))
