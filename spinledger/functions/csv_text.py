"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader requires one schema for all files, and ``from_csv`` requires a single record with
a known field count. Tables written by different installations meet neither requirement, so their
fields are split by position and matched to each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from spinledger.functions import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_IN_FILE = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\r?\n|\z)"
_FIELD_IN_RECORD = rf"((?:{_QUOTED})?+[^,]*+),"
_BYTE_ORDER_MARK = "\ufeff"


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into non-empty records, header first, preserving line breaks inside quotes."""
    body = ltrim(text, lit(_BYTE_ORDER_MARK))
    return array_remove(regexp_extract_all(body, lit(_RECORD), 1), "")


def split_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into fields without unquoting them."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_IN_RECORD), 1)


def unquote(field: ColumnOrName) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    field = as_column(field)
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
