"""Row images of change records as typed table columns.

An image is a JSON object with the row's fields: times as epoch milliseconds,
dates as epoch days and flags as 0 or 1.  Which table it belongs to is known
only from the record's topic, so its fields are read as texts by name and
converted to the type of the column they stand for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, TimestampType


def image_fields(image: str | Column) -> Column:
    """The fields of a JSON image as a map from name to text; a field that is null has a null text."""
    return F.from_json(image, "map<string,string>")


def typed_field(fields: Column, field: StructField) -> Column:
    """The image's value of a table column, in the column's type; null also if it can't be read as one."""
    value = fields[field.name]
    if isinstance(field.dataType, StringType):
        return value
    if isinstance(field.dataType, BooleanType):
        return F.when(value.isin("1", "true"), True).when(value.isin("0", "false"), False)
    number = value.try_cast("decimal(38,6)")
    if isinstance(field.dataType, TimestampType):
        return F.timestamp_millis(number.cast("bigint"))
    if isinstance(field.dataType, DateType):
        return F.date_from_unix_date(number.cast("int"))
    return (value if field.dataType.typeName() == "double" else number).try_cast(field.dataType)


def same_value(fields: Column, field: StructField, column: Column) -> Column:
    """Whether the image and the table agree on a column (never null).

    Null equals only null, and an image holds times to the millisecond.
    """
    if isinstance(field.dataType, TimestampType):
        column = F.timestamp_millis(F.unix_millis(column))
    equal = F.coalesce(typed_field(fields, field) == column, F.lit(False))
    return F.when(fields[field.name].isNull() | column.isNull(), fields[field.name].isNull() & column.isNull()).otherwise(equal)
