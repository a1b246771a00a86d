"""Declared table schemas built without a running session."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

_SIMPLE = {
    "bigint": LongType(),
    "int": IntegerType(),
    "smallint": ShortType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
}


def _type(text: str) -> DataType:
    text = text.strip().lower()
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", text)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE[text]


def schema(ddl: str) -> StructType:
    """``"a bigint, b decimal(20,2)"`` as a StructType of nullable fields."""
    fields = []
    for part in re.split(r",(?![^(]*\))", ddl):
        name, kind = part.strip().split(None, 1)
        fields.append(StructField(name, _type(kind), True))
    return StructType(fields)
