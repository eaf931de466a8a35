"""One stored table for fields that change their type over time.

Parquet can't read a number as text or text as a number. So a field that comes with
another type gets a further column, ``<field>__type2`` and so on, and old files stay
as they are. Readers see one column per field, of a type that holds all its values.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railstats.operators.normalize import by_name

_FURTHER_TYPE = re.compile(r"__type\d+$")


def widened(stored: T.DataType, new: T.DataType) -> T.DataType | None:
    """``stored`` with the struct fields that only ``new`` has, at any depth; None if something has two types."""
    if isinstance(stored, T.ArrayType) and isinstance(new, T.ArrayType):
        element = widened(stored.elementType, new.elementType)
        return element and T.ArrayType(element)
    if isinstance(stored, T.StructType) and isinstance(new, T.StructType):
        added = {f.name: f.dataType for f in new.fields}
        fields = [(f.name, widened(f.dataType, added.pop(f.name, f.dataType))) for f in stored.fields]
        if any(t is None for _, t in fields):
            return None
        return T.StructType([T.StructField(n, t) for n, t in chain(fields, added.items())])
    return stored if stored == new else None


def common_type(one: T.DataType, other: T.DataType) -> T.DataType:
    """A type for the values of both: fields of structs are put together, numbers become doubles, all else text."""
    if one == other:
        return one
    if isinstance(one, T.ArrayType) and isinstance(other, T.ArrayType):
        return T.ArrayType(common_type(one.elementType, other.elementType))
    if isinstance(one, T.StructType) and isinstance(other, T.StructType):
        added = {f.name: f.dataType for f in other.fields}
        fields = [(f.name, common_type(f.dataType, added.pop(f.name, f.dataType))) for f in one.fields]
        return T.StructType([T.StructField(n, t) for n, t in chain(fields, added.items())])
    return T.DoubleType() if isinstance(one, T.NumericType) and isinstance(other, T.NumericType) else T.StringType()


def as_stored(batch: DataFrame, stored: T.StructType) -> tuple[DataFrame, T.StructType]:
    """``batch`` with its columns named and typed as stored, and the table's schema with what the batch adds."""
    schema, columns = {f.name: f.dataType for f in stored.fields}, []
    for field in batch.schema.fields:
        for name in chain([field.name], (f"{field.name}__type{i}" for i in count(2))):
            kind = widened(schema.get(name, field.dataType), field.dataType)
            if kind is not None:
                schema[name] = kind
                columns.append(by_name(F.col(field.name), field.dataType, kind).alias(name))
                break
    return batch.select(columns), T.StructType([T.StructField(n, t) for n, t in schema.items()])


def as_read(rows: DataFrame) -> DataFrame:
    """Stored rows with one column per field."""
    versions: dict[str, list[T.StructField]] = {}
    for field in rows.schema.fields:
        versions.setdefault(_FURTHER_TYPE.sub("", field.name), []).append(field)
    columns = []
    for name, fields in versions.items():
        kind = reduce(common_type, [f.dataType for f in fields])
        values = [by_name(F.col(f.name), f.dataType, kind) if len(fields) > 1 else F.col(f.name) for f in fields]
        columns.append(F.coalesce(*values).alias(name))
    return rows.select(columns)
