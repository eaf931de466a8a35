"""Schema-driven normaliser: source names and texts to typed lake columns.

One ``select`` renames every field to snake_case (struct fields inside arrays
too), parses ISO time texts to instants and keeps fields the declaration does
not know yet, so a source that adds a field loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railstats.functions.naming import snake_case, snake_names
from railstats.functions.timefn import parse_instant
from railstats.schemas import (
    ANNOUNCEMENT_FIELDS,
    ANNOUNCEMENT_KEY_SOURCE,
    ANNOUNCEMENT_TIME_FIELDS,
    LANDING_ORDER,
)


def snake_type(dt: T.DataType) -> T.DataType:
    """The same type with every nested struct field renamed to snake_case."""
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(snake_case(f.name), snake_type(f.dataType), f.nullable) for f in dt.fields]
        )
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(snake_type(dt.elementType), dt.containsNull)
    if isinstance(dt, T.MapType):
        return T.MapType(dt.keyType, snake_type(dt.valueType), dt.valueContainsNull)
    return dt


def conformed_type(present: T.DataType, declared: T.DataType) -> T.DataType:
    """The declared type, with fields that only the present one has added at the end of their structs."""
    if isinstance(present, T.ArrayType) and isinstance(declared, T.ArrayType):
        return T.ArrayType(conformed_type(present.elementType, declared.elementType), True)
    if isinstance(present, T.StructType) and isinstance(declared, T.StructType):
        have, known = {f.name: f.dataType for f in present.fields}, set(declared.fieldNames())
        fields = [T.StructField(f.name, conformed_type(have.get(f.name, f.dataType), f.dataType)) for f in declared.fields]
        return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in present.fields if f.name not in known])
    return declared


def by_name(c: Column, present: T.DataType, wanted: T.DataType) -> Column:
    """Cast ``c``, taking the fields of structs by name; a missing field becomes NULL.

    As text, a whole number reads the same whichever number type it had, and a
    struct or array is JSON.
    """
    if isinstance(present, T.ArrayType) and isinstance(wanted, T.ArrayType):
        return F.transform(c, lambda x: by_name(x, present.elementType, wanted.elementType)).cast(wanted)
    if isinstance(present, T.StructType) and isinstance(wanted, T.StructType):
        have = {f.name: f.dataType for f in present.fields}
        fields = [
            (by_name(c[f.name], have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in wanted.fields
        ]
        return F.when(c.isNotNull(), F.struct(*fields)).cast(wanted)
    if isinstance(wanted, T.StringType) and isinstance(present, T.DoubleType | T.FloatType):
        return F.when((c == F.floor(c)) & (F.abs(c) < 1e15), c.cast("bigint").cast(wanted)).otherwise(c.cast(wanted))
    if isinstance(wanted, T.StringType) and isinstance(present, T.ArrayType | T.StructType):
        return F.to_json(c)
    return c.cast(wanted)


def conform(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Cast declared fields to their declared types, add missing ones as typed NULLs, keep the rest.

    Fields inside structs count by name too, whatever their order.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for f in declared.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] != f.dataType:
            cols.append(by_name(F.col(f.name), present[f.name], conformed_type(present[f.name], f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    known = {f.name for f in declared.fields}
    cols += [F.col(n) for n in df.columns if n not in known]
    return df.select(cols)


def normalize_announcements(landed: DataFrame) -> DataFrame:
    """Landed announcement rows (source names) to normalised rows.

    Columns: the four key fields, then every other source field in snake_case
    name order, then ``poll_id`` and ``element_no``. Time texts become
    instants; a text that is not ISO-8601 with an offset becomes NULL.
    """
    df = conform(landed, ANNOUNCEMENT_FIELDS)
    source_fields = [c for c in df.columns if c not in LANDING_ORDER]
    names = snake_names(source_fields)
    types = {f.name: f.dataType for f in df.schema.fields}

    def out(name: str) -> Column:
        c = F.col(f"`{name}`")
        if name in ANNOUNCEMENT_TIME_FIELDS:
            c = parse_instant(c)
        else:
            renamed = snake_type(types[name])
            if renamed != types[name]:
                c = c.cast(renamed)
        return c.alias(names[name])

    rest = sorted((n for n in source_fields if n not in ANNOUNCEMENT_KEY_SOURCE), key=lambda n: names[n])
    ordered = list(ANNOUNCEMENT_KEY_SOURCE) + rest
    landing = [F.col(c) for c in LANDING_ORDER if c in df.columns]
    return df.select([out(n) for n in ordered] + landing)
