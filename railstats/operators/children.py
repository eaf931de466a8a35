"""Array child tables of the raw announcements.

The lake keeps arrays nested; child tables (one row per array element with
its parent key and 0-based position) are derived from the current rows, so a
parent whose latest poll shortened or emptied an array keeps only its new
elements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstats.schemas import ANNOUNCEMENT_KEY

LOCATION_ARRAYS = ("from_location", "to_location")
CODED_ARRAYS = ("product_information", "type_of_traffic")
CHILD_ARRAYS = LOCATION_ARRAYS + CODED_ARRAYS
# The field of an array's first element that staged announcements carry, and its name there.
FIRST_CHILDREN = {
    "from_location": ("location_name", "from_signature"),
    "to_location": ("location_name", "to_signature"),
    "product_information": ("description", "product_name"),
    "type_of_traffic": ("description", "traffic_type"),
}
CHILD_COLUMNS = ("location_name", "priority", "order", "code", "description")


def _tagged(name: str) -> Column:
    """Elements of array ``name`` as common structs tagged with the array name and position."""
    is_location = name in LOCATION_ARRAYS

    def to_common(x: Column, i: Column) -> Column:
        def pick(field: str, dtype: str, present: bool) -> Column:
            return (x.getField(field) if present else F.lit(None)).cast(dtype).alias(field)

        return F.struct(
            F.lit(name).alias("array_name"),
            i.cast("bigint").alias("list_idx"),
            pick("location_name", "string", is_location),
            pick("priority", "bigint", is_location),
            pick("order", "bigint", is_location),
            pick("code", "string", not is_location),
            pick("description", "string", not is_location),
        )

    return F.transform(F.coalesce(F.col(name), F.array()), to_common)


def child_rows(
    parents: DataFrame,
    key: Sequence[str] = ANNOUNCEMENT_KEY,
    extra: Sequence[str] = (),
    arrays: Sequence[str] = CHILD_ARRAYS,
) -> DataFrame:
    """Child rows of ``parents``: array_name, the key columns, list_idx and element fields.

    NULL and empty arrays give no rows.
    """
    tagged = F.concat(*[_tagged(a) for a in arrays if a in parents.columns])
    exploded = parents.select(*key, *extra, F.explode(tagged).alias("c"))
    return exploded.select(
        F.col("c.array_name").alias("array_name"),
        *key,
        F.col("c.list_idx").alias("list_idx"),
        *[F.col(f"c.{c}").alias(c) for c in CHILD_COLUMNS],
        *extra,
    )


def split_child_tables(
    parents: DataFrame, key: Sequence[str] = ANNOUNCEMENT_KEY, extra: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """The four child tables by name ``train_announcements__<array>``, each with only its own fields."""
    out = {}
    for a in CHILD_ARRAYS:
        fields = ("location_name", "priority", "order") if a in LOCATION_ARRAYS else ("code", "description")
        out[f"train_announcements__{a}"] = child_rows(parents, key, extra, [a]).select(*key, "list_idx", *fields, *extra)
    return out


def attach_first_children(parents: DataFrame, children: dict[str, DataFrame], key: Sequence[str] = ANNOUNCEMENT_KEY) -> DataFrame:
    """Add the index-0 child's main field of each array with a left join; the row count is unchanged."""
    out = parents
    for a, (field, alias) in FIRST_CHILDREN.items():
        first = children[f"train_announcements__{a}"].where(F.col("list_idx") == 0).select(*key, F.col(field).alias(alias))
        out = out.join(first, list(key), "left")
    return out
