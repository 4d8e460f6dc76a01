"""JSON helpers: one field without a schema, a row as JSON, and hour maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_field(text: Column | str, name: str) -> Column:
    """One top-level field of a JSON text, as text; null when absent."""
    return F.get_json_object(_col(text), f"$.{name}")


def encode(*columns: str) -> Column:
    """The named columns of a row as one JSON object."""
    return F.to_json(F.struct(*columns))


def hour_map(hour: Column | str, value: Column | str) -> Column:
    """Aggregate: (hour, value) rows folded into a map keyed by the unpadded hour.

    Hours ascend; those without a value are left out. Use inside ``agg``: a group
    with no rows gives no map, so callers wanting ``{}`` for an empty day coalesce
    with an empty map.
    """
    found = F.when(_col(value).isNotNull(), F.struct(_col(hour).cast("int").alias("hour"), _col(value).alias("value")))
    return F.map_from_entries(F.transform(F.array_sort(F.collect_list(found)), lambda x: F.struct(x["hour"].cast("string"), x["value"])))
