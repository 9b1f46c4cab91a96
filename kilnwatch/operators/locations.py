"""Sensor locations: CSV parsing, deduplication and upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnwatch.functions.geo import has_valid_coordinates

_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"

CSV_SCHEMA = {
    "id": ("bigint", "[0-9]+"),
    "lat": ("double", _DECIMAL),
    "lon": ("double", _DECIMAL),
}
"""The leading CSV fields, each mapped to its data type and the regex it must match."""


def deduplicate_locations(nodes: DataFrame) -> DataFrame:
    """Return one location per sensor: its smallest valid coordinates, ordered by latitude and then longitude."""
    valid_nodes = nodes.where(F.col("id").isNotNull() & has_valid_coordinates())
    return (
        valid_nodes.groupBy("id")
        .agg(F.min(F.struct("lat", "lon")).alias("place"))
        .select("id", "place.*")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into ``id``, ``lat`` and ``lon`` or a rejection ``reason``, skipping headers and blank lines.

    Each line is parsed independently, so an unbalanced quote cannot corrupt the following lines.
    """
    fields = F.split("csv_line", ",", len(CSV_SCHEMA) + 1)
    raw_df = lines.withColumns(
        {name: _unquote(F.get(fields, index)) for index, name in enumerate(CSV_SCHEMA)}
    )
    typed_df = raw_df.where(
        (F.col("id") != "id") & F.col("csv_line").rlike(r"(?U)\S")
    ).withColumns(
        {
            name: F.when(
                F.col(name).rlike(rf"\A{pattern}\z"), F.col(name).try_cast(data_type)
            )
            for name, (data_type, pattern) in CSV_SCHEMA.items()
        }
    )
    reason = (
        F.when(F.isnull("id"), "bad_id")
        .when(F.isnull("lat") | F.isnull("lon"), "bad_coordinate")
        .when(~has_valid_coordinates(), "out_of_range")
    )
    return typed_df.withColumn("reason", reason)


def upsert_locations(locations: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each sensor's last line in ``updates`` into ``locations`` and report the ``outcome`` per sensor."""
    existing = locations.select("id", F.struct("lat", "lon").alias("old"))
    latest_updates = updates.groupBy("id").agg(
        F.max_by(F.struct("lat", "lon"), "line_no").alias("new")
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("kept")
    )
    merged = existing.join(latest_updates, "id", "full").withColumn(
        "place", F.coalesce("new", "old")
    )
    return merged.select("id", "place.*", outcome.alias("outcome"))


def _unquote(field: Column) -> Column:
    """Trim surrounding whitespace, then strip one pair of enclosing double quotes."""
    return F.regexp_replace(
        F.regexp_replace(field, r"(?U)\A\s+|(?<!\s)\s+\z", ""), r'(?s)\A"(.*)"\z', "$1"
    )
