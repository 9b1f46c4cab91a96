"""Storage for result tables, backed by a directory or a database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from kilnwatch.schemas import (
    DAILY_ANOMALIES,
    DOWNSAMPLED,
    GLOBAL_ANOMALIES,
    LOCATIONS,
    WINDOWS,
    TableSpec,
)
from kilnwatch.sources.folder_table import PartitionedTable
from kilnwatch.sources.jdbc_table import JdbcTable
from kilnwatch.sources.revised_table import MergeOnReadTable
from kilnwatch.sources.table import Table
from kilnwatch.sources.workspace import create_scratch_dir


@dataclass(frozen=True)
class TableStore:
    """Opens tables at ``destination``, which is a ``jdbc:`` URL or a directory on a shared file system.

    Attributes:
        jdbc_options: Spark JDBC options, such as user and password. Database destinations only.
        slice_minutes: Optional length of the time slices that subpartition each day of a live table. Parquet only.
    """

    spark: SparkSession
    destination: str
    jdbc_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    slice_minutes: int | None = None

    @staticmethod
    def scratch(spark: SparkSession, slice_minutes: int | None = None) -> TableStore:
        """Create an empty temporary store in the shared checkpoint directory, deleted when the application exits."""
        return TableStore(
            spark, create_scratch_dir(spark, "tables"), slice_minutes=slice_minutes
        )

    def table(self, spec: TableSpec) -> Table:
        if self.destination.startswith("jdbc:"):
            return JdbcTable(self.spark, spec, self.destination, self.jdbc_options)
        return (MergeOnReadTable if spec.revised else PartitionedTable)(
            self.spark, spec, self.destination, self.slice_minutes
        )

    def sql(
        self, statement: str, params: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Register the existing main tables as temp views and run a Spark SQL statement with ``:name`` parameters."""
        for table in map(
            self.table,
            (WINDOWS, DOWNSAMPLED, GLOBAL_ANOMALIES, DAILY_ANOMALIES, LOCATIONS),
        ):
            if table.exists():
                table.read().createOrReplaceTempView(table.spec.name)
        return self.spark.sql(statement, dict(params or {}))
