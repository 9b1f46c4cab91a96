"""Raw message topics backed by Kafka or a Parquet directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnwatch import schemas
from kilnwatch.sources.dataset import stream_parquet


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package. ``options`` are passed to the connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return {**defaults, **self.options}

    def writer_options(self) -> dict[str, str]:
        client_options = {
            name: value
            for name, value in self.reader_options().items()
            if name.startswith("kafka.")
        }
        return {**client_options, "topic": self.name}

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def publish(self, encoded_df: DataFrame) -> None:
        """Publish each ``payload`` without a key so that a high-volume sensor does not cause partition skew."""
        records = encoded_df.select(F.col("payload").cast("binary").alias("value"))
        records.write.format("kafka").options(**self.writer_options()).save()


@dataclass(frozen=True)
class ParquetTopic:
    """A topic stored in an appendable Parquet directory. ``options`` are passed to Spark's file stream source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, schemas.MESSAGE_SCHEMA, self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(self.path)

    def publish(self, encoded_df: DataFrame) -> None:
        """Append each ``payload`` to topic partition 0, using ``seq`` as the offset so that ties replay in order."""
        messages = encoded_df.select(
            F.col("seq").alias("topic_offset"),
            F.lit(0).cast("bigint").alias("topic_partition"),
            F.current_timestamp().alias("broker_ts"),
            F.col("payload").cast("binary").alias("payload"),
        )
        messages.write.mode("append").parquet(self.path)


Topic = KafkaTopic | ParquetTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records.select(
        F.col("offset").alias("topic_offset"),
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").alias("payload"),
    )
