"""Stream files as they arrive, and run a query until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def read_arrivals(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories using the given schema.

    Each trigger processes all new files. A multi-file batch is therefore read atomically, provided
    that the producer writes it to a staging directory and renames that directory into place.
    """
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def catch_up(sink: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop.

    To keep the query running instead, set a checkpoint and trigger on the sink and call ``start``.
    """
    query = (
        sink.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
