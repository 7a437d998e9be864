"""Replay stored tables through a streaming job to backfill its output or test restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, rand
from pyspark.sql.streaming import DataStreamWriter

from backthen.stores.location import Location
from backthen.stores.parquet import replacing_output


def run_available_now(*writers: DataStreamWriter) -> None:
    """Start the writers from their checkpoints, process all available data, and stop."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    tables: Sequence[DataFrame],
    *jobs: Callable[..., DataStreamWriter],
    folder: str,
    deliveries: int = 3,
) -> None:
    """Replay the tables as file streams, splitting the rows into out-of-order deliveries.

    Each job takes one stream per table, stops after every delivery and resumes from its checkpoint
    for the next. Deliveries are staged in `folder`, so calling again with the same folder resumes
    the replay.
    """
    spark = tables[0].sparkSession
    sources = [
        _stage_deliveries(table, f"{folder}/{n}", deliveries)
        for n, table in enumerate(tables)
    ]
    streams = [
        spark.readStream.schema(table.schema).parquet(
            f"{source}/inbox", recursiveFileLookup=True
        )
        for table, source in zip(tables, sources)
    ]
    for delivery_id in range(deliveries):
        for source in sources:
            staged_partition = Location(
                spark, f"{source}/staged/delivery={delivery_id}"
            )
            if staged_partition.exists():
                staged_partition.move_to(f"{source}/inbox/{delivery_id}")
        run_available_now(*(job(*streams) for job in jobs))


def _stage_deliveries(table: DataFrame, folder: str, deliveries: int) -> str:
    """Randomly partition rows under `staged`, then create an empty `inbox`. Skip if `inbox` exists."""
    if not Location(table.sparkSession, f"{folder}/inbox").exists():
        staged_df = table.withColumn("delivery", floor(rand(seed=0) * deliveries))
        with replacing_output(staged_df, f"{folder}/staged"):
            staged_df.write.mode("overwrite").partitionBy("delivery").parquet(
                f"{folder}/staged"
            )
        table.filter(lit(False)).write.parquet(f"{folder}/inbox")
    return folder
