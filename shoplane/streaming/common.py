"""Stream sources and exactly-once batch sinks shared by the streaming jobs.

Every job writes each micro-batch into its own ``batch_id=<n>`` folder with
overwrite, so a batch that is re-run after a failure replaces its own output
and nothing is written twice.  Progress lives in a checkpoint folder under
the job's run folder; restarting with the same run folder resumes after the
last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import shoplane
from shoplane.session import new_run_dir

# Stream state functions run in Python workers, which need not have this package
# installed: ship its code with the functions instead of importing it there.
cloudpickle.register_pickle_by_value(shoplane)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files from a folder, or from a single-file table such as ``.../order_event.parquet``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source.endswith(".parquet"):
        folder, name = source.rstrip("/").rsplit("/", 1)
        # A glob lets the file source accept a table stored as one file.
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(source)


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write one micro-batch's rows so that a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))


def run_until_caught_up(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    least_tasks: int = 1,
) -> None:
    """Process everything available now, batch by batch, then stop.

    State is kept in RocksDB, so that it may be larger than memory.  It is dealt
    out to ``least_tasks`` tasks or, if they are more, the session's shuffle
    partitions; a stream that resumes keeps the number it started with.
    """
    spark = stream.sparkSession
    tasks = max(least_tasks, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    settings = {STATE_STORE: ROCKS_DB, SHUFFLE_PARTITIONS: str(tasks)}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(handle_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    query.awaitTermination()


def run_dir(spark: SparkSession, job: str, given: str | None) -> str:
    return given if given else new_run_dir(spark, job)
