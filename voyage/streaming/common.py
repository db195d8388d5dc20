"""Stream sources, sinks and per-batch table helpers shared by the streaming jobs.

Every streaming job keeps its progress in a checkpoint folder and writes its
output as Parquet, so a stopped job restarts where it left off: file sinks
commit each micro-batch exactly once, and ``foreachBatch`` writers write each
batch to a folder named by its batch id (a replayed batch overwrites its own
folder with the same content).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table (a folder of files, or one file) read as a stream.

    New files appearing in the folder are picked up as they arrive.  A
    single-file table is streamed by watching its folder for that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1]):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` (or once) trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch={int(batch_id)}"
