"""Read incoming files in micro-batches and write each batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from corpusmill.core.scratch import passing_scratch
from corpusmill.core.storage import Location
from corpusmill.sources.tables import SCHEMAS

REFRESH_INTERVAL = "5 seconds"
# By default, Spark ignores files over a week older than the newest one, even if they have only just arrived.
MAX_FILE_AGE = "36500d"

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source over a folder of incoming Parquet files.

    If ``continuous`` is set, the stream polls for new files every five seconds. Otherwise, it stops after
    processing the files available at startup.
    """

    folder: str
    files_per_batch: int = 1_000
    continuous: bool = False

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the files as a streaming DataFrame."""
        location = Location(spark, self.folder)
        parent, _, name = str(location).rpartition("/")
        # Spark only streams from folders and globs, so wrap a single file name in a glob pattern.
        path = (
            f"{parent}/{{{name}}}"
            if location.exists() and not location.is_folder()
            else self.folder
        )
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": MAX_FILE_AGE,
        }
        return spark.readStream.load(path, "parquet", schema, **options)

    def read_spread(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Stream a table for text processing, repartitioning if ``files_per_batch`` is less than the core count.

        Uses round-robin partitioning, since a file already hash-partitioned by a key would end up in a single task
        again if repartitioned by that key.
        """
        df = self.read(spark, SCHEMAS[table_name])
        n_cores = spark.sparkContext.defaultParallelism
        return df if self.files_per_batch >= n_cores else df.repartition(n_cores)

    def write(
        self, df: DataFrame, output: str, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch of a stream derived from :meth:`read` to ``handler``, which must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with passing_scratch(batch_df.sparkSession):
                handler(batch_df, batch_id)

        trigger = (
            {"processingTime": REFRESH_INTERVAL}
            if self.continuous
            else {"availableNow": True}
        )
        writer = df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_path(output)
        )
        return writer.outputMode(mode).trigger(**trigger).start()

    def start(
        self, spark: SparkSession, table_name: str, output: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Read with the table's schema and pass each micro-batch to ``handler``, which must be idempotent."""
        return self.write(self.read(spark, SCHEMAS[table_name]), output, handler)


def checkpoint_path(output: str) -> str:
    """Return the checkpoint location of the stream that writes to ``output``."""
    return f"{output}/_checkpoint"


def replay(df: DataFrame, folder: str, n_batches: int = 3) -> FileStreamSource:
    """Write ``df`` as Parquet and return a source that replays it in about ``n_batches`` micro-batches."""
    df.write.parquet(folder)
    return backfill(df.sparkSession, folder, n_batches)


def backfill(spark: SparkSession, path: str, n_batches: int = 3) -> FileStreamSource:
    """Return a source that reads the existing files at ``path`` in about ``n_batches`` micro-batches."""
    return FileStreamSource(
        path, files_per_batch=max(Location(spark, path).file_count() // n_batches, 1)
    )


def append_batch(batch_df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Append rows to a Parquet table as the partition ``batch=<id>``, and return the stored rows.

    The partition is committed by an atomic rename, so readers never see a partial batch and retries are idempotent.
    """
    spark = batch_df.sparkSession
    target = Location(spark, f"{folder}/batch={batch_id}")
    if not target.exists():
        staging_path = target.pending()
        batch_df.write.parquet(str(staging_path))
        staging_path.rename_to(target)
    return spark.read.schema(batch_df.schema).parquet(str(target))


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows that :func:`append_batch` has written to a table."""
    return spark.read.parquet(folder).drop("batch")
