"""Scratch storage for intermediate data, kept in a shared directory so that it survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from corpusmill.core.storage import Location, generate_unique_name

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_session_temp_dirs: dict[SparkSession, Location] = {}


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is accessible to all executors and is cleaned up when the application exits."""
    scratch_dir = _session_temp_dirs.get(spark) or _create_session_dir(
        spark, get_checkpoint_dir(spark)
    )
    return f"{scratch_dir}/{generate_unique_name(label)}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope the session's new scratch paths to the block, such as one streaming micro-batch, and delete them on exit."""
    _session_temp_dirs[spark] = Location(
        spark, get_checkpoint_dir(spark)
    ).make_temporary_folder("corpusmill")
    try:
        yield
    finally:
        _session_temp_dirs.pop(spark).remove()


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage to truncate its lineage; later reads get column pruning and accurate sizes."""
    return write_and_reload(df, scratch_path(df.sparkSession, label))


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self, label: str):
        self._label, self._latest = label, None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint ``state_df`` before deleting the previous checkpoint, which it may depend on."""
        previous_path, self._latest = self._latest, scratch_path(
            state_df.sparkSession, self._label
        )
        checkpoint_df = write_and_reload(state_df, self._latest)
        if previous_path:
            Location(state_df.sparkSession, previous_path).remove()
        return checkpoint_df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block; intended for steps that materialize their results."""
    previous = spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, previous)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the SQL warehouse only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
        )
    return checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")


@lru_cache(maxsize=16)
def _create_session_dir(spark: SparkSession, parent: str) -> str:
    return str(Location(spark, parent).make_temporary_folder("corpusmill"))
