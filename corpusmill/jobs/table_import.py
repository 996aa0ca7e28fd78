"""Import raw files as a Parquet table in a table directory, for use by the built-in queries."""

from pyspark.sql import SparkSession

from corpusmill.core.storage import Location
from corpusmill.sources.raw import read_raw
from corpusmill.sources.tables import table_path


def run(spark: SparkSession, table: str, source: str, output: str) -> str:
    """Read ``table`` from its raw files and add it to the table directory at ``output``."""
    target_path = Location(spark, table_path(output, table)).require_new()
    staging_path = target_path.pending()
    read_raw(spark, source, table).write.parquet(str(staging_path))
    staging_path.rename_to(target_path)
    return str(target_path)
