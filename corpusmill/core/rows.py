"""Helpers for exploding arrays into rows and creating DataFrames from small Python lists."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def explode_array(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    array_col: Column | str,
    output_col: str,
    position_col: str | None = None,
) -> DataFrame:
    """Return one row per element of ``array_col``, with ``keep_cols`` and optionally the element's 0-based position.

    With a plain ``explode``, the optimizer infers and pushes down a filter on the array's size, which evaluates an
    expensive array twice. Using ``posexplode_outer`` and filtering on the position gives the same rows and avoids this.

    A large column in ``keep_cols`` has no extra cost as long as only plain expressions consume it. A downstream array
    lambda, sort or write copies it for every element.
    """
    index_col = position_col or "_position"
    exploded_df = df.select(
        *keep_cols, posexplode_outer(array_col).alias(index_col, output_col)
    ).where(col(index_col).isNotNull())
    return exploded_df if position_col else exploded_df.drop(index_col)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
