"""A Parquet table that holds one row per key and supports upserts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from corpusmill.core.ranking import latest_per_key
from corpusmill.core.rows import create_local_dataframe
from corpusmill.sources.versions import VersionStore

BUCKET_BYTES = 16 << 20


class KeyedTable:
    """A merge-on-read table in which upserting an existing key replaces the entire row.

    Each load is written as a separate part whose rows supersede older ones, so a small load does not rewrite a
    large table. When ``max_parts`` is exceeded, the newest parts of similar size are compacted into one. Large parts
    are hash-partitioned by key into buckets of about ``BUCKET_BYTES``, so a key lookup reads one bucket per part
    regardless of table size. Each load is committed atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        max_parts: int = 8,
    ):
        self._spark = spark
        self._versions = VersionStore(spark, path)
        self._keys = list(keys)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._max_parts = max_parts

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._combine(self._parts())

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys`` on the key columns, reading only the relevant buckets."""
        parts = self._parts()
        max_buckets = max((part.get("n_buckets", 1) for part in parts), default=1)
        # Collects at most one id per bucket.
        buckets = (
            [
                row[0]
                for row in keys.select(self._bucket(max_buckets)).distinct().collect()
            ]
            if max_buckets > 1
            else [0]
        )
        matched_df = self._stack(parts, buckets).join(keys, self._keys, "left_semi")
        latest_df = (
            latest_per_key(matched_df, self._keys, "_part")
            if len(parts) > 1
            else matched_df
        )
        return latest_df.select(self._schema.names)

    def fetch(self, *key) -> DataFrame:
        """Return the row with the given key, or an empty DataFrame if there is none."""
        return self.read_matching(
            create_local_dataframe(
                self._spark, [key], StructType([self._schema[k] for k in self._keys])
            )
        )

    def upsert(self, updates_df: DataFrame, load_id: int | None = None) -> None:
        """Upsert ``updates_df``, which must have one row per key. Repeating the latest ``load_id`` is a no-op."""
        if load_id is None or load_id != self._versions.latest().get("load_id"):
            self._commit(self._write(updates_df), load_id)

    def unused_folders(self) -> list[str]:
        """List parts replaced by compaction or never committed. Delete them only when no read or write is active."""
        root = self._versions.root
        active_folders = {part["folder"] for part in self._parts()}
        return [f"{root}/{name}" for name in root.names() if name not in active_folders]

    def _bucket(self, n_buckets: int) -> Column:
        key_cols = [col(name).cast(self._schema[name].dataType) for name in self._keys]
        return pmod(xxhash64(*key_cols), lit(n_buckets))

    def _write(self, df: DataFrame, expected_bytes: int = 0) -> dict:
        """Write a part and return its metadata. A load that exceeds ``BUCKET_BYTES`` is rewritten with buckets.

        The bucket count is a power of two, so a key's bucket id also determines its id in any part with fewer buckets.
        """
        name = self._versions.new_folder("part")
        n_buckets = 1 << (expected_bytes // BUCKET_BYTES).bit_length()
        folder = self._versions.root / name
        bucketed_df = df.select(
            *self._schema.names, self._bucket(n_buckets).alias("_bucket")
        )
        partitioned_df = (
            bucketed_df.repartition(n_buckets, "_bucket")
            if n_buckets > 1
            else bucketed_df
        )
        partitioned_df.sortWithinPartitions("_bucket", *self._keys).write.partitionBy(
            "_bucket"
        ).parquet(str(folder))
        part = {"folder": name, "bytes": folder.size(), "n_buckets": n_buckets}
        needs_buckets = not expected_bytes and part["bytes"] > BUCKET_BYTES
        return (
            self._write(self._combine([part]), part["bytes"]) if needs_buckets else part
        )

    def _commit(self, new_part: dict, load_id: int | None) -> None:
        parts = [*self._parts(), new_part]
        if len(parts) > self._max_parts:
            start = len(parts) - 2
            while start > 0 and parts[start - 1]["bytes"] <= sum(
                part["bytes"] for part in parts[start:]
            ):
                start -= 1
            parts[start:] = [
                self._write(
                    self._combine(parts[start:]),
                    sum(part["bytes"] for part in parts[start:]),
                )
            ]
        self._versions.commit({"parts": parts, "load_id": load_id})

    def _parts(self) -> list[dict]:
        return self._versions.latest().get("parts", [])

    def _stack(self, parts: list[dict], buckets: list[int] | None = None) -> DataFrame:
        """Union the parts (or only their ``buckets``), keeping superseded rows and adding a ``_part`` index."""
        dfs = [self._scan(part, buckets) for part in parts] or [
            create_local_dataframe(self._spark, [], self._schema)
        ]
        return reduce(
            DataFrame.union,
            [df.withColumn("_part", lit(index)) for index, df in enumerate(dfs)],
        )

    def _scan(self, part: dict, buckets: list[int] | None) -> DataFrame:
        folders, n_buckets = [self._versions.root / part["folder"]], part.get(
            "n_buckets", 1
        )
        if buckets is not None and n_buckets > 1:
            bucket_folders = [
                folders[0] / f"_bucket={bucket}"
                for bucket in {bucket % n_buckets for bucket in buckets}
            ]
            folders = [folder for folder in bucket_folders if folder.exists()]
        return (
            self._spark.read.schema(self._schema)
            .parquet(*map(str, folders))
            .select(self._schema.names)
        )

    def _combine(self, parts: list[dict]) -> DataFrame:
        """Merge parts by anti-joining each against newer ones, which are broadcast if small to avoid a shuffle."""
        current_dfs = [
            self._stack([part]).join(
                self._stack(parts[index + 1 :]), self._keys, "left_anti"
            )
            for index, part in enumerate(parts[:-1])
        ]
        return reduce(DataFrame.unionByName, current_dfs, self._stack(parts[-1:])).drop(
            "_part"
        )
