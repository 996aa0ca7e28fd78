"""Store plots joined with movie titles as numbered loads, each read once by a search stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from corpusmill.core.storage import Location
from corpusmill.operators.search.documents import with_titles
from corpusmill.sources.tables import read_parquet
from corpusmill.streaming.arrivals import MAX_FILE_AGE

_LOADS = "load-*"


class PlotLoads:
    """Manage the plot loads under a stream's output. Atomic renames keep a running stream from seeing partial loads."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        self._root = Location(spark, f"{output}/plots")
        self._manifest = self._root / "first_start.json"

    def begin(
        self, fields: Sequence[str], plots_path: str | None, movies_path: str | None
    ) -> None:
        """On a stream's first start, record the required plot ``fields`` and run the initial load if paths are given.

        Restarts do not reload the inputs. Different input paths raise ``ValueError``, as they would be ignored.
        """
        if (plots_path is None) != (movies_path is None):
            raise ValueError("plots and movies must be given together")
        input_paths = [
            str(Location(self._spark, path))
            for path in (plots_path, movies_path)
            if path is not None
        ]
        config = {"fields": list(fields), "inputs": input_paths}
        if not self._manifest.exists():
            self._manifest.write_json(config)
        if self._manifest.read_json() != config:
            raise ValueError(
                f"{self._output} was started with other plots or by another stream; see load-plots"
            )
        if input_paths and self._root.last_name(_LOADS) is None:
            self.add(plots_path, movies_path)

    def add(self, plots_path: str, movies_path: str) -> str:
        """Join plots with their movies, write the result as the next load, and return its path."""
        if not self._manifest.exists():
            raise FileNotFoundError(f"no search stream was started at {self._output}")
        last_load = self._root.last_name(_LOADS)
        load_id = 0 if last_load is None else int(last_load.removeprefix("load-")) + 1
        content = to_json(struct(*self._manifest.read_json()["fields"]))
        joined_df = with_titles(
            read_parquet(self._spark, plots_path, "plots"),
            read_parquet(self._spark, movies_path, "movies"),
        )
        load_df = joined_df.select(
            "line_no", lit(load_id).alias("load"), content.alias("content")
        )
        target = self._root / f"load-{load_id:010d}"
        staging_path = target.pending()
        load_df.write.parquet(str(staging_path))
        staging_path.rename_to(target)
        return str(target)

    def stream(self) -> DataFrame:
        """Stream existing and future loads as ``(line_no, load, content)``, with plot fields as JSON in ``content``."""
        schema = "line_no bigint, load int, content string"
        return self._spark.readStream.load(
            f"{self._root}/{_LOADS}", "parquet", schema, maxFileAge=MAX_FILE_AGE
        )
