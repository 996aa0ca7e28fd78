"""Build search documents from plot and movie TSV files using rule-based key phrase and entity extraction.

``documents`` is a keyed table that persists across runs. Each run publishes the extracted ``phrases`` and
``entities`` as JSON Lines, and ``facets`` computed over the whole table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from corpusmill.core.runtime import run_concurrently
from corpusmill.core.scratch import materialize
from corpusmill.functions.arrays import null_to_empty_array
from corpusmill.operators.extraction.entities import detect_entities
from corpusmill.operators.extraction.key_phrases import detect_key_phrases
from corpusmill.operators.search.documents import (
    DOCUMENT_SCHEMA,
    FACET_FIELDS,
    collect_spans,
    export_texts,
    search_documents,
    span_texts,
    with_titles,
)
from corpusmill.operators.search.facets import facet_terms
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.sources.delimited import read_tsv, materialize_json_lines
from corpusmill.sources.deliveries import ENTITIES, PHRASES
from corpusmill.sources.keyed_table import KeyedTable
from corpusmill.sources.tables import SCHEMAS, read_delimited
from corpusmill.sources.versions import publish


def run(spark: SparkSession, plots: str, movies: str, lexicon: str, output: str) -> str:
    """Extract key phrases and entities from all plots, and upsert a document for each plot with a matching movie."""
    plots_df = read_delimited(spark, plots, "plots", tab_separated=True)
    texts_df = export_texts(plots_df)
    loaded_lexicon = Lexicon.read(spark, lexicon)
    table = get_document_table(spark, output)
    with publish(spark, output) as version_dir:

        def write_spans(spans_df: DataFrame, name: str) -> DataFrame:
            return materialize_json_lines(
                collect_spans(spans_df, name), f"{version_dir}/{name}"
            )

        phrases_df, entities_df, titled_plots_df = run_concurrently(
            spark,
            lambda: write_spans(
                detect_key_phrases(texts_df, "line_no", "text", loaded_lexicon), PHRASES
            ),
            lambda: write_spans(
                detect_entities(texts_df, ["line_no"], "text", loaded_lexicon), ENTITIES
            ),
            lambda: with_titles(plots_df, read_tsv(spark, movies, SCHEMAS["movies"])),
        )
        joined_df = titled_plots_df.join(phrases_df, "line_no", "left").join(
            entities_df, "line_no", "left"
        )
        annotated_df = joined_df.withColumns(
            {name: null_to_empty_array(name) for name in (PHRASES, ENTITIES)}
        )
        _load_documents(table, materialize(search_documents(annotated_df), "documents"))
        facet_terms(span_texts(table.read()), FACET_FIELDS).write.parquet(
            f"{version_dir}/facets"
        )
    return version_dir


def get_document_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the keyed table of search documents under ``output``."""
    return KeyedTable(spark, f"{output}/documents", ["line_no"], DOCUMENT_SCHEMA)


def _load_documents(table: KeyedTable, documents_df: DataFrame) -> None:
    """Upsert the documents, round-tripping one first to fail fast before the bulk load."""
    first_line_no = documents_df.agg(F.min("line_no")).first()[0]
    if first_line_no is None:
        return
    sample_df = documents_df.filter(col("line_no") == first_line_no)
    table.upsert(sample_df)
    if (
        span_texts(table.fetch(first_line_no)).collect()
        != span_texts(sample_df).collect()
    ):
        raise OSError(f"document {first_line_no} did not come back as it was stored")
    table.upsert(documents_df)
