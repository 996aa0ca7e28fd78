"""Report the most frequent words and n-grams in the cleaned movie plots.

Outputs: the ``cleaned`` corpus, ``ngrams`` partitioned by n-gram size, and ``word_cloud``.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from corpusmill.core.runtime import run_concurrently
from corpusmill.core.scratch import write_and_reload
from corpusmill.functions.tokens import drop_short_tokens
from corpusmill.operators.text.cleaning import letter_words, filter_report_words
from corpusmill.operators.text.frequencies import cloud_weights, top_ngrams
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.sources.tables import read_delimited
from corpusmill.sources.versions import publish


def run(
    spark: SparkSession,
    plots: str,
    lexicon: str,
    output: str,
    max_size: int = 4,
    top: int = 20,
) -> str:
    """Compute the ``top`` n-grams of each size from 1 to ``max_size`` from headerless plot TSV files."""
    loaded_lexicon = Lexicon.read(spark, lexicon)
    plots_df = read_delimited(spark, plots, "plots", tab_separated=True)
    words_df = letter_words(plots_df, "line_no", "plot", loaded_lexicon)
    with publish(spark, output) as version_dir:
        cleaned_df = write_and_reload(
            words_df.select("line_no", "words"), f"{version_dir}/cleaned"
        )
        ngrams_df = top_ngrams(
            cleaned_df, drop_short_tokens("words", 2), range(1, max_size + 1), top
        )
        word_cloud_df = cloud_weights(
            filter_report_words(cleaned_df, "line_no", loaded_lexicon), col("words")
        )
        run_concurrently(
            spark,
            lambda: ngrams_df.write.partitionBy("size").parquet(
                f"{version_dir}/ngrams"
            ),
            lambda: word_cloud_df.write.parquet(f"{version_dir}/word_cloud"),
        )
    return version_dir
