"""Train word vectors on text files of sentences and evaluate them against human similarity judgments.

Outputs: the ``vectors`` table, its text export ``vectors.txt``, ``evaluation.json``, and ``judged_words``, which
shows the words that the evaluation skipped as out of vocabulary.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import array, col, explode, lower

from corpusmill.core.runtime import run_concurrently
from corpusmill.core.storage import Location
from corpusmill.functions.tokens import tokenize_on_whitespace
from corpusmill.operators.embeddings.skipgram import SkipGram
from corpusmill.operators.embeddings.word_vectors import WordVectors
from corpusmill.sources.lines import read_lines
from corpusmill.sources.model_files import write_word_vectors
from corpusmill.sources.spreading import repartition_for_parallelism
from corpusmill.sources.tables import read_parquet
from corpusmill.sources.versions import publish


def run(
    spark: SparkSession,
    sentences: str,
    pairs: str,
    output: str,
    settings: SkipGram = SkipGram(),
) -> str:
    """Train on files with one sentence per line; the human-rated ``pairs`` are used only for evaluation."""
    lines_df = repartition_for_parallelism(
        read_lines(spark, sentences, across_files=True), sentences, ["line"]
    )
    with publish(spark, output) as version_dir:
        settings.fit(
            lines_df, "line", tokenize_on_whitespace(col("text"))
        ).write.parquet(f"{version_dir}/vectors")
        vectors = load_vectors(spark, version_dir, settings.dimension)
        pairs_df = read_parquet(spark, pairs, "word_pairs")
        eval_words_df = pairs_df.select(
            explode(array(lower("word1"), lower("word2"))).alias("word")
        ).distinct()
        metrics, *_ = run_concurrently(
            spark,
            lambda: vectors.evaluate(pairs_df).first(),
            lambda: vectors.look_up(eval_words_df).write.parquet(
                f"{version_dir}/judged_words"
            ),
            lambda: write_word_vectors(
                vectors.table, f"{version_dir}/vectors.txt", settings.dimension
            ),
        )
        Location(spark, f"{version_dir}/evaluation.json").write_json(metrics.asDict())
    return version_dir


def load_vectors(
    spark: SparkSession, version_dir: str, dimension: int = SkipGram.dimension
) -> WordVectors:
    """Load word vectors from a published version; out-of-vocabulary lookups return zero vectors."""
    return WordVectors(spark.read.parquet(f"{version_dir}/vectors"), dimension)
