"""Manually curated word lists used for text cleaning and extraction."""

from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    struct,
    when,
)

from corpusmill.core.rows import create_local_dataframe
from corpusmill.operators.text.rewriting import TokenRewriter
from corpusmill.sources.tables import SCHEMAS, read_parquet

# Maps each English plural suffix to its singular suffix.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}

# English stop words that carry sentiment: negations, and auxiliaries with their negated forms.
SENTIMENT_WORDS = """
    against ain are aren't could couldn't did didn't does doesn't don don't had hadn't has hasn't have haven't
    is isn't might mightn't must mustn't need needn't not should shouldn't was wasn't were weren't won't
    would wouldn't
""".split()


class Lexicon:
    """A table of ``(kind, entry, base, tag, weight)`` whose entries are lowercase and unique within each kind.

    ============= ==================================================================
    ``stop``      stop words
    ``keep``      stop words that carry sentiment, such as negations
    ``noun``      known nouns
    ``irregular`` an irregular plural; ``base`` is its singular
    ``name``      a name or alias; ``base`` is the full name and ``tag`` its type
    ``trigger``   words that signal an event; ``tag`` is the event type
    ``polarity``  a sentiment term; a ``weight`` above 0 indicates a negative review
    ``topic``     a topic ID as a decimal string; ``base`` is the topic's name
    ============= ==================================================================
    """

    def __init__(self, table: DataFrame):
        self._table = table

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Lexicon":
        """Read a lexicon from Parquet at ``path``."""
        return cls(read_parquet(spark, path, "lexicon"))

    @classmethod
    def english(cls, spark: SparkSession) -> "Lexicon":
        """Build a default lexicon from Spark's English stop words and the sentiment keep list; no file is needed."""
        words_by_kind = {
            "stop": StopWordsRemover.loadDefaultStopWords("english"),
            "keep": SENTIMENT_WORDS,
        }
        rows = [
            (kind, word, word, "WORD", 1.0)
            for kind, words in words_by_kind.items()
            for word in sorted(set(words))
        ]
        return cls(create_local_dataframe(spark, rows, SCHEMAS["lexicon"]))

    def entries(self, *kinds: str) -> DataFrame:
        """Return the rows of the given kinds."""
        return self._table.filter(col("kind").isin(*kinds))

    @cached_property
    def stop_filter(self) -> TokenRewriter:
        """A rewriter that drops all stop words."""
        return TokenRewriter.dropping(self.entries("stop").select("entry"))

    @cached_property
    def sentiment_stop_filter(self) -> TokenRewriter:
        """A rewriter that drops only sentiment-neutral stop words."""
        return TokenRewriter.dropping(self.neutral_stop_words())

    def neutral_stop_words(self) -> DataFrame:
        """Return the ``entry`` of each stop word that is not on the keep list."""
        return (
            self.entries("stop")
            .join(self.entries("keep"), "entry", "left_anti")
            .select("entry")
        )

    @cached_property
    def lemmatizer(self) -> TokenRewriter:
        """A rewriter that replaces plural nouns with their singular forms."""
        return TokenRewriter(self.lemma_table().toDF("token", "replacement"))

    def lemma_table(self) -> DataFrame:
        """Build the ``(form, lemma)`` lookup, choosing the shortest matching noun and omitting identity mappings.

        Forms are generated by inflecting the known nouns, so the table size is independent of the corpus.
        """
        nouns = self.entries("noun").select(col("entry").alias("lemma"))
        irregular = self.entries("irregular").select(
            col("entry").alias("form"), col("base").alias("lemma")
        )
        lemma = col("lemma")
        plurals = [
            when(
                lemma.endswith(singular),
                concat(left(lemma, length(lemma) - len(singular)), lit(plural)),
            )
            for plural, singular in PLURAL_ENDINGS.items()
        ]
        regular = nouns.select(
            explode(array_compact(array(*plurals))).alias("form"), lemma
        )
        candidates = (
            regular.join(irregular, "form", "left_anti")
            .unionByName(irregular.join(nouns, "lemma", "left_semi"))
            .unionByName(nouns.withColumn("form", lemma))
        )
        shortest_lemma = F.min(struct(length(lemma), lemma))["lemma"]
        return (
            candidates.groupBy("form")
            .agg(shortest_lemma.alias("lemma"))
            .filter(col("form") != lemma)
        )
