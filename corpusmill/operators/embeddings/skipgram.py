"""Train word vectors on sentences using skip-gram with negative sampling (Mikolov et al. 2013).

The model is a DataFrame with one row per word, so it does not have to fit on a single machine. Sentences are
partitioned into blocks of bounded size. Each block trains the weights of its own words and returns the deltas.
Blocks are trained in parallel in groups called *waves*, and the deltas are merged per word after each wave.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from corpusmill.core.joins import LookupTable
from corpusmill.core.ragged import (
    list_array_to_matrix,
    flatten,
    matrix_to_list_array,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
)
from corpusmill.core.ranking import add_row_numbers
from corpusmill.core.rows import explode_array
from corpusmill.core.scratch import IterationCheckpointer, materialize
from corpusmill.functions.arrays import collect_in_order
from corpusmill.functions.numbers import DEFAULT_SEED, deterministic_uniform
from corpusmill.functions.vectors import zeros
from corpusmill.operators.text.frequencies import token_counts

# Caps the number of updates merged per word, even for the most frequent one.
MAX_WAVE_BLOCKS = 4_096
# Maximum wave size as a fraction of the number of blocks trained so far.
WAVE_GROWTH = 0.25
ROWS_PER_SHARD = 50_000
_MODEL_SCHEMA = "word long, weights array<float>"
# Consecutive tokens per run, negative samples shared by each run, and runs per SGD step.
_RUN_TOKENS = 16
_NOISE_WORDS = 16
_RUNS_PER_STEP = 16

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SkipGram:
    """Skip-gram trainer and its hyperparameters."""

    dimension: int = 100
    window: int = 5
    epochs: int = 5
    learning_rate: float = 0.05
    negative_samples: int = 5
    min_count: int = 5
    sampling_threshold: float = 0.0001
    block_tokens: int = 1_000_000
    seed: int = DEFAULT_SEED

    def frequent_words(self, sentences: DataFrame, tokens: Column) -> DataFrame:
        """Return ``(word, occurrences, keep_probability)`` for words that occur at least ``min_count`` times.

        A word with relative frequency ``f`` is kept with probability ``sqrt(sampling_threshold / f)``, capped at 1.
        """
        word_counts = materialize(
            token_counts(sentences, tokens, "word"), "word-counts"
        )
        frequency = (
            col("occurrences") / word_counts.agg(F.sum("occurrences")).first()[0]
        )
        probability = least(sqrt(self.sampling_threshold / frequency), lit(1.0))
        return word_counts.filter(col("occurrences") >= self.min_count).withColumn(
            "keep_probability", probability
        )

    def draw_tokens(
        self, sentences: DataFrame, key: str, tokens: Column, vocabulary: DataFrame
    ) -> DataFrame:
        """Return the subsampling decision for each occurrence of a word from :meth:`frequent_words`.

        The output columns are ``(key, pos, word, keep_probability, kept)``.
        """
        return self._draw(sentences, key, tokens, vocabulary).select(
            key, "pos", "word", "keep_probability", "kept"
        )

    def fit(self, sentences: DataFrame, key: str, tokens: Column) -> DataFrame:
        """Train the model and return ``(word, occurrences, freq_rank, vector)`` for every vocabulary word.

        All words are trained the same way. A word with no context after subsampling keeps its small random
        initial vector.
        """
        vocabulary = add_row_numbers(
            self.frequent_words(sentences, tokens),
            [desc("occurrences"), "word"],
            "freq_rank",
            1,
        )
        n_tokens = (
            vocabulary.agg(F.sum(col("occurrences") * col("keep_probability"))).first()[
                0
            ]
            or 1
        )
        n_blocks = math.ceil(n_tokens / self.block_tokens)
        flagged_tokens = self._draw(sentences, key, tokens, vocabulary).withColumn(
            "word", col("freq_rank")
        )
        key_hash = xxhash64(key)
        block_id = pmod(key_hash, lit(n_blocks)).cast("int")
        subsampled = subsampled_sentences(flagged_tokens, key).select(
            block_id.alias("block"), key_hash.alias("lot"), "words"
        )
        model = self._train(
            _store_by_block(subsampled, "thinned"),
            vocabulary.select(col("freq_rank").alias("word")),
            n_blocks,
        )
        vectors = model.select(
            col("word").alias("freq_rank"),
            F.slice("weights", 1, self.dimension).alias("vector"),
        )
        return vocabulary.join(vectors, "freq_rank").select(
            "word", "occurrences", "freq_rank", "vector"
        )

    def _draw(
        self, sentences: DataFrame, key: str, tokens: Column, vocabulary: DataFrame
    ) -> DataFrame:
        occurrences = LookupTable(vocabulary, "word", "occurrences").join(
            explode_array(sentences, [key], tokens, "word", "pos")
        )
        return occurrences.withColumn(
            "kept",
            deterministic_uniform(key, "pos", seed=self.seed) < col("keep_probability"),
        )

    def _train(
        self, sentences: DataFrame, vocabulary: DataFrame, n_blocks: int
    ) -> DataFrame:
        """Return the trained ``(word, weights)``, where the weights are the input vector followed by the context vector."""
        indices = sequence(lit(1), lit(self.dimension))
        initial_vector = transform(
            indices,
            lambda i: (deterministic_uniform("word", i, seed=self.seed) - 0.5)
            / self.dimension,
        )
        model = vocabulary.withColumn(
            "weights",
            concat(initial_vector, zeros(self.dimension)).cast("array<float>"),
        )
        block_words = _store_by_block(
            sentences.select("block", explode("words").alias("word")).distinct(),
            "block-words",
        )
        checkpointer = IterationCheckpointer("model")
        n_words = vocabulary.count()
        n_block_words = block_words.count()
        for epoch, wave in plan_waves(n_blocks, self.epochs):
            log.info(
                "skip-gram epoch %d, blocks %d to %d of %d",
                epoch + 1,
                wave.start + 1,
                wave.stop,
                n_blocks,
            )
            in_wave = col("block").between(wave.start, wave.stop - 1)
            lr_range = self.learning_rate * (
                1 - (epoch + np.array([wave.start, wave.stop]) / n_blocks) / self.epochs
            )
            deltas = self._moves(
                sentences.filter(in_wave),
                block_words.filter(in_wave).join(model, "word"),
                len(wave),
                epoch,
                lr_range,
            )
            n_shards = (
                n_block_words * len(wave) // n_blocks + n_words
            ) // ROWS_PER_SHARD + 1
            weights_and_deltas = model.withColumn("is_move", lit(False)).union(
                deltas.withColumn("is_move", lit(True))
            )
            shards = weights_and_deltas.withColumn(
                "shard", col("word") % n_shards
            ).groupBy("shard")
            model = checkpointer.advance(
                shards.applyInArrow(_merge_updates, _MODEL_SCHEMA)
            )
        return model

    def _moves(
        self,
        sentences: DataFrame,
        rows: DataFrame,
        n_tasks: int,
        epoch: int,
        lr_range: np.ndarray,
    ) -> DataFrame:
        sentences, rows = (
            df.repartitionById(n_tasks, "block").groupBy("block")
            for df in (sentences, rows)
        )
        return sentences.cogroup(rows).applyInArrow(
            lambda left, right: self._train_block(left, right, epoch, lr_range),
            _MODEL_SCHEMA,
        )

    def _train_block(
        self, sentences: pa.Table, rows: pa.Table, epoch: int, lr_range: np.ndarray
    ) -> pa.Table:
        """Return the weight deltas from one pass over a block, decaying the learning rate linearly over ``lr_range``."""
        sentences = sentences.sort_by("lot")
        rows = rows.sort_by("word")
        rng = np.random.default_rng([self.seed, epoch, sentences["block"][0].as_py()])
        tokens, offsets = flatten(sentences["words"])
        tokens = np.searchsorted(rows["word"].to_numpy(), tokens)
        initial_weights = list_array_to_matrix(rows["weights"])
        input_vectors, context_vectors = (
            half.copy() for half in np.hsplit(initial_weights, 2)
        )
        noise_cum_weights = np.cumsum(np.bincount(tokens) ** 0.75)

        padding = (self.window, self.window + _RUN_TOKENS)
        tokens = np.pad(tokens, padding)
        sentence_ids = np.pad(
            offsets_to_row_indices(offsets), padding, constant_values=-1
        )
        span = np.arange(_RUN_TOKENS + 2 * self.window)
        centre = slice(self.window, self.window + _RUN_TOKENS)
        distances = np.abs(span[centre, None] - span)
        # Weight each context word by the probability that a randomly sized window would include it.
        window_weights = (
            np.maximum(1 - (distances - 1) / self.window, 0) * (distances > 0)
        ).astype(np.float32)

        starts = rng.permutation(np.arange(0, offsets[-1], _RUN_TOKENS))
        batches = np.array_split(starts, math.ceil(len(starts) / _RUNS_PER_STEP))
        for batch, lr in zip(
            batches, np.linspace(*lr_range, len(batches), endpoint=False).tolist()
        ):
            span_tokens = tokens[batch[:, None] + span]
            span_sentences = sentence_ids[batch[:, None] + span]
            pos_weights = window_weights * (
                (span_sentences[:, centre, None] == span_sentences[:, None])
                & (span_sentences[:, None] >= 0)
            )
            neg_weights = pos_weights.sum(axis=2, keepdims=True) * (
                self.negative_samples / _NOISE_WORDS
            )
            negatives = np.searchsorted(
                noise_cum_weights,
                rng.random((len(batch), _NOISE_WORDS)) * noise_cum_weights[-1],
            )
            _sgd_step(
                input_vectors,
                context_vectors,
                span_tokens[:, centre],
                np.hstack([span_tokens, negatives]),
                lr * pos_weights,
                lr * neg_weights,
            )
        deltas = np.hstack([input_vectors, context_vectors]) - initial_weights
        return pa.table({"word": rows["word"], "weights": matrix_to_list_array(deltas)})


def subsampled_sentences(flagged_tokens: DataFrame, key: str) -> DataFrame:
    """Return ``(key, words)`` with each sentence's retained tokens in order, dropping sentences that have none."""
    return (
        flagged_tokens.filter("kept")
        .groupBy(key)
        .agg(collect_in_order(col("pos"), col("word")).alias("words"))
    )


def plan_waves(n_blocks: int, epochs: int) -> Iterator[tuple[int, range]]:
    """Yield the epoch and block range of each wave.

    Blocks that start from an untrained model learn unaligned embeddings, so their updates interfere when merged.
    Waves therefore warm up from a single block as the embeddings stabilize, reaching full size by the 45th wave.
    """
    n_scheduled = 0
    while n_scheduled < epochs * n_blocks:
        epoch, first_block = divmod(n_scheduled, n_blocks)
        size = min(
            max(int(n_scheduled * WAVE_GROWTH), 1),
            MAX_WAVE_BLOCKS,
            n_blocks - first_block,
        )
        yield epoch, range(first_block, first_block + size)
        n_scheduled += size


def _store_by_block(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows sorted by block, so that each wave's scan can skip the row groups of other waves."""
    return materialize(rows.orderBy("block"), label)


def _sgd_step(
    input_vectors: np.ndarray,
    context_vectors: np.ndarray,
    centres: np.ndarray,
    targets: np.ndarray,
    pos_weights: np.ndarray,
    neg_weights: np.ndarray,
) -> None:
    """Apply one logistic regression step. Each run's ``targets`` are its context words, then its negative samples."""
    centre_vectors = input_vectors[centres]
    target_vectors = context_vectors[targets]
    probs = (1 + np.tanh(centre_vectors @ target_vectors.transpose(0, 2, 1) / 2)) / 2
    n_context = pos_weights.shape[2]
    errors = np.concatenate(
        [
            pos_weights * (1 - probs[:, :, :n_context]),
            -neg_weights * probs[:, :, n_context:],
        ],
        axis=2,
    )
    _apply_row_updates(input_vectors, centres.ravel(), errors @ target_vectors)
    _apply_row_updates(
        context_vectors, targets.ravel(), errors.transpose(0, 2, 1) @ centre_vectors
    )


def _apply_row_updates(
    matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    """Add updates to rows in place, damping frequent rows because their updates all use the same stale weights."""
    _, inverse, counts = np.unique(rows, return_inverse=True, return_counts=True)
    damped = updates.reshape(len(rows), -1) * np.minimum(
        4 / counts[inverse, None], 1
    ).astype(np.float32)
    np.add.at(
        matrix.ravel(),
        (rows[:, None] * matrix.shape[1] + np.arange(matrix.shape[1])).ravel(),
        damped.ravel(),
    )


def _merge_updates(rows: pa.Table) -> pa.Table:
    """Apply each word's deltas, summing orthogonal ones and averaging parallel ones (Maleki et al. 2021)."""
    rows = rows.sort_by([("word", "ascending"), ("is_move", "ascending")])
    offsets = find_run_offsets(rows["word"].to_numpy())
    deltas = list_array_to_matrix(rows["weights"]).copy()
    weights = deltas[offsets[:-1]]
    deltas[offsets[:-1]] = 0
    total_delta = row_sums(deltas, offsets)
    scale = row_sums((deltas**2).sum(axis=1), offsets) / np.maximum(
        (total_delta**2).sum(axis=1), 1e-30
    )
    merged = weights + np.minimum(scale, 1)[:, None] * total_delta
    return pa.table(
        {
            "word": rows["word"].take(offsets[:-1]),
            "weights": matrix_to_list_array(merged),
        }
    )
