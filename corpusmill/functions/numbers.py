"""Numeric expressions and deterministic pseudo-random values derived from a row's key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    exp,
    greatest,
    isnan,
    lit,
    log1p,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

DEFAULT_SEED = 324
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values; relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(is_finite(number), number)


def exceeds_threshold(score: Column, threshold: float) -> Column:
    """Return whether the score is strictly above the threshold; false for null and NaN."""
    return coalesce((score > threshold) & ~isnan(score), lit(False))


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + exp(-margin))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow for large values."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def assign_split(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Assign about 80% of keys to train and 10% each to validation and test.

    The split is based on an MD5 digest, so other tools can reproduce it and new rows never change existing assignments.
    """
    return lit([TRAIN] * 8 + [VALIDATION, TEST])[_hash_to_uint32(key, seed, 0) % 10]


def assign_fold(key: Column, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign keys to 0-based folds, using a different part of the digest than :func:`assign_split`."""
    return (_hash_to_uint32(key, seed, 1) % n_folds).cast("int")


def deterministic_uniform(*keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is stable across runs and task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def _hash_to_uint32(key: Column, seed: int, word_index: int) -> Column:
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return conv(substring(digest, 8 * word_index + 1, 8), 16, 10).cast("long")
