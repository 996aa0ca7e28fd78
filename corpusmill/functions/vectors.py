"""Double-precision arithmetic on dense vectors stored in array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    expr,
    forall,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from corpusmill.functions.arrays import bind
from corpusmill.functions.numbers import finite_or_null, is_finite


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Check whether the vector contains exactly ``dimension`` elements, all finite."""
    return (size(vector) == dimension) & forall(vector, is_finite)


def zeros(dimension: int, element_type: str = "double") -> Column:
    """Return a zero vector of the given dimension."""
    return array_repeat(lit(0).cast(element_type), dimension)


def total(vector: Column | str) -> Column:
    """Sum the elements of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors of equal length."""
    return total(zip_with(left, right, lambda x, y: x.cast("double") * y))


def norm(vector: Column | str) -> Column:
    """Return the Euclidean norm, or null if the vector is null or contains a null, NaN or infinite element."""
    sum_of_squares = aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x, finite_or_null
    )
    return sqrt(sum_of_squares)


def divide(vector: Column | str, divisor: Column) -> Column:
    """Divide each element by ``divisor``. A zero divisor leaves the vector unchanged; a null divisor returns null."""
    return bind(
        divisor,
        lambda d: when(
            d.isNotNull(), transform(vector, lambda x: x / when(d == 0, 1).otherwise(d))
        ),
    )


def unit(vector: Column | str) -> Column:
    """Normalize the vector to unit length, leaving a zero vector unchanged."""
    return divide(vector, norm(vector))


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity, or null if either vector is null or zero."""
    return try_divide(dot(left, right), norm(left) * norm(right))


def argmax(vector: Column | str) -> Column:
    """Return the 0-based index of the largest element, using the lowest index to break ties."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def sum_vectors(column: str, dimension: int) -> Column:
    """Compute the element-wise sum of a group's vectors, skipping null vectors.

    Using one built-in sum per element lets Spark partially aggregate groups of any size before the shuffle.
    """
    sum_exprs = ", ".join(
        f"coalesce(sum(`{column}`[{i}]), 0D)" for i in range(dimension)
    )
    return expr(f"array({sum_exprs})")
