"""Compress vectors to one byte per subvector using integer product quantization (Jégou et al. 2011).

Subvectors are sorted once along a Hilbert curve and stored in flat blocks with their bounding boxes and sums.
Each k-means iteration maps over the blocks and shuffles only the partial sums per centroid. Integer arithmetic is
used after the initial quantization, so the result does not depend on partitioning, row order or task retries.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    conv,
    forall,
    lit,
    pmod,
    regexp_extract_all,
    size,
    when,
    xxhash64,
    zip_with,
)

from corpusmill.core.ragged import (
    list_array_to_matrix,
    flatten,
    matrix_to_list_array,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    find_run_offsets,
    unpack_binary,
)
from corpusmill.core.scratch import materialize, releasing_shuffles
from corpusmill.core.storage import Location
from corpusmill.functions.arrays import constant_array
from corpusmill.functions.numbers import is_finite
from corpusmill.llm.hilbert_blocks import KEY_BITS, Blocks, compute_hilbert_keys

BLOCK_POINTS = 64
# Limit on the total number of values across all codebooks, since they are sent to every task.
MAX_CODEBOOK_NUMBERS = 1 << 22

_BLOCKS_SCHEMA = "part int, n bigint, low array<int>, high array<int>, sums array<bigint>, points binary"
_SALT_BITS = 63 - KEY_BITS


@dataclass(frozen=True)
class Codebooks:
    """Centroids as ``entries[part, centroid, component]`` in units of ``1 / scale``; empty if no vector was valid."""

    entries: np.ndarray
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by :meth:`save`."""
        payload = Location(spark, path).read_json()
        return cls(
            np.array(payload["entries"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a single new JSON file."""
        payload = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "entries": self.entries.ravel().tolist(),
        }
        Location(spark, path).write_json(payload)

    def fingerprint(self) -> str:
        """Return the SHA-256 of the comma-separated centroid values, used to match codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vector: Column | str) -> Column:
        """Return ``(code, error)``: a nearest-centroid byte per subvector, and the total squared integer distance.

        Both are null if the vector fails :func:`is_valid_vector` or the codebooks are empty. No shuffle is required.
        """

        @arrow_udf("struct<code:binary,error:bigint>")
        def encode_vectors(vectors: pa.Array) -> pa.Array:
            codes = np.zeros((len(vectors), len(self.entries)), np.uint8)
            errors = np.zeros(len(vectors), np.int64)
            for part, points in enumerate(self._parts(vectors)):
                order = np.argsort(
                    compute_hilbert_keys(points, int(points.min()), int(points.max()))
                )
                codes[order, part], distances = Blocks.of(
                    points[order], BLOCK_POINTS
                ).assign(self.entries[part])
                errors[order] += distances
            return pa.StructArray.from_arrays(
                [_pack_rows(codes), errors], ["code", "error"], mask=vectors.is_null()
            )

        if not self.entries.size:
            return lit(None).cast(encode_vectors.returnType)
        return encode_vectors(
            when(
                is_valid_vector(vector),
                col(vector) if isinstance(vector, str) else vector,
            )
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each component's quantization interval."""
        centroids = constant_array(
            ((self.entries + 0.5) / self.scale).tolist(), "array<array<double>>"
        )
        hex_bytes = regexp_extract_all(F.hex(code), lit(".."), 0)
        return F.flatten(
            zip_with(
                centroids,
                hex_bytes,
                lambda codebook, byte: codebook[conv(byte, 16, 10).cast("int")],
            )
        )

    def _parts(self, vectors: pa.Array) -> np.ndarray:
        return _quantize_subvectors(
            vectors, self.scale, len(self.entries), self.entries.shape[2]
        )


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether the vector is non-null and has only finite components."""
    return coalesce(forall(vector, is_finite), lit(False))


def fit_codebooks(
    vectors: DataFrame,
    key: str = "vec_id",
    vector_col: str = "embedding",
    n_parts: int = 8,
    n_centroids: int = 16,
    iterations: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Fit a codebook for each of ``n_parts`` equal-width subvectors, using all rows that pass :func:`is_valid_vector`.

    Each component ``x`` is quantized to ``floor(scale * x)``. Centroids are initialized from the vectors with the
    smallest keys. Each iteration sets a centroid to the floored mean of its assigned subvectors, if it has any.

    Null keys sort last, ties are broken by vector, and duplicate rows all count. The number of centroids is capped at
    the number of vectors, so empty input gives empty codebooks. Vectors, including empty ones, are zero-padded to the
    maximum length, rounded up to a multiple of ``n_parts``. Other columns are ignored. Raises ``ValueError`` if
    components are so large that a squared distance could overflow 64 bits; use a smaller ``scale`` in that case.
    """
    if not 1 <= n_centroids <= 256:
        raise ValueError("a byte can name 1 to 256 entries")
    valid_df = vectors.filter(is_valid_vector(vector_col)).select(
        col(key).alias("key"), col(vector_col).alias("vector")
    )
    max_length, *extremes = valid_df.agg(
        F.max(size("vector")), F.min(array_min("vector")), F.max(array_max("vector"))
    ).first()
    width = max(math.ceil((max_length or 0) / n_parts), 1)
    if n_parts * n_centroids * width > MAX_CODEBOOK_NUMBERS:
        raise ValueError(
            f"{n_centroids} entries are too many for vectors of {max_length} components"
        )
    # Include zero in the range because short vectors are zero-padded.
    bounds = _quantize_values(
        np.array([0, *(value or 0 for value in extremes)]), scale, n_parts * width
    )

    seed_vectors = (
        valid_df.orderBy(asc_nulls_last("key"), "vector")
        .limit(n_centroids)
        .toArrow()["vector"]
    )
    codebooks = Codebooks(
        _quantize_subvectors(seed_vectors, scale, n_parts, width).astype(np.int64),
        scale,
    )
    if len(seed_vectors):
        blocks = _store_blocks(
            valid_df, codebooks, int(bounds.min()), int(bounds.max())
        )
        for _ in range(iterations):
            codebooks = Codebooks(_improve(blocks, codebooks.entries), scale)
    return codebooks


def _store_blocks(
    valid_df: DataFrame, codebooks: Codebooks, low: int, high: int
) -> DataFrame:
    """Sort subvectors by part index and Hilbert key, and materialize them as blocks.

    The sort key is salted with a hash of the row, so duplicate vectors are spread across tasks to avoid skew.
    """
    width = codebooks.entries.shape[2]

    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, points in enumerate(codebooks._parts(batch["vector"])):
                sort_keys = (
                    compute_hilbert_keys(points, low, high) << _SALT_BITS
                    | batch["salt"].to_numpy()
                )
                parts = np.full(len(batch), part, np.int32)
                yield pa.record_batch(
                    {"part": parts, "place": sort_keys, "point": _pack_rows(points)}
                )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _split_batches_by_part(batches):
            blocks = Blocks.of(
                unpack_binary(rows["point"], np.int32)[0].reshape(-1, width),
                BLOCK_POINTS,
            )
            block_stats = {
                name: matrix_to_list_array(getattr(blocks, name))
                for name in ("low", "high", "sums")
            }
            parts = np.full(len(blocks.counts), part, np.int32)
            yield pa.record_batch(
                {
                    "part": parts,
                    "n": blocks.counts,
                    **block_stats,
                    "points": _pack_rows(blocks.points),
                }
            )

    salted_df = valid_df.select(
        "vector", pmod(xxhash64("key", "vector"), lit(1 << _SALT_BITS)).alias("salt")
    )
    sorted_df = salted_df.mapInArrow(
        compute_sort_keys, "part int, place bigint, point binary"
    ).orderBy("part", "place")
    with releasing_shuffles(valid_df.sparkSession):
        return materialize(
            sorted_df.drop("place").mapInArrow(build_blocks, _BLOCKS_SCHEMA), "blocks"
        )


def _improve(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration for all codebooks and return the updated centroids."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for part, rows in _split_batches_by_part(batches):
            points = unpack_binary(rows["points"], np.int32)[0].reshape(
                len(rows), -1, centroids.shape[2]
            )
            block_stats = (
                list_array_to_matrix(rows[name]) for name in ("low", "high", "sums")
            )
            sums[part] += Blocks(points, rows["n"].to_numpy(), *block_stats).totals(
                centroids[part]
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": sums.ravel()[nonzero_indices]}
        )

    shape = (*centroids.shape[:2], centroids.shape[2] + 1)
    aggregated = (
        blocks.mapInArrow(compute_partial_sums, "cell bigint, total bigint")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), centroids)


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        parts = batch["part"].to_numpy()
        for start, end in pairwise(find_run_offsets(parts).tolist()):
            yield parts[start], batch[start:end]


def _quantize_subvectors(
    vectors: pa.Array, scale: int, n_parts: int, width: int
) -> np.ndarray:
    """Return quantized, zero-padded subvectors indexed as ``[part, vector, component]``."""
    values, offsets = flatten(vectors)
    lengths = np.diff(offsets)
    dimension = n_parts * width
    if lengths.max(initial=0) > dimension:
        raise ValueError(
            f"the codebooks are for vectors of up to {dimension} components"
        )
    padded = np.zeros((len(vectors), dimension), np.int32)
    padded[offsets_to_row_indices(offsets), concat_ranges(0, lengths)] = (
        _quantize_values(values, scale, dimension)
    )
    return np.ascontiguousarray(padded.reshape(-1, n_parts, width).swapaxes(0, 1))


def _quantize_values(values: np.ndarray, scale: int, dimension: int) -> np.ndarray:
    limit = math.isqrt(np.iinfo(np.int64).max // dimension) // 2 - 1
    if np.abs(values).max(initial=0) > limit / scale:
        raise ValueError(
            f"at a scale of {scale}, components beyond {limit / scale:.0f} would overflow the distances"
        )
    return np.floor(values.astype(np.float64) * scale).astype(np.int32)


def _pack_rows(rows: np.ndarray) -> pa.BinaryArray:
    return pack_binary(
        rows.ravel(), np.arange(len(rows) + 1) * math.prod(rows.shape[1:])
    )
