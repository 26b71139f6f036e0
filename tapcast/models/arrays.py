"""Helpers for passing feature vectors between Spark and NumPy."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql.functions import ceil, col, count, expr, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapcast.operators.layout import join_lookup, repartition_by_keys
from tapcast.sources.workspace import stage

ROWS_PER_SHARD = 50_000


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to the rows of a NumPy matrix. Nulls become NaN."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def extend_schema(schema: StructType, ddl: str) -> StructType:
    """Return a nullable copy of `schema` with the columns of a DDL string appended."""
    return StructType([*schema.toNullable(), *StructType.fromDDL(ddl)])


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], waves: int = 1
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by `keys`, repartitioned across all cores.

    Spark's cogroup neither coerces key types nor disambiguates sides derived from the same DataFrame. Casting the
    keys handles both.
    """
    right = right.withColumns(
        {key: col(key).cast(left.schema[key].dataType) for key in keys}
    )
    left, right = (
        repartition_by_keys(df, keys, waves).groupBy(*keys)
        for df in (left, right.toDF(*right.columns))
    )
    return left.cogroup(right)


def apply_in_shards(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    rows_per_shard: int | None = ROWS_PER_SHARD,
) -> DataFrame:
    """Call `func(rows, models)` per key and select the columns of `schema`. Keys missing on either side are skipped.

    The number of rows to score per site is unbounded, so rows are sharded and the site's models are replicated to
    each shard. Pass `rows_per_shard=None` when the date range already bounds the row count.
    """
    keys = list(keys)
    arrow_schema = to_arrow_schema(schema)
    if rows_per_shard:
        shard_counts = stage(
            df.groupBy(*keys).agg(ceil(count("*") / rows_per_shard).alias("_shards"))
        )
        shard_id = pmod(xxhash64(*df.drop("features").columns), col("_shards"))
        df = join_lookup(df, shard_counts, keys, "inner").withColumn("_shard", shard_id)
        models = models.join(shard_counts, keys).withColumn(
            "_shard", expr("explode(sequence(0, _shards - 1))")
        )
        keys = [*keys, "_shard"]

    def apply_to_shard(shard_rows: pa.Table, shard_models: pa.Table) -> pa.Table:
        if not len(shard_rows) or not len(shard_models):
            return arrow_schema.empty_table()
        return (
            func(shard_rows, shard_models).select(arrow_schema.names).cast(arrow_schema)
        )

    return cogroup(df, models, keys).applyInArrow(apply_to_shard, schema)
