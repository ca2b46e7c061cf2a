"""Vectors of whole numbers: components scaled and rounded down, so that sums and products are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are held within this distance of 0 after scaling, so that products and sums of squares fit in 64 bits.
LARGEST = 2**25


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256, keep: tuple[str, ...] = ()) -> DataFrame:
    """vec_id, vector (each component x as floor(``scale`` * x)) and the columns ``keep``.

    Vectors that are NULL, empty, hold a NULL or non-finite component, or have another length
    than most are left out.
    """
    rows = vectors.where(F.col(vector_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), *keep
    )
    rows = rows.where("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").select("n").first()
    whole = lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    rows = rows.where(F.size("vector") == (common.n if common else 0))
    return rows.select("vec_id", F.transform("vector", whole).alias("vector"), *keep)
