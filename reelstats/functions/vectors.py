"""Double-precision vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, sqrt, transform, when


def dot(left: str, right: str, width: int) -> Column:
    """Compute the dot product of two array columns of length ``width``; null if either is null.

    The sum is unrolled so that Spark can use codegen; higher-order functions are interpreted.
    """
    return expr(
        " + ".join(f"double(`{left}`[{i}]) * `{right}`[{i}]" for i in range(width))
    )


def mean_vector(column: str, width: int) -> Column:
    """Return an aggregate expression for the element-wise mean of an array column."""
    avg_exprs = ", ".join(f"avg(`{column}`[{i}])" for i in range(width))
    return expr(f"array({avg_exprs})")


def unit_vector(vector: Column) -> Column:
    """L2-normalize a vector so that dot products give cosine similarity. Zero vectors stay zero."""
    values = vector.cast("array<double>")

    def normalize(squared_norm: Column) -> Column:
        normalized = transform(values, lambda x: x / sqrt(squared_norm))
        return when(squared_norm > 0, normalized).otherwise(values)

    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x, normalize)
