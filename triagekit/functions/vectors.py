"""Vector column expressions over ``array<float>`` embeddings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triagekit.functions.text import col_


def l2_norm(v: Column | str) -> Column:
    """Euclidean norm in double precision."""
    return F.sqrt(F.aggregate(col_(v), F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def usable_vector(v: Column | str, dimension: int) -> Column:
    """Not null, exactly ``dimension`` values, and a non-zero norm."""
    c = col_(v)
    return (c.isNotNull() & (F.size(c) == F.lit(dimension))
            & F.exists(c, lambda x: x.isNotNull() & (x != F.lit(0.0))))


def cosine_distance(a: Column | str, b: Column | str) -> Column:
    """1 - cosine similarity, in double precision (scalar column form)."""
    dot = F.aggregate(F.zip_with(col_(a), col_(b), lambda x, y: x.cast("double") * y.cast("double")),
                      F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.lit(1.0) - dot / (l2_norm(a) * l2_norm(b))
