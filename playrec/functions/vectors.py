"""Checks on stored player vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EMBEDDING_DIM = 50


def has_bad_value(embedding: Column) -> Column:
    """True when some value of the vector is NULL or NaN (infinities are allowed)."""
    return F.exists(embedding, lambda x: x.isNull() | F.isnan(x))


def is_valid_vector(embedding: Column, dim: int = EMBEDDING_DIM) -> Column:
    """A comparable vector: exactly ``dim`` values, none NULL or NaN."""
    return (embedding.isNotNull() & (F.size(embedding) == F.lit(dim))
            & ~has_bad_value(embedding))


def rejection_reason(embedding: Column, dim: int = EMBEDDING_DIM) -> Column:
    """Why a vector cannot be compared: ``missing``, ``length`` or ``nan``; NULL if valid."""
    return (F.when(embedding.isNull(), F.lit("missing"))
            .when(F.size(embedding) != F.lit(dim), F.lit("length"))
            .when(has_bad_value(embedding), F.lit("nan")))
