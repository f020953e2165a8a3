"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct


def as_column(col: Column | str) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions accept."""
    return F.col(col) if isinstance(col, str) else col


def with_optimizer_barrier(*columns: Column | str) -> Column:
    """Wrap expensive columns in a generator so that they are evaluated in a separate plan node.

    Predicate pushdown through a plain `select` copies its expressions into the filter, so each is evaluated twice.
    Spark also collapses consecutive projections into one generated method that can grow too large for the JVM
    to compile. Neither optimisation crosses a generator, even one that yields a single row.
    """
    return inline(array(struct(*columns)))
