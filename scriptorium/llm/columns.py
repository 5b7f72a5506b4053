"""Column helpers shared by the expression-only text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside array lambdas a plain column expression is evaluated again for
    every element; a value bound this way is not.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than space and controls 9-13."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")
