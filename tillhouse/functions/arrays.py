"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    An expression inside the lambda of a higher-order array function is otherwise re-evaluated
    for every element.
    """
    return F.transform(F.array(value), func)[0]
