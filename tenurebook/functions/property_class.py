"""Column expressions for the five property classes of a deal, as flags or by name."""

import operator
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, coalesce, col, when

from tenurebook.functions.labels import PROPERTY_CLASSES

CLASS_FLAGS = tuple(PROPERTY_CLASSES)


def class_flags(
    column: str = "object_class", *, keep_unknown: bool = False
) -> dict[str, Column]:
    """Build one flag per class. A null class yields false, or null if ``keep_unknown`` is set."""
    return {name: _is_class(column, name, keep_unknown) for name in CLASS_FLAGS}


@cache
def is_classed() -> Column:
    """Check whether any of a row's class flags is set."""
    return reduce(operator.or_, map(col, CLASS_FLAGS))


@cache
def class_name() -> Column:
    """Return the name of the class flag set on a row, or null if none is set."""
    return coalesce(*(when(col(flag), flag) for flag in CLASS_FLAGS))


def aggregate_class_flags() -> list[Column]:
    """Build aggregates that set each class flag if any row in the group has it."""
    return [bool_or(flag).alias(flag) for flag in CLASS_FLAGS]


@cache
def _is_class(column: str, name: str, keep_unknown: bool) -> Column:
    is_match = col(column).isin(*PROPERTY_CLASSES[name])
    return is_match if keep_unknown else col(column).isNotNull() & is_match
