"""Column expressions. All of them use built-in Spark functions and run in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache, wraps
from typing import ParamSpec

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.utils import get_active_spark_context

_Arguments = ParamSpec("_Arguments")


def to_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def to_sql_string_list(values: Iterable[str]) -> str:
    """Format strings as a SQL ``IN`` list. Values are hex-encoded, so special characters need no escaping."""
    return ", ".join(f"string(X'{value.encode().hex()}')" for value in values) or "NULL"


def reused(build: Callable[_Arguments, Column]) -> Callable[_Arguments, Column]:
    """Cache an expression per Spark application when it is built from column names passed positionally.

    Each operator in an expression costs several JVM calls, and a stream needs the same expressions every micro-batch.
    """
    cached_build = lru_cache(maxsize=64)(
        lambda _context, *column_names: build(*column_names)
    )

    @wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> Column:
        if kwargs or any(isinstance(arg, Column) for arg in args):
            return build(*args, **kwargs)
        return cached_build(get_active_spark_context(), *args)

    return wrapper
