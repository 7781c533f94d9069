"""Column functions that run numpy or Python code on whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bestknown.session import ship_package


def batch_column(rows_of: Callable[..., pa.Array], result_type: str, *inputs: Column) -> Column:
    """A column computed by ``rows_of(arrow arrays) -> arrow array``, one call a batch.

    Only the input columns travel to Python; every other column of the
    DataFrame stays in the JVM, so extra columns and their names never matter.
    """
    ship_package(SparkSession.active())
    return F.arrow_udf(rows_of, returnType=result_type)(*inputs)


def read_local_file(path: str) -> bytes:
    """The bytes of a small model file, read once where the job is built."""
    with open(path, "rb") as f:
        return f.read()
