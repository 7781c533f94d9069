"""A problem holding a third of all rows gives the same events as a plain window."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from bestknown.operators.records import improvement_events, mark_improvements
from tests.helpers import frame_rows, rows_of

WINDOW_SQL = """
SELECT row_id, family, variation, year, time_class FROM (
  SELECT *, row_number() OVER w = 1 AS is_first,
         min(time_class) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM t WINDOW w AS (PARTITION BY family, variation ORDER BY year, row_id))
WHERE NOT is_first AND time_class IS NOT NULL AND (prior IS NULL OR time_class < prior)
"""


def test_hot_problem(spark):
    n = 120_000
    df = spark.range(n).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit("Hot")).otherwise(F.concat(F.lit("F"), (F.col("id") % 200).cast("string"))).alias("family"),
        F.when(F.col("id") % 3 == 0, F.lit("Hot")).otherwise(F.lit("v")).alias("variation"),
        (F.lit(1940) + F.pmod(F.col("id") * 7919, F.lit(95))).cast("int").alias("year"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(
            F.lit(1.0) + F.pmod(F.col("id") * 104729, F.lit(18)) / 2.0
        ).alias("time_class"),
    ).repartition(8)
    got = improvement_events(df).select("row_id", "family", "variation", "year", "time_class")
    con = duckdb.connect()
    con.register("t", df.toPandas())
    assert rows_of(got) == frame_rows(con.execute(WINDOW_SQL).df())
    flags = mark_improvements(df)
    assert flags.count() == n
    assert flags.where("is_first").count() == df.select("family", "variation").distinct().count()
