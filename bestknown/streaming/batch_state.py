"""A table kept current by a stream, as mergeable summaries of its batches.

Each micro-batch is reduced on its own and written under its number, so a batch
costs what it holds and no batch can lose what an earlier one wrote. The reduction
must give the same result for rows as for reduced parts of them, in any order.

Every ``MERGE_EVERY`` batches their summaries are merged into one, every
``MERGE_EVERY`` of those again, and so on. Which folders make up the table follows
from the number of the last batch alone, so reading after ``n`` batches opens at
most ``MERGE_EVERY - 1`` folders for each digit of ``n``.

The stream's own commit log tells which batch came last. A batch that is replayed
after a failure overwrites its summary, and any merged one it completed, with the
same rows. A missing summary is an error, also that of the last batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 16


def summary_folders(n_batches: int) -> list[str]:
    """The folders that together hold batches 0 to ``n_batches - 1`` once each."""
    folders, level = [], 0
    while n_batches:
        whole = n_batches - n_batches % MERGE_EVERY
        folders += [f"level_{level}/{i}" for i in range(whole, n_batches)]
        n_batches, level = n_batches // MERGE_EVERY, level + 1
    return folders


@dataclass(frozen=True)
class BatchState:
    """Summaries in ``root``, of a stream whose progress lies in ``progress``.

    ``reduced`` turns rows of ``schema`` into fewer rows of the same schema.
    """

    root: str
    progress: str
    schema: str
    reduced: Callable[[DataFrame], DataFrame]

    def save(self, rows: DataFrame, batch_id: int) -> None:
        """Write the summary of one batch, and merge those it completes."""
        self.reduced(rows).write.mode("overwrite").parquet(f"{self.root}/level_0/{batch_id}")
        level, part = 0, batch_id
        while (part + 1) % MERGE_EVERY == 0:
            parts = [f"{self.root}/level_{level}/{i}" for i in range(part + 1 - MERGE_EVERY, part + 1)]
            level, part = level + 1, part // MERGE_EVERY
            merged = self.reduced(rows.sparkSession.read.schema(self.schema).parquet(*parts))
            merged.write.mode("overwrite").parquet(f"{self.root}/level_{level}/{part}")

    def start(self, stream: DataFrame, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows, available_now: bool = True):
        """Start the query that keeps the summaries; returns the StreamingQuery.

        ``prepare`` turns the stream's rows into rows of ``schema``. Starting again
        with the same folders resumes after the last committed batch.
        """
        writer = stream.writeStream.foreachBatch(lambda rows, batch_id: self.save(prepare(rows), batch_id))
        writer = writer.option("checkpointLocation", self.progress)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def n_batches(self, spark: SparkSession) -> int:
        """How many batches the stream has committed."""
        try:
            commits = spark.read.text(f"{self.progress}/commits").select(F.regexp_extract(F.input_file_name(), r"(\d+)$", 1).cast("long").alias("id"))
        except AnalysisException:  # no stream has run yet
            return 0
        last = commits.agg(F.max("id")).first()[0]
        return 0 if last is None else last + 1

    def table(self, spark: SparkSession) -> DataFrame:
        """All committed batches, reduced to one; readable while the stream runs."""
        folders = [f"{self.root}/{f}" for f in summary_folders(self.n_batches(spark))]
        if not folders:
            return spark.createDataFrame([], self.schema)
        try:
            return self.reduced(spark.read.schema(self.schema).parquet(*folders))
        except AnalysisException as missing:
            raise FileNotFoundError(f"{self.root} lacks the summary of a committed batch") from missing
