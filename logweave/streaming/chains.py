"""Jobs of several queries, in which later ones read what an earlier one stored.

Rows are parsed once and stored by Spark's file sink, whose log commits each
batch once. Publishing and printing follow as queries of their own on the
stored rows. Nothing is cached, every output has the same rows with the same
stamp, and each query resumes from its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweave.sources.tables import stream_files

Start = Callable[[], StreamingQuery]


def stored_rows(spark: SparkSession, folder: str, columns: DataFrame) -> DataFrame:
    """What a query stores in ``folder``, as a stream with the columns of ``columns``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)  # a stream can't start on a missing folder
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema)
    return stream_files(spark, folder, ddl).select(*columns.columns)


class Chain:
    """Started queries of one job, with the interface of a single query.

    With ``continuous`` all run side by side, and the first to fail stops the
    others. Otherwise each takes what is available once the one before it is done.
    """

    def __init__(self, starts: list[Start], continuous: bool):
        self.waiting = list(starts)
        self.queries: list[StreamingQuery] = []
        self.start_next()
        while continuous and self.waiting:
            self.start_next()

    def start_next(self) -> None:
        try:
            self.queries.append(self.waiting.pop(0)())
        except Exception:
            self.stop()
            raise

    @property
    def isActive(self) -> bool:
        return bool(self.waiting) or any(q.isActive for q in self.queries)

    def awaitTermination(self) -> None:
        """Waits for the end of the job; raises the failure of any of its queries."""
        try:
            while self.isActive:
                for query in self.queries:
                    query.awaitTermination(1)  # raises what the query failed with
                if self.waiting and not self.queries[-1].isActive:
                    self.start_next()
        finally:
            self.stop()

    def exception(self) -> StreamingQueryException | None:
        return next((e for e in (q.exception() for q in self.queries) if e is not None), None)

    def stop(self) -> None:
        self.waiting = []
        for query in self.queries:
            query.stop()


def chained(starts: list[Start], trigger: str | None) -> StreamingQuery | Chain:
    """The job's only query, or all of them as a chain."""
    return starts[0]() if len(starts) == 1 else Chain(starts, trigger is not None)
