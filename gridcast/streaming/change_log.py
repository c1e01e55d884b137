"""Change sets of a streamed table, merged so that reading them stays cheap.

Every micro-batch writes its changes as one block. Each time ``BLOCKS`` blocks of one size
are complete they are merged into one of the next size, so the whole log is covered by a
number of blocks that grows with the logarithm of the batches, and a row changed in many
batches is read only a few times. A batch that is replayed after a failure writes its own
block and its merges again. Smaller blocks stay in place: a merge that never finished is
simply not used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Blocks that are merged into one.
BLOCKS = 8


class ChangeLog:
    """The change sets below ``folder``.

    ``merge`` reduces rows of several change sets to those that still count. It must give the
    same whether it sees all rows at once or rows merged before.
    """

    def __init__(self, spark: SparkSession, folder: str, merge: Callable[[DataFrame], DataFrame], schema: T.StructType | None = None,
                 partition_by: tuple[str, ...] = ()):
        self.spark, self.folder, self.merge, self.schema, self.partition_by = spark, folder, merge, schema, partition_by

    def _path(self, level: int, block: int) -> str:
        return f"{self.folder}/level={level}/block={block}"

    def _files(self, path: str):
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target, target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _complete(self, level: int, block: int) -> bool:
        target, files = self._files(self._path(level, block) + "/_SUCCESS")
        return files.exists(target)

    def _write(self, rows: DataFrame, level: int, block: int) -> None:
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(self._path(level, block))

    def _cover(self, first: int, end: int, top: int) -> list[str]:
        """The fewest complete blocks, up to level ``top``, that hold batches ``first`` to ``end``."""
        paths = []
        while first < end:
            for level in range(top, -1, -1):
                size = BLOCKS**level
                if first % size == 0 and first + size <= end and self._complete(level, first // size):
                    paths.append(self._path(level, first // size))
                    break
            else:
                size = 1  # A batch without changes has no block.
            first += size
        return paths

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths and self.schema:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.option("basePath", self.folder)
        return (reader.schema(self.schema) if self.schema else reader).parquet(*paths).drop("level", "block")

    def add(self, changes: DataFrame, batch: int) -> None:
        """Write a batch's changes, then every merge that this batch completes."""
        self._write(changes, 0, batch)
        level, end = 1, batch + 1
        while end % BLOCKS**level == 0:
            size = BLOCKS**level
            self._write(self.merge(self._read(self._cover(end - size, end, level - 1))), level, batch // size)
            level += 1

    def changed_parts(self, batch: int) -> list[str]:
        """The values of the first ``partition_by`` column among a batch's changes, from its folders' names."""
        target, files = self._files(self._path(0, batch))
        column = f"{self.partition_by[0]}="
        names = [s.getPath().getName() for s in files.listStatus(target)]
        return [name.removeprefix(column) for name in names if name.startswith(column)]

    def blocks(self, end: int | None = None) -> list[str]:
        """The blocks that hold all batches before ``end``, by default all there are."""
        if end is None:
            target, files = self._files(f"{self.folder}/level=0")
            end = 1 + max(int(s.getPath().getName().removeprefix("block=")) for s in files.listStatus(target))
        top = 0
        while BLOCKS ** (top + 1) <= end:
            top += 1
        return self._cover(0, end, top)

    def rows(self, end: int | None = None) -> DataFrame:
        """Rows that still count and some outdated ones, for ``merge`` to sort out."""
        return self._read(self.blocks(end))
