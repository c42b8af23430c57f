"""Tables that a stream writes batch by batch, merged now and then so that readers don't face every batch.

Each micro-batch has its own folder, overwritten if the batch is replayed after
a stop.  Once enough batches have piled up, the next one first merges all before
it, which are final by then, into a single folder.  Readers take the newest
complete merge and the batches after it.

Merged batches are left in place for those still reading them.  Let the
storage's own retention rule delete them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.versions import hadoop_fs

MERGE_EVERY = 32


class BatchTable:
    """The batches of one table under ``root``.

    ``merge`` brings the rows of several batches to fewer rows that say the same;
    applied to its own result and later batches, it must lose nothing.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, merge: Callable[[DataFrame], DataFrame],
                 every: int = MERGE_EVERY):
        self.spark, self.merge, self.every = spark, merge, every
        self.batches, self.merged = f"{root}/{name}/batch=", f"{root}/merged/{name}/before="

    def _complete(self, prefix: str) -> list[int]:
        """Numbers of the folders with this prefix whose write was committed."""
        pattern, fs = hadoop_fs(self.spark, f"{prefix}*/_SUCCESS")
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in fs.globStatus(pattern) or [])

    def _parts(self, before: int | None) -> tuple[int, list[str]]:
        """Number of batches since the last merge, and the folders that make up the table."""
        wanted = lambda n, last: before is None or n < before + last
        start = max([n for n in self._complete(self.merged) if wanted(n, 1)], default=0)
        late = [n for n in self._complete(self.batches) if n >= start and wanted(n, 0)]
        return len(late), [f"{self.merged}{start}"] * (start > 0) + [f"{self.batches}{n}" for n in late]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch, in place of an earlier attempt at it; merge the batches before it if there are many."""
        waiting, folders = self._parts(batch_id)
        if waiting >= self.every:
            self.merge(self.spark.read.parquet(*folders)).write.mode("overwrite").parquet(f"{self.merged}{batch_id}")
        rows.write.mode("overwrite").parquet(f"{self.batches}{batch_id}")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The merged rows of all batches, or of those before a batch; None if there are none."""
        folders = self._parts(before)[1]
        return self.merge(self.spark.read.parquet(*folders)) if folders else None
