"""Removing lines that many documents share, batch after batch.

What earlier batches held is kept as sorted runs of line digests, in levels.
Each new batch is written as a run of its own and joined with the earlier ones
to tell new lines from known ones.  All runs are bucketed by digest alike, so
these joins and merges never shuffle them.  Once a level holds ``fan_in`` runs, the next batch
merges them into one run on the next level, so a store of n batches has about
log(n) runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import lower_ascii, stored

BLANKS = " \t\n\x0b\f\r"
RUN_SCHEMA = "line binary, docs long, last_id long"
MANIFEST_SCHEMA = "version long, run string, level int, batch string"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


class LineRuns:
    """The lines of all batches so far: digest, number of documents and their largest id.

    ``path`` is a folder on shared storage.  Open it again in a later session
    with the same ``buckets`` to go on where the last one ended.  A manifest
    table lists the live runs of each version; the newest version counts, so a
    reader never sees half a change.  Merged runs are left in place for readers
    of older versions.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 8, buckets: int = 64):
        self.spark, self.path, self.fan_in, self.buckets = spark, path, fan_in, buckets
        self.table = f"line_runs_{uuid.uuid4().hex[:12]}"
        location = f"{path}/runs".replace("'", "\\'")
        spark.sql(f"""CREATE TABLE {self.table} ({RUN_SCHEMA}, run STRING)
                      USING parquet PARTITIONED BY (run) CLUSTERED BY (line) SORTED BY (line) INTO {buckets} BUCKETS
                      LOCATION '{location}'""")
        self._append(0, [])  # makes the manifest readable; an older one goes on to count

    def _append(self, version: int, runs: list[tuple[str, int, str]]) -> None:
        rows = [(version, None, None, None), *((version, *run) for run in runs)]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/manifest"))

    def live(self) -> tuple[int, list[tuple[str, int, str]]]:
        """The newest version and its runs with their levels and batches."""
        rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.path}/manifest").collect()
        version = max(r["version"] for r in rows)
        return version, sorted({(r["run"], r["level"], r["batch"] or "") for r in rows if r["version"] == version and r["run"]})

    def read(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        for run in runs:  # an earlier session may have written it
            self.spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS PARTITION (run = '{run}')")
        return self.spark.table(self.table).where(F.col("run").isin(runs)).drop("run")

    def write(self, lines: DataFrame) -> str:
        """Write a run, one task for each bucket; it counts once a manifest names it."""
        run = uuid.uuid4().hex
        lines.select("line", "docs", "last_id", F.lit(run).alias("run")).write.insertInto(self.table)
        return run

    def before(self, batch: str) -> DataFrame:
        """The lines of all batches but this one; merges levels that are full.

        The run of the last batch stays by itself until another one begins, so
        the last batch can be repeated.
        """
        version, runs = self.live()
        others = [r for r in runs if r[2] != batch]
        if len(others) == len(runs):
            level, merged_any = 0, False
            while len(full := [r for r in runs if r[1] == level]) >= self.fan_in:
                merged = self.write(self.read([run for run, *_ in full]).groupBy("line").agg(
                    F.sum("docs").alias("docs"), F.max("last_id").alias("last_id")))
                runs = [r for r in runs if r[1] != level] + [(merged, level + 1, "")]
                level, merged_any = level + 1, True
            if merged_any:
                self._append(version + 1, runs)
            others = runs
        return self.read([run for run, *_ in others])

    def add(self, run: str, batch: str) -> None:
        """Make a run live in place of an earlier run of its batch."""
        version, runs = self.live()
        self._append(version + 1, [r for r in runs if r[2] != batch] + [(run, 0, batch)])


def repeated_lines(lines: DataFrame, earlier: DataFrame, min_docs: int) -> DataFrame:
    """Those of a batch's lines that ``min_docs`` documents hold by now; last_id is null if an earlier batch held one."""
    fresh = lines.join(earlier, "line", "left_anti").where(F.col("docs") >= min_docs)
    known = (lines.join(earlier.groupBy("line").agg(F.sum("docs").alias("before")), "line")
             .where(F.col("docs") + F.col("before") >= min_docs).select("line", "docs", F.lit(None).cast("long").alias("last_id")))
    return fresh.unionAll(known)


def drop_repeated_lines(docs: DataFrame, runs: LineRuns, min_docs: int = 3, min_length: int = 20,
                        batch: str | None = None) -> DataFrame:
    """Remove lines that at least ``min_docs`` documents hold, and add the batch to ``runs``.

    The last batch can be repeated under its name, say after a crash, with the
    same result; an older one can't, since its lines may have been merged with
    others.  A batch without a name is always a new one.

    Lines are compared without the ASCII white space at their ends and with
    A-Z in lower case; shorter ones than ``min_length`` code points always
    stay.  A repeated line stays in the document with the largest id if no
    earlier batch held it; there, every occurrence stays.  Earlier batches
    count towards ``min_docs``.

    Returns doc_id, text (what is left), n_lines (before) and n_dropped.  A null
    or empty text is one empty line.  Rows with equal ids count as documents of
    their own and share the right to keep a line; a row without an id keeps
    none that a row with an id also holds.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    mark = F.md5("text")  # tells rows with equal ids apart
    keys = F.transform(_lines(lower_ascii(F.col("text"))), lambda x: F.btrim(x, F.lit(BLANKS)))
    long_enough = lambda x: F.char_length(x) >= min_length

    held = (narrow.select("doc_id", F.explode(F.array_distinct(F.filter(keys, long_enough))).alias("key"))
            .groupBy(F.unhex(F.md5("key")).alias("line"))
            .agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_id")))
    batch = batch or uuid.uuid4().hex
    earlier = runs.before(batch)
    run = runs.write(held.repartition(runs.buckets, "line"))
    repeated = stored(repeated_lines(runs.read([run]), earlier, min_docs), "repeated-lines")

    places = (narrow.select("doc_id", mark.alias("mark"), F.posexplode(keys).alias("at", "key"))
              .where(long_enough(F.col("key"))).select("doc_id", "mark", "at", F.unhex(F.md5("key")).alias("line")))
    dropped = stored(places.join(repeated, "line").where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
                     .groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"))
                     .agg(F.collect_set("at").alias("dropped")), "dropped-lines")
    runs.add(run, batch)

    whole = narrow.select("doc_id", "text", mark.alias("mark"), _lines(F.col("text")).alias("lines"))
    joined = whole.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return joined.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
