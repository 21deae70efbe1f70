"""Tables that grow by runs, where all that a run wrote appears at once.

A run writes its rows under ``<root>/<table>/run=<id>`` and then adds one row
to ``<root>/commits``.  Readers use only folders named there, so a run that
failed before its commit left every table as it was, and repeating it is safe.
One run at a time may write to the same root.

Runs leave many small files.  :meth:`RunTables.rewrite` stores a table's rows in a few
files of a wanted size, without folders for partition columns; such runs have ids that
start with ``c``.  What they replaced stays for readers that are still at it, and
:meth:`RunTables.replaced_folders` names it for removal.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventweave.sources.workspace import staged

COMMITS = "seq bigint, run string, tables array<string>, replaced array<string>"


@dataclass(frozen=True)
class RunTables:
    """The tables under ``root``; ``options`` go to every read and write."""

    spark: SparkSession
    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    def commits(self) -> list[Row]:
        """One row per finished run, oldest first."""
        reader = self.spark.read.options(**self.options).schema(COMMITS)
        try:
            return reader.parquet(f"{self.root}/commits").orderBy("seq").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def new_run(self, rewrite: bool = False) -> str:
        return f"{'c' if rewrite else 'r'}{uuid.uuid4().hex}"

    def read(self, table: str, schema: str, run: str | None = None) -> DataFrame:
        """Rows of ``table`` from finished runs, and from the open ``run`` if given."""
        runs = self._runs(self.commits()).get(table, [])
        if run:
            runs.append(run)
        if not runs:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{table}"
        found = []
        # Files with and without partition folders can't be read together.
        for flat in (False, True):
            some = [f"{base}/run={r}" for r in runs if r.startswith("c") == flat]
            if some:
                reader = self.spark.read.options(**self.options).schema(schema).option("basePath", base)
                found.append(reader.parquet(*some).drop("run"))
        return reduce(DataFrame.unionByName, found)

    def read_run(self, table: str, schema: str, run: str) -> DataFrame:
        """The rows that ``run`` wrote to ``table``, before or after its commit."""
        return self.spark.read.options(**self.options).schema(schema).parquet(f"{self.root}/{table}/run={run}")

    @staticmethod
    def _runs(commits: Sequence[Row]) -> dict[str, list[str]]:
        """By table, the runs that hold its rows."""
        runs: dict[str, list[str]] = {}
        for commit in commits:
            for table in commit.replaced:
                runs[table] = []
            for table in commit.tables:
                runs.setdefault(table, []).append(commit.run)
        return runs

    def replaced_folders(self) -> list[str]:
        """Folders of finished runs that no new reader opens."""
        commits = self.commits()
        used = {(table, run) for table, runs in self._runs(commits).items() for run in runs}
        written = [(table, commit.run) for commit in commits for table in commit.tables]
        return [f"{self.root}/{table}/run={run}" for table, run in written if (table, run) not in used]

    def rewrite(self, df: DataFrame, table: str, run: str, order: Sequence[str], file_bytes: int) -> int:
        """Write ``df`` as ``table``'s only rows in files of about ``file_bytes``; returns their number.

        Files hold ranges of ``order``, so filters on its first column skip most of them.
        Within a file the rows lie in sorted runs.
        """
        # Hashes part equal keys, so that all files get about as many rows.
        keys = [*order, F.xxhash64(*df.columns)]
        # A first copy, laid out in the same way, tells how many bytes the rows take.
        with staged(df.repartitionByRange(*keys).sortWithinPartitions(*keys), f"{table}-rewrite") as rows:
            size = sum(_file_sizes(self.spark, rows.inputFiles()[0].rsplit("/", 1)[0])) if rows.inputFiles() else 0
            files = max(1, round(size / file_bytes))
            target = f"{self.root}/{table}/run={run}"
            # Not sorted again: the rows of a whole file can take over thirty times its size in memory.
            laid_out = rows.repartitionByRange(files, *keys)
            laid_out.write.options(**self.options).option("maxRecordsPerFile", 0).parquet(target)
        return len(_file_sizes(self.spark, target))

    def write(self, df: DataFrame, table: str, run: str, partition_by: Sequence[str] = ()) -> None:
        """Write the rows that ``run`` adds to ``table``; unseen until its commit."""
        writer = df.write.options(**self.options).partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{table}/run={run}")

    def commit(self, run: str, tables: Sequence[str], replaced: Sequence[str] = ()) -> None:
        """Make the rows of ``run`` visible; in ``replaced`` tables they are all there is."""
        seq = max((c.seq for c in self.commits()), default=0) + 1
        row = self.spark.createDataFrame([(seq, run, list(tables), list(replaced))], COMMITS)
        row.coalesce(1).write.options(**self.options).mode("append").parquet(f"{self.root}/commits")


def _file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Bytes of each data file directly in ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return [file.getLen() for file in found if file.getPath().getName().startswith("part-")]
