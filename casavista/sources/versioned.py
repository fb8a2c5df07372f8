"""Tables published as whole versions, atomically.

Each write goes to a folder of its own, so writes at the same time never mix.  Only after Spark has committed
every file of it is a one-line commit record appended to the table's
``_commits`` folder; readers take the newest committed version.  A job that
stops half-way leaves an uncommitted folder that no reader ever sees.  Earlier
versions stay until somebody removes them: ``superseded`` names their folders.  Everything goes through
DataFrame reads and writes, so it works on any file system Spark can use.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("origin", T.StringType()),
])


def fingerprint(table: DataFrame) -> str:
    """A short text that changes with the rows of a table, but not with their order or their files."""
    cells = [F.col(c) for c in table.columns]
    row = F.xxhash64(*cells, *[c.isNull() for c in cells]).cast("decimal(38,0)")
    rows, total = table.agg(F.count("*"), F.sum(row)).first()
    return f"{rows}-{total or 0}"


class VersionedTable:
    """A Parquet table under ``root`` whose readers only see whole versions.

    With an ``origin``, the fingerprint of what the table was started from, only versions
    that go back to it are read and noted; others stay, and numbers go on from them.
    """

    def __init__(self, spark: SparkSession, root: str, origin: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.origin = origin

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current_version(self) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        return commits.agg(F.max("version").alias("v")).first()["v"]

    def notes(self) -> DataFrame | None:
        """The commit records of the table's origin: version, time and note; None without any."""
        commits = self._commits()
        if commits is None or self.origin is None:
            return commits
        mine = commits.where(F.col("origin") == self.origin)
        return None if mine.isEmpty() else mine

    def _folders(self, version: int) -> list[str]:
        """Folders committed as a version, the newest last; several if writers met."""
        commits = self._commits()
        rows = commits.where(F.col("version") == version).orderBy("committed_at", "folder").collect() if commits else []
        return [f"{self.root}/{r['folder'] or f'version-{version:08d}'}" for r in rows]

    def read(self, version: int | None = None) -> DataFrame | None:
        v = version
        if v is None:
            notes = self.notes()
            v = None if notes is None else notes.agg(F.max("version")).first()[0]
        if v is None:
            return None
        return self.spark.read.parquet(self._folders(v)[-1])

    def superseded(self, keep: int = 1) -> list[str]:
        """Folders of all but the ``keep`` newest versions, which no new reader opens."""
        current = self.current_version() or 0
        return [folder for v in range(1, current - keep + 1) for folder in self._folders(v)]

    def commit(self, df: DataFrame, note: str | Callable[[], str] = "") -> int:
        """Write ``df`` as the next version and publish it; returns the version.

        ``note`` may be a function, called after the data is written and
        before the version is published (for counts observed during the write).
        """
        current = self.current_version()
        version = 1 if current is None else current + 1
        folder = f"version-{version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.root}/{folder}")
        text = note() if callable(note) else note
        record = self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), text, folder, self.origin)],
            _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        return version
