"""Where jobs write, and how a set of tables is replaced all at once.

Job outputs and lineage cuts live under the shared folder the cluster names
in ``spark.checkpoint.dir``.  When the session has none, the warehouse folder
of the session is used, which a cluster configures to shared storage as well.

A table set (for example the four loaded chart tables) is written into a new
version folder and then committed by creating one small marker file.  Readers
resolve the newest committed version, so a run that stops part-way leaves
only an uncommitted folder behind and the previous version stays visible.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from marten.sources import fs


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/marten-work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure Dataset.checkpoint() has a reliable folder; returns it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = work_root(spark) + "/checkpoints"
    sc.setCheckpointDir(target)
    return target


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{work_root(spark)}/runs/{name}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:10]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows read back from the shared folder: cuts the lineage, and outlives any executor."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTables:
    """A folder of table versions with commit markers.

    versions/<v>/<table>   data of one run
    _commits/<v>           created after every table of the run is written
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._open: set[str] = set()

    def begin(self) -> str:
        """Name a new version; later versions sort after earlier ones."""
        version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:10]}"
        self._open.add(version)
        return version

    def path(self, version: str, table: str) -> str:
        return f"{self.root}/versions/{version}/{table}"

    def commit(self, version: str, note: str = "") -> None:
        fs.create_marker(self.spark, f"{self.root}/_commits/{version}", note)
        self._open.discard(version)

    def discard(self, version: str) -> None:
        """Remove what was written of a version that was begun here and not committed."""
        self._open.remove(version)
        fs.remove_folder(self.spark, f"{self.root}/versions/{version}")

    def committed(self) -> list[str]:
        """All committed versions, oldest first."""
        return [n for n in fs.list_children(self.spark, f"{self.root}/_commits") if not n.startswith(".")]

    def note(self, version: str) -> str:
        """What was said at the commit of the version."""
        return fs.read_text(self.spark, f"{self.root}/_commits/{version}")

    def current(self) -> str:
        """Newest committed version; raises when nothing was ever committed."""
        committed = self.committed()
        if not committed:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return max(committed)

    def current_path(self, table: str) -> str:
        return self.path(self.current(), table)
