"""Session settings the jobs rely on.

The jobs work in any session, but these settings change results or plans:

* ``spark.sql.session.timeZone=UTC`` - trip timestamps carry no zone and are
  truncated to days; a fixed zone keeps day boundaries stable.
* adaptive execution on, with skew-join splitting - hot keys (an airport zone
  holding a tenth of all trips, the Global chart region) are split at run time.

``configure`` applies them to an existing session (a cluster session keeps its
own checkpoint folder); ``local_session`` builds a local one for trying the
jobs on a single machine.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, work_dir: str | None = None) -> SparkSession:
    """A local session for development; ``work_dir`` becomes the checkpoint folder.

    On a cluster, build the session there instead and let the cluster name a
    shared ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("marten")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        folder = work_dir or tempfile.mkdtemp(prefix="marten-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder + "/checkpoints")
    return spark
