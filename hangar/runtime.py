"""Session helpers: shared work folders and a session builder for local runs.

Jobs that cut lineage or write intermediate tables need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
only a local-mode session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Session setting that names a folder for warehouses which outlive the session.
WAREHOUSE = "spark.hangar.warehouse"

MIN_ROWS_PER_PARTITION = 50_000
# A task sorts this many rows of a feed in memory (about 200 bytes each); more would be spilled to disk.
MAX_ROWS_PER_PARTITION = 1_000_000


def build_session(master: str = "local[*]", app: str = "hangar", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the library expects (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or ``spark.checkpoint.dir``. When neither is set
    and the session runs in local mode, a private temporary folder is created and
    registered; a cluster session without one is refused, because a machine-local
    folder is not reachable from the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="hangar-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    # The context appends its own random child folder; keep run folders beside it.
    return f"{base}/hangar-{name}-{uuid.uuid4().hex[:12]}"


def partitions_for(spark: SparkSession, rows: int | None) -> int:
    """Partitions for ``rows`` rows.

    Small inputs get one partition per 50,000 rows up to the shuffle setting
    (a single partition needs no range sampling); large inputs get at least one
    partition per million rows even beyond the shuffle setting, so a task's
    memory does not grow with the input and nothing is spilled.
    """
    setting = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if rows is None:
        return setting
    spread = min(setting, -(-rows // MIN_ROWS_PER_PARTITION))
    return max(1, spread, -(-rows // MAX_ROWS_PER_PARTITION))


def dealt_by(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df`` dealt out by ``keys`` if its ``rows`` need more partitions than Spark's shuffle setting gives, else as it is.

    A join, aggregate or window over the same keys that follows uses these partitions without another shuffle.
    """
    n = partitions_for(df.sparkSession, rows)
    return df.repartition(n, *keys) if n > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df
