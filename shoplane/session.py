"""Session settings and the shared folders that jobs write into.

Jobs cut lineage with ``DataFrame.checkpoint()`` and write their tables under a
shared folder.  On a cluster both come from the session: ``spark.checkpoint.dir``
names the checkpoint folder and ``spark.shoplane.output.dir`` the folder for
written tables (it defaults to a ``shoplane-output`` folder beside the
checkpoints).  Only a ``local[...]`` session without either setting falls back
to a fresh folder under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.shoplane.output.dir"

# Settings this library expects from any session it runs on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark remove checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "shoplane",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of this session, taken from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured_checkpoint_dir(spark)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="shoplane-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables, reports and stream checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    shared = _configured_checkpoint_dir(spark)
    if shared:
        configured = shared.rstrip("/") + "/shoplane-output"
    elif _is_local(spark):
        configured = tempfile.mkdtemp(prefix="shoplane-output-")
    else:
        raise RuntimeError("set spark.checkpoint.dir or spark.shoplane.output.dir to a shared folder")
    spark.conf.set(OUTPUT_DIR_CONF, configured)
    return configured


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no other run uses, so a job never overwrites a table that a plan still reads."""
    return f"{output_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
