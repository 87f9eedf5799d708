"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import datetime
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.storage import qualified

# Settings that suit the library's plans: adaptive execution re-plans joins and
# coalesces shuffle partitions at runtime and splits skewed join partitions;
# the UTC session zone keeps dates and timestamps stable across machines.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

WORK_DIR_CONF = "spark.tarmac.work.dir"

# Version of the layout of job folders (tables, commit logs, stream checkpoints).
# Bump it whenever stored state changes shape or meaning, so that a new release
# never resumes from state an older one wrote.
LAYOUT_VERSION = "v4"


def build_session(master: str | None = None, app_name: str = "tarmac", **conf: str) -> SparkSession:
    """Create or get a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    ``spark.tarmac.work.dir`` wins; otherwise the cluster's ``spark.checkpoint.dir``.
    The folder must be visible to every executor (HDFS, object store, NFS).
    A local-mode session with neither setting gets a fresh folder of its own,
    since its only executor is this machine; a cluster session must name one.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tarmac-work-")
        spark.conf.set(WORK_DIR_CONF, root)
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir (or spark.tarmac.work.dir) to a folder shared by the cluster"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of one job over one input folder.

    The folder is stable for the same job and input, so a rerun finds the
    checkpoints and tables of the previous run and resumes instead of starting over.
    """
    digest = hashlib.sha1(qualified(spark, source).encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/tarmac/{LAYOUT_VERSION}/{job}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared checkpoint folder if it has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/tarmac/_rdd_checkpoints")


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A new folder for one run of a job; names sort by start time.

    Report jobs write every output of a run here instead of overwriting the
    previous run's files, so no earlier output is ever deleted.
    """
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{job_dir(spark, job, source)}/runs/{stamp}-{uuid.uuid4().hex[:8]}"


def kept_output(df: DataFrame, job: str, source: str, name: str) -> DataFrame:
    """Write a job's output to ``name`` in a new run folder and read it back from there."""
    out = f"{run_dir(df.sparkSession, job, source)}/{name}"
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def latest_run(spark: SparkSession, job: str, source: str, complete_marker: str) -> str | None:
    """The newest run folder of a job holding ``complete_marker`` (a relative path), if any."""
    jvm = spark.sparkContext._jvm
    runs = jvm.org.apache.hadoop.fs.Path(f"{job_dir(spark, job, source)}/runs")
    fs = runs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(runs):
        return None
    names = sorted((status.getPath().toString() for status in fs.listStatus(runs)), reverse=True)
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{name}/{complete_marker}")):
            return name
    return None
