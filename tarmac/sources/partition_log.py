"""Tables whose partitions are replaced by appending new runs and committing them.

A write never touches existing files: each run writes its rows under
``data/run=<run>/<partition columns>`` and then appends one commit row per
partition it replaces, with a sequence number.  Partition columns hold
integers or plain text (they become folder names).  Readers take, for every
partition, the committed run with the highest sequence.  A run stopped before
its commit is invisible, and a rerun writes again under its own run name, so
replacing partitions is crash-safe without deleting or renaming anything.
Superseded runs stay on storage until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.sources.storage import has_table

COMMITS = "_commits"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # where Spark puts rows without a partition value


class PartitionLog:
    """A partition-replacing table at ``table_dir`` partitioned by ``partitions``."""

    def __init__(self, spark: SparkSession, table_dir: str, partitions: list[str], commits_dir: str | None = None):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")
        self.partitions = partitions
        self.commits_dir = commits_dir or f"{self.table_dir}/{COMMITS}"

    def _commits(self) -> DataFrame | None:
        return self.spark.read.parquet(self.commits_dir) if has_table(self.spark, self.commits_dir) else None

    def committed_runs(self) -> DataFrame | None:
        """Per partition, the committed run holding its current rows."""
        commits = self._commits()
        if commits is None:
            return None
        return commits.groupBy(*self.partitions).agg(F.max_by("run", "seq").alias("run"))

    def is_committed(self, seq: int) -> bool:
        commits = self._commits()
        return commits is not None and not commits.where(F.col("seq") == seq).isEmpty()

    def next_seq(self) -> int:
        commits = self._commits()
        if commits is None:
            return 0
        top = commits.agg(F.max("seq")).first()[0]
        return 0 if top is None else int(top) + 1

    def read(self, partitions: DataFrame | None = None, schema: StructType | None = None) -> DataFrame | None:
        """The current rows: every partition from its latest committed run.

        ``schema`` declares the columns; without it, the types of partition
        columns follow from the folder names, which say nothing if all are null.

        ``partitions``, if given, has rows with the partition columns; only the
        partitions with these values are read.

        Only the folders of the committed runs are listed and read, so reading
        costs the same however many superseded runs lie beside them.  The
        commit table holds one row per partition (months), small
        enough to gather on the driver to build the folder list.
        """
        runs = self.committed_runs()
        if runs is None:
            return None
        if partitions is not None:
            wanted = partitions.select(*[F.col(c).alias(f"_wanted_{c}") for c in self.partitions]).distinct()
            runs = runs.join(wanted, [F.col(c).eqNullSafe(F.col(f"_wanted_{c}")) for c in self.partitions], "left_semi")
        data = f"{self.table_dir}/data"
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        paths = []
        for row in runs.collect():
            path = f"{data}/run={row['run']}/" + "/".join(f"{c}={NULL_FOLDER if row[c] is None else row[c]}" for c in self.partitions)
            hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
            if hadoop_path.getFileSystem(conf).exists(hadoop_path):
                paths.append(path)
        if not paths:
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.option("basePath", data).parquet(*paths).drop("run")

    def write(self, rows: DataFrame, run: str, arranged: bool = False) -> DataFrame:
        """Write ``rows`` (which hold the partition columns) as run ``run``, not yet visible, and read them back.

        Run names are new for every run (a random id, or a stream's batch id);
        writing a name again only replaces an uncommitted earlier attempt of
        the same run.  Rows are first gathered by partition, unless they are
        ``arranged`` so that each task holds few partitions.
        """
        (
            (rows if arranged else rows.hint("rebalance", *self.partitions))
            .write.mode("overwrite")
            .partitionBy(*self.partitions)
            .parquet(f"{self.table_dir}/data/run={run}")
        )
        # The declared schema also reads a run without rows.
        return self.spark.read.schema(rows.schema).parquet(f"{self.table_dir}/data/run={run}").select(*rows.columns)

    def commit(self, run: str, seq: int, partitions: DataFrame) -> None:
        """Make run ``run`` current for the given partition values."""
        (
            partitions.select(*self.partitions)
            .distinct()
            .select(*self.partitions, F.lit(run).alias("run"), F.lit(seq).cast("bigint").alias("seq"))
            .write.mode("append")
            .parquet(self.commits_dir)
        )
