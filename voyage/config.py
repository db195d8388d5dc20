"""Where jobs keep their intermediate and persistent output.

Jobs that write tables (CSV round trips, experiment records, streaming state)
put them under the cluster's shared checkpoint folder, the one named by
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh scratch folder of its own; a cluster session without it is
refused, so a cluster job never writes to a disk its executors cannot all see.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The scratch folder of each local application that names no shared folder.
_SCRATCH: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        app = spark.sparkContext.applicationId
        if app not in _SCRATCH:
            _SCRATCH[app] = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        base = _SCRATCH[app]
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` over the given inputs.

    The same job over the same inputs gets the same folder, so state recorded
    there (finished runs, stream progress) survives a restart.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/voyage/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_dir(spark)}/voyage/{job}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written under the shared folder (lineage cut).

    For a small intermediate (such as per-score counts) that a plan reads
    several times: later reads scan the checkpoint instead of recomputing
    the aggregation from the source table, and a lost executor cannot force
    the source to be read again.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/voyage/checkpoints")
    return df.checkpoint(eager=True)


#: Spark's setting that gives back a query's shuffle files as soon as the query has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as a table of ``job`` under the shared folder (lineage cut).

    For large intermediates: compressed columns take less room than a checkpoint, and the shuffle files
    behind the table are given back at once, so a job of many steps needs the disk of its largest one.
    """
    return PassingTables(job).stored(df)


class PassingTables:
    """Tables that a job writes under the shared folder and removes once no later step reads them.

    Only folders that this object made are ever removed.
    """

    def __init__(self, job: str) -> None:
        self.job = job
        self._made: list[tuple[DataFrame, str]] = []

    def stored(self, df: DataFrame) -> DataFrame:
        """``df`` written once, as by ``stored``."""
        spark = df.sparkSession
        path = fresh_dir(spark, self.job)
        before = spark.conf.get(_FREE_SHUFFLES)
        spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            df.select("*").write.parquet(path)
        finally:
            spark.conf.set(_FREE_SHUFFLES, before)
        table = spark.read.schema(df.schema).parquet(path)
        self._made.append((table, path))
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Remove those of ``tables`` that were stored here; nothing may read them afterwards."""
        for table, made in [m for m in self._made if any(m[0] is t for t in tables)]:
            spark = table.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        self._made = [m for m in self._made if not any(m[0] is t for t in tables)]


def in_one_part(df: DataFrame) -> DataFrame:
    """``df`` in one partition, so that writing it makes one file, for small results.

    Unlike ``coalesce(1)``, which would put the steps before into one task too, this leaves them spread out.
    """
    return df.repartition(1)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet files at ``path`` (a glob is allowed), or no rows if there are none yet.

    Only a missing path counts as "none yet"; any other error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def input_version(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of the files at ``path``.

    It changes whenever the table there is written anew; no file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    count, value = files.agg(F.count("*"), digest).first()
    return f"{count}:{value}"
