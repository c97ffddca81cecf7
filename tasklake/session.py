"""Session settings and the shared work folder used by jobs that write.

Jobs never invent a machine-local folder: written outputs and checkpoints go
under the folder the cluster names in ``spark.checkpoint.dir``.  Only local
sessions may do without it; theirs go under the warehouse folder.  A caller may override the output root with
``spark.tasklake.outputDir``.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tasklake.outputDir"

# Settings a production session should carry.  Shuffle partitions are sized
# by AQE at run time; skewed join partitions are split by AQE as well.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tasklake",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the one set on the context).  When the
    session has none, a local session gets a folder under the warehouse
    location; on a cluster that folder may not be shared, so the call fails.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_tasklake_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder under which jobs create their new output locations."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/tasklake-output"
    if spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir().rstrip("/") + "/tasklake-output"
    return checkpoint_root(spark) + "/tasklake-output"


def new_location(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh, never-before-used folder for one run of ``job``."""
    root = (base or output_root(spark)).rstrip("/")
    return f"{root}/{job}/run-{uuid.uuid4().hex}"


#: Checkpoints made since the innermost ``step_checkpoints`` began; None outside of one.
_made: ContextVar[list | None] = ContextVar("checkpoints_of_a_step", default=None)


def cut_lineage(df):
    """Materialise ``df`` once into the checkpoint folder and drop its lineage.

    The frame is persisted first, so writing the checkpoint does not compute
    it a second time; the persisted copy is released once the checkpoint is
    written.  The result survives the loss of executors (it is read back from
    the shared checkpoint folder).
    """
    checkpoint_root(df.sparkSession)
    df = df.persist()
    out = df.checkpoint(eager=True)
    df.unpersist()
    if _made.get() is not None:
        _made.get().append(out)
    return out


def remove_checkpoint(df) -> None:
    """Delete the files of a frame that ``cut_lineage`` returned and that nothing reads any more."""
    file = df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    if file.isDefined():
        path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(file.get())
        path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def step_checkpoints():
    """Delete the checkpoints that a step makes on its way, so that a long job holds those of one step at a time.

    Yields the list of them; the step takes out those that are read later.
    """
    before = _made.set([])
    try:
        yield _made.get()
        for df in _made.get():
            remove_checkpoint(df)
    finally:
        _made.reset(before)
