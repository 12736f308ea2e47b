"""Where jobs keep what they write.

Jobs write tables, models and stream checkpoints under one shared folder. On a
cluster this is the folder named by ``spark.checkpoint.dir``, which every
executor can reach; a caller can also pass an explicit folder. Each run gets a
fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tessera.output.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs.

    ``spark.tessera.output.dir`` wins when set; otherwise the session's
    checkpoint folder is used. A local-mode session with neither gets a fresh
    folder on this machine; on a cluster this raises rather than fall back to
    a machine-local folder that executors could not share.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode every executor runs on this machine, so a folder here
        # is shared by all of them; it is made once per session.
        root = _local_session_root(spark)
    if not root:
        raise RuntimeError(
            "no shared output folder: set spark.checkpoint.dir "
            f"or {OUTPUT_DIR_CONF}, or pass an explicit folder"
        )
    return root.rstrip("/")


_LOCAL_ROOTS: dict[str, str] = {}


def _local_session_root(spark: SparkSession) -> str:
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="tessera-")
    return _LOCAL_ROOTS[app]


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``."""
    base = out_dir.rstrip("/") if out_dir else f"{shared_root(spark)}/tessera"
    return f"{base}/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of ``job`` and read back.

    Later steps then read the stored rows: the plan that made them never runs
    again, also not after executors are lost.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
