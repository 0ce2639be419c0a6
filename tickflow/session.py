"""Session settings the jobs expect, and the shared folder their state lives in."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tickflow", **conf: str) -> SparkSession:
    """A SparkSession configured for the tick jobs.

    UTC session time, adaptive execution with partition coalescing and skew
    handling, and RocksDB for streaming state so window state can outgrow
    executor memory. Extra ``conf`` entries override these.
    """
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without that setting gets a new temporary folder, since
    all its tasks run on this machine. On a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickflow-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickflow/{job}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, job: str, input_folder: str) -> str:
    """The same folder for every run of ``job`` over the same input, so re-runs replace output."""
    digest = hashlib.sha1(input_folder.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tickflow/{job}/{digest}"
