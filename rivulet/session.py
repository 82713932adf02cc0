"""Session settings and the shared working folder for checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library relies on.  Time zone is pinned so that
# timestamp/epoch conversions never depend on the machine's zone.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "rivulet",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, lineage cuts and job outputs go below it so that they
    survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        context = spark.sparkContext
        if context.getCheckpointDir() is None:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
            # One machine runs everything, so its own folder is shared.
            context.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-work-"))
        path = context.getCheckpointDir()
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the working folder for one run of a job."""
    return f"{work_dir(spark)}/rivulet/{name}-{uuid.uuid4().hex[:12]}"


def int_conf(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


_SHIPPED_KEY = "spark.rivulet.shippedPyFile"


def ship_package(spark: SparkSession) -> None:
    """Make ``rivulet`` importable by Python workers of this session.

    Operators that run Python on executors (pandas functions, user functions,
    partition writers) call this first.  It zips the installed package once
    per session and adds it with ``addPyFile``, which is what ``--py-files``
    does at submit time; when the package is already importable from a zip
    or the session has it, nothing happens.
    """
    import os
    import shutil
    import tempfile

    if spark.conf.get(_SHIPPED_KEY, None):
        return
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) ship code with
        # spark.addArtifacts or have the package installed on the cluster.
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if not os.path.isdir(package_dir):
        return
    target = tempfile.mkdtemp(prefix="rivulet-pyfile-")
    archive = shutil.make_archive(os.path.join(target, "rivulet"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="rivulet")
    context.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, archive)


def cut_lineage(df):
    """Save ``df`` reliably below the shared checkpoint folder and continue from the saved rows.

    Used where one expensive intermediate result feeds several branches of a
    plan: it is computed once, and a lost executor re-reads the saved rows
    instead of recomputing the whole lineage.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
