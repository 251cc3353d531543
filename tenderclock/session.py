"""Session settings the jobs rely on.

Jobs that persist data (staging, streaming sinks, the event store) write under
the shared folder named by ``spark.checkpoint.dir``, so they survive the loss
of an executor and can be resumed.  Only a local session without that setting
gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tenderclock.params import CalendarParams

_LOCAL_ROOTS: dict[str, str] = {}


def use_session_zone(spark: SparkSession, params: CalendarParams) -> None:
    """Render and read timestamps in the parameters' session zone."""
    spark.conf.set("spark.sql.session.timeZone", params.session_zone)


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    It is ``spark.checkpoint.dir`` when the session names one.  A local session
    without it gets one scratch folder per application; a cluster session
    without it is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder to run this job")
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="tenderclock-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app] + "/rdd-checkpoints")
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}/{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and go on from the written table.

    What follows then neither repeats the work nor depends on executors that
    may be lost.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
