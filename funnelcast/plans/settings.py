"""Job parameters taken from the Spark session, and the shared folder jobs write into.

Parameters are Spark configuration keys, so a job is tuned with ``--conf`` like any other Spark
application:

* ``spark.funnelcast.asOf``: first day withheld from the report, ``YYYY-MM-DD`` or ``today``.
  Defaults to 2023-04-01, the run day of the feed snapshot the jobs ship with.
* ``spark.funnelcast.reportStart``, ``spark.funnelcast.historyStart``: override the start dates.
* ``spark.funnelcast.workDir``: folder for tables the jobs write (stream sinks, upserted state,
  cleaned copies). Defaults to ``<spark.checkpoint.dir>/funnelcast``; on a cluster that setting
  names shared storage, so no job ever writes to a machine-local folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import replace

from pyspark.sql import SparkSession

from ..config import DEFAULT_CONFIG, FunnelConfig

DEFAULT_AS_OF = dt.date(2023, 4, 1)


def _date(value: str) -> dt.date:
    if value.strip().lower() == "today":
        return dt.date.today()
    return dt.date.fromisoformat(value.strip())


def job_config(spark: SparkSession, base: FunnelConfig = DEFAULT_CONFIG) -> FunnelConfig:
    """The funnel configuration with dates taken from the session's ``spark.funnelcast.*`` keys."""
    conf = spark.conf
    as_of = _date(conf.get("spark.funnelcast.asOf", DEFAULT_AS_OF.isoformat()))
    cfg = replace(base, as_of=as_of)
    start = conf.get("spark.funnelcast.reportStart", None)
    if start:
        cfg = replace(cfg, report_start=_date(start))
    hist = conf.get("spark.funnelcast.historyStart", None)
    if hist:
        cfg = replace(cfg, history_start=_date(hist))
    return cfg


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder that was configured, if any, the same in every application.

    Spark itself checkpoints into a subfolder with a new random name for each application.
    """
    sc = spark.sparkContext
    found = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    own = sc.getCheckpointDir()
    return own.rstrip("/").rpartition("/")[0] if own else None


def work_dir(spark: SparkSession) -> str:
    """Folder that jobs write their tables into (see module docs)."""
    explicit = spark.conf.get("spark.funnelcast.workDir", None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "no output folder: set spark.checkpoint.dir (shared storage on a cluster) "
            "or spark.funnelcast.workDir"
        )
    return base.rstrip("/") + "/funnelcast"


def state_dir(spark: SparkSession, job: str, data_dir: str, cfg: FunnelConfig | None = None, versions: str = "") -> str:
    """The folder in which ``job`` keeps its state for the feeds of ``data_dir``, the same in every run.

    State that depends on the configuration, or on certain ``versions`` of the feeds, lies in a folder of its
    own for each, so a changed date or rule starts from the feeds again.
    """
    key = hashlib.sha256(f"{data_dir.rstrip('/')}\n{cfg!r}{versions}".encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/{job}/{key}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
