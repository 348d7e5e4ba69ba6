"""Locating input tables and working folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir \
        else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for intermediate and output tables.

    ``spark.tablewash.dir`` when set; otherwise a ``tablewash`` folder under
    the session's warehouse directory (a shared location on a cluster).
    """
    base = spark.conf.get("spark.tablewash.dir", None)
    if base:
        return base
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "tablewash")


def output_location(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder for the output table ``name`` of a job.

    When ``source`` (the input folder) is given the location is keyed by
    it, so jobs over different inputs never share an output.
    """
    if source is None:
        return _join(shared_dir(spark), name)
    tag = hashlib.md5(source.encode("utf-8")).hexdigest()[:12]
    return _join(shared_dir(spark), tag, name)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder and return it.

    Uses the session's checkpoint directory, else ``spark.checkpoint.dir``;
    only when neither is set does it fall back to a folder under
    ``shared_dir``.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: the server's own checkpoint setting applies
        return configured or ""
    current = sc.getCheckpointDir()
    if current:
        return current
    target = configured or _join(shared_dir(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For a result several branches of a plan read: without it each branch
    would recompute it from the source.  The checkpoint is reliable storage,
    so a lost executor does not force a recompute either.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
