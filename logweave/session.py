"""Session-level helpers: where jobs put their durable outputs.

Jobs that save results, checkpoints or stream progress write them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  The setting is
read from the session; nothing here invents a machine-local folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that save results need a "
            "shared folder (set it in the cluster or session configuration)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.setCheckpointDir`` agree with the session setting."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a job's saved outputs."""
    return "/".join([checkpoint_root(spark), "logweave", *parts])


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A job's default output path for one input folder.

    Outputs of the same job over different input folders never share a path,
    so one run cannot replace another run's result while it is still read.
    """
    import hashlib

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, *parts, tag)
