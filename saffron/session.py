"""Session helpers: the shared working folder and checkpointing.

Jobs that must survive the loss of an executor cut long lineages with
``DataFrame.checkpoint()`` and keep stream progress, saved models and built
stores in the folder the cluster names in ``spark.checkpoint.dir``.  Only
when a session names none (a local run or a test) do we create one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job state.

    The value comes from ``spark.checkpoint.dir``.  If the session has none, a
    private folder is made once per Spark context and registered as its
    checkpoint directory; on a cluster, where executors could not see such a
    folder, this is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    key = id(sc)
    if key not in _LOCAL_DIRS:
        current = sc.getCheckpointDir()
        if current:
            _LOCAL_DIRS[key] = current.rstrip("/").rsplit("/", 1)[0]
        elif not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        else:
            path = tempfile.mkdtemp(prefix="saffron-")
            sc.setCheckpointDir(path)
            _LOCAL_DIRS[key] = path
    return _LOCAL_DIRS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory."""
    shared_dir(spark)


# Session setting that moves saved models, stores and stream state elsewhere.
WORK_DIR_KEY = "saffron.workDir"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the job folder, e.g. ``work_dir(spark, 'models')``.

    The job folder is ``saffron.workDir`` when the session sets it, else
    ``saffron`` under the shared checkpoint folder.
    """
    base = spark.conf.get(WORK_DIR_KEY, None) or f"{shared_dir(spark)}/saffron"
    return "/".join([base.rstrip("/"), *parts])


def input_key(root: str) -> str:
    """A short stable key for a folder of input tables."""
    norm = root if "://" in root else os.path.abspath(root)
    return hashlib.sha1(norm.rstrip("/").encode()).hexdigest()[:12]
