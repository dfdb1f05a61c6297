"""Session-level helpers: the checkpoint folder and per-run work folders.

Jobs that cut lineage or write intermediate tables use the shared folder named by
``spark.checkpoint.dir``. The library never invents a folder on a cluster; only a
``local[...]`` session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="shelfrank-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for tables a job writes."""
    base = checkpoint_dir(spark)
    return _join(base, f"work-{name}-{uuid.uuid4().hex[:12]}")


def _join(base: str, leaf: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + leaf
    return os.path.join(base, leaf)


def ship_by_value(module_name: str) -> None:
    """Serialise a module's functions by value when Spark ships them to Python workers.

    Task code (``mapInArrow`` and friends) then runs on executors that do not have
    this package installed, without a ``--py-files`` step.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
