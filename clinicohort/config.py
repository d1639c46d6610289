"""Session-level settings shared by every job: where checkpoints and job outputs live.

Checkpoints and written tables go under the shared folder named by ``spark.checkpoint.dir``
(read from the session). Only a local-mode session without that setting gets a private
folder of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "clinicohort.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="clinicohort-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which job runs write their tables.

    ``clinicohort.output.dir`` wins; otherwise a sibling of the checkpoint folder.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not base:
        base = os.path.dirname(checkpoint_dir(spark).rstrip("/"))
    return base.rstrip("/") + "/clinicohort-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; every table the run writes lives inside it."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def default_partitions(spark: SparkSession) -> int:
    """Partition count for range-partitioned scans: the session's shuffle partition setting."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Operators that run pandas code inside tasks call this first. When the package is already
    installed on the executors (``--py-files`` or an environment), the extra copy is harmless.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="clinicohort-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "clinicohort"), "zip", root_dir=os.path.dirname(package_dir), base_dir="clinicohort"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)
