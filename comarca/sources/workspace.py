"""Where jobs write: the output root and the checkpoint folder.

Outputs go under ``spark.comarca.output.dir`` when the session sets it, else under
the session's warehouse folder, which on a cluster is shared storage. Each
source folder gets its own namespace, so runs over different inputs never
mix. Checkpoints use the cluster's ``spark.checkpoint.dir``; only when the
session has none is a folder under the output root taken.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession


# Version of the on-disk layout of stored batches, published reports and
# stream state; a layout change gets a new namespace instead of misreading
# an older one.
LAYOUT_VERSION = 3


def output_base(spark: SparkSession) -> str:
    base = spark.conf.get("spark.comarca.output.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/comarca"
    return f"{base.rstrip('/')}/layout-{LAYOUT_VERSION}"


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Namespace for outputs derived from ``source_dir``."""
    src = source_dir.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9._-]", "_", src.rsplit("/", 1)[-1]) or "source"
    digest = hashlib.sha1(src.encode("utf-8")).hexdigest()[:10]
    return f"{output_base(spark)}/{tag}-{digest}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the output base only if unset.

    The cluster's ``spark.checkpoint.dir`` wins; a folder of our own is
    taken only when the session names none (as in tests).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        return configured or f"{output_base(spark)}/_checkpoints"
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or configured
    sc.setCheckpointDir(configured or f"{output_base(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def stream_checkpoint(spark: SparkSession, source_dir: str, job: str) -> str:
    """Progress folder of a streaming job over ``source_dir``.

    It sits beside the job's output, so progress and output move together.
    """
    return f"{output_root(spark, source_dir)}/{job}/_progress"


def job_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """Output folder of one job over ``source_dir``."""
    return f"{output_root(spark, source_dir)}/{job}"
