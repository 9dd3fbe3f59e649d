"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most bytes that a derived lookup table may hold to be broadcast.
BROADCAST_BYTES = 64 << 20


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    It is read from `spark.checkpoint.dir`. A local-mode session without one
    gets a fresh folder of its own; a cluster session must name one, since a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="visitlens-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared folder; `fresh` appends a unique run id."""
    pieces = [shared_dir(spark), "visitlens", *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex[:12])
    return "/".join(pieces)


def lasting_path(spark: SparkSession, name: str, folder: str) -> str:
    """The path under the shared folder where `name` keeps its state for an input folder."""
    return work_path(spark, name, hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16])


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialises a reused intermediate as a table in the shared folder.

    Reading the written table back cuts the lineage in one pass: later
    steps, and any task retried after a lost executor, start from the table
    instead of recomputing the plan above it.
    """
    path = work_path(df.sparkSession, "stages", name, fresh=True)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def table_bytes(df: DataFrame) -> int:
    """About how many bytes the rows take in memory, from their number and the lengths of their texts and lists."""
    long = [f.name for f in df.schema.fields if f.dataType.typeName() in ("string", "binary", "array", "map", "struct")]
    texts = [F.coalesce(F.sum(F.octet_length(df[name].cast("string"))), F.lit(0)) for name in long]
    rows, *lengths = df.agg(F.count(F.lit(1)), *texts).first()
    return rows * (16 + 8 * len(df.columns)) + sum(lengths)


def broadcast_if_small(df: DataFrame) -> tuple[DataFrame, bool]:
    """Broadcast a lookup side only after measuring it.

    Returns the side (hinted when it fits) and whether it was hinted; a
    larger side is left to a shuffle join, which adaptive execution can split
    when keys are skewed. The limit is the session option
    `visitlens.broadcast.maxBytes`, else BROADCAST_BYTES. Callers pass a
    materialised side, so that measuring does not recompute its plan.
    """
    limit = int(df.sparkSession.conf.get("visitlens.broadcast.maxBytes", None) or BROADCAST_BYTES)
    if table_bytes(df) <= limit:
        return F.broadcast(df), True
    return df, False


def ensure_adaptive(spark: SparkSession) -> None:
    """Turn on adaptive execution and skew-join splitting when left unset."""
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, "true")

