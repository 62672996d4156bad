"""Session-level helpers: shared scratch folders and size-checked joins."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows of a "small" join side that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (tests, a laptop), a fresh
    folder is created and registered, so ``DataFrame.checkpoint`` works too. On a
    cluster the setting must be given: a machine-local folder would not be visible to
    executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tablewash-")
    spark.conf.set("spark.checkpoint.dir", root)
    _register_checkpoint_dir(spark, root)
    return root


def _register_checkpoint_dir(spark: SparkSession, root: str) -> None:
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:  # without a SparkContext the session setting is what counts
        pass


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    root = checkpoint_root(spark)
    try:
        registered = spark.sparkContext.getCheckpointDir()
    except Exception:  # without a SparkContext the session setting is what counts
        return
    if registered is None:
        _register_checkpoint_dir(spark, root)


def run_folder(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """A new folder name for one run's outputs, by default under the shared checkpoint folder.

    Spark creates the folder with the first table written to it.
    """
    return f"{parent or checkpoint_root(spark) + '/tablewash'}/{label}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, run: Callable, items: Sequence) -> list:
    """``run`` for each item in a thread of its own, so that Spark can fill idle cores; results in order.

    Every run ends before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(items)) as threads:
        started = [threads.submit(inheritable_thread_target(spark)(run), item) for item in items]
    return [future.result() for future in started]


# Inputs scanned as at most this many splits count as small enough to redistribute:
# the exchange then moves at most this many splits' worth of data.
SPREAD_MAX_SPLITS = 32
# A spread input gets at most this many partitions (or the cluster's cores, if fewer).
SPREAD_PARTITIONS = 256


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a small input read as fewer partitions than the cluster has cores.

    A small table stored as one Parquet row group scans as a single task, which would
    leave every other core idle during CPU-heavy parsing. An input of at most
    ``SPREAD_MAX_SPLITS`` splits is redistributed round-robin (the exchange moves a
    bounded volume); any larger input is returned unchanged, so big tables never get
    an extra shuffle.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without a SparkContext cannot report splits
        return df
    if partitions < parallelism and partitions <= SPREAD_MAX_SPLITS:
        return df.repartition(min(parallelism, SPREAD_PARTITIONS))
    return df


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting ``small`` only when its size is checked.

    ``small`` is counted first (it is an aggregate, so this is cheap). Within the row
    limit it is broadcast and ``big`` is never shuffled; beyond it both sides are
    shuffled on the keys and adaptive execution splits skewed key partitions.
    """
    if small.count() <= row_limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
