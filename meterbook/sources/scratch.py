"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterbook.sources.files import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterbook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that long-running streams do not accumulate them."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch folder and reading it back.

    Besides truncating the lineage, Parquet gives downstream steps column pruning and size statistics, which
    Spark uses to decide whether to broadcast.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
