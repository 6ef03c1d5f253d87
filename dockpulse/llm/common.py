"""Shared steps of the text operations: reading tables, written intermediate tables, text functions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string

from dockpulse.session import checkpoint_root, ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps reread the files instead of repeating the work, also when an
    executor is lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` written with a number of its own for every row, and the name of that column.

    It tells rows apart that repeat an id or have none.
    """
    key = f"row_{uuid.uuid4().hex}"
    return written(df.withColumn(key, F.monotonically_increasing_id()), name), key


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of every query as soon as it has ended.

    For series of large written steps, none of which runs a second time.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def data_type(ddl: str | DataType) -> DataType:
    return ddl if isinstance(ddl, DataType) else _parse_datatype_string(ddl)


def text_function(spark: SparkSession, returns: str, prepare: Callable[[], Callable]):
    """A column function over texts that runs in Arrow batches.

    ``prepare`` runs once per task and returns the function applied to each text
    (``None`` for a null text).  The result is marked non-deterministic only so
    that Spark evaluates it once, instead of once per later filter and column.
    """
    ship_package(spark)
    kind = data_type(returns)
    arrow_kind = to_arrow_type(kind)

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = prepare()
        for part in parts:
            yield pa.array([apply(text) for text in part.to_pylist()], type=arrow_kind)

    return F.arrow_udf(run, kind).asNondeterministic()


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches that are sorted by their first column, cut anew so that no value of it is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0)
        begin = keys.index(keys[-1]).as_py()  # of the last group, which may go on
        if begin or (held and held[-1].column(0)[-1] != keys[0]):
            done = [*held, batch.slice(0, begin)]
            held = []
            if any(part.num_rows for part in done):
                yield pa.Table.from_batches(done)
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)
