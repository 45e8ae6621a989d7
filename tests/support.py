"""Test helpers for building small tables and comparing results regardless of row order."""

import io
import json
import os
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfit.sources.folders import Folder
from reelfit.sources.store import FileFormat
from reelfit.sources.tables import RATINGS_SCHEMA, SCHEMAS

TOLERANCE = 1e-9


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = RATINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setJobGroup("uncounted", "")
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame committed or checkpointed within the block."""
    plans = []
    df_class = type(spark.range(0))
    lock = threading.Lock()
    write = FileFormat.write
    checkpoint = df_class.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        with lock:
            plans.append(get_query_plan(df))
        return df

    with (
        patch.object(
            FileFormat,
            "write",
            lambda self, df, path: write(self, record_plan(df), path),
        ),
        patch.object(df_class, "checkpoint", lambda df: checkpoint(record_plan(df))),
    ):
        yield plans


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[Counter]]:
    """Collect per-task row counts (`read`, `fetched`, `shuffled`) and `bytes_written` on exit."""
    jvm, sc, tasks = spark._jvm, spark._jsc.sc(), []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield tasks
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "tasks").read_bytes().splitlines())
        for metrics in filter(None, (event.get("Task Metrics") for event in events)):
            shuffle_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            shuffle_written = metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            bytes_written = metrics["Output Metrics"]["Bytes Written"]
            records_read = metrics["Input Metrics"]["Records Read"]
            tasks.append(
                Counter(
                    read=records_read,
                    fetched=shuffle_read,
                    shuffled=shuffle_written,
                    bytes_written=bytes_written,
                )
            )


class Stopped(Exception):
    """Raised to simulate a job's process being killed."""


@contextmanager
def stopping(at_folder: str | Path, published: bool = False) -> Iterator[None]:
    """Simulate a crash after files are written, just before or after the commit to `at_folder`."""
    write_json = Folder.write_json

    def write_json_or_crash(folder: Folder, *args) -> None:
        should_crash = folder.path == str(at_folder)
        if published or not should_crash:
            write_json(folder, *args)
        if should_crash:
            raise Stopped

    with patch.object(Folder, "write_json", write_json_or_crash):
        yield


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order.

    Floating-point values may differ within the tolerance, but nulls must match exactly.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    actual, expected = (_sort_table(table.cast(schema)) for table in (actual, expected))
    for name in schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=TOLERANCE, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            raise AssertionError(
                next(f"{a} != {b}" for a, b in pairs if a[name] != b[name])
            )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 7)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
