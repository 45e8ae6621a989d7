"""Tests for archives, CSV files, committed outputs and the checkpoint directory."""

import io
import random
import zipfile
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelfit.sources.archives import read_zip_files, unpack_archives
from reelfit.sources.folders import IncompleteOutputError
from reelfit.sources.origins import compute_input_fingerprint
from reelfit.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    removing_staged_tables,
    get_checkpoint_dir,
    stage,
)
from reelfit.sources.store import Batch, Store
from reelfit.sources.tables import SCHEMAS
from tests.support import to_multiset, make_df, make_zip

NEW_YEAR = datetime(2001, 1, 1, tzinfo=UTC)


def unpack(spark, *contents, names=None):
    rows = [(i, f"{i}.zip", content) for i, content in enumerate(contents)]
    return unpack_archives(make_df(spark, rows, SCHEMAS["rating_archives"]), names)


def test_unpack_strips_only_line_endings(spark):
    expected = {
        "a\r\n\r\n b \nb": ["a", "", " b ", "b"],
        "\n": [""],
        "": [],
        "a\rb\r\r\n \x0c\r": ["a\rb\r", " \x0c\r"],
        "﻿same\nsame\n\n": ["﻿same", "same", ""],
        b"caf\xe9\n": ["caf�"],
    }
    members = {f"in/{i}.txt": text for i, text in enumerate(expected)} | {"in/": ""}
    lines_df, unreadable_df, _ = unpack(
        spark, make_zip(members), make_zip(members, zipfile.ZIP_STORED)
    )
    assert unreadable_df.isEmpty()
    assert to_multiset(lines_df, "member", "line_no", "raw_line") == {
        (f"in/{i}.txt", line_no, line): 2
        for i, member_lines in enumerate(expected.values())
        for line_no, line in enumerate(member_lines, start=1)
    }


def test_duplicate_member_name_keeps_last_entry(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, pytest.warns(UserWarning):
        archive.writestr("a", "first")
        archive.writestr("a", "last")
    assert to_multiset(unpack(spark, buffer.getvalue()).lines, "raw_line") == {
        ("last",): 1
    }


def test_corrupt_archive_yields_no_lines(spark):
    # Synthetic corruption includes truncation and a modified byte in the second member.
    valid_zip = make_zip({"good": "fine", "bad": "payload"}, zipfile.ZIP_STORED)
    corrupt_zips = [
        None,
        b"",
        b"no zip",
        valid_zip[:-10],
        valid_zip.replace(b"payload", b"paylord"),
    ]
    lines_df, unreadable_df, _ = unpack(spark, valid_zip, *corrupt_zips, names={"good"})
    assert to_multiset(lines_df, "archive_id", "raw_line") == {(0, "fine"): 1}
    assert sorted(row.archive_id for row in unreadable_df.collect() if row.reason) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_single_byte_corruption_does_not_fail_job_or_alter_lines(spark):
    # Synthetic corruption: flip bits in each byte of a small archive, one byte at a time.
    valid_zip = make_zip({"a.txt": "some text " * 5})
    corrupt_zips = [
        valid_zip[:offset] + bytes([valid_zip[offset] ^ mask]) + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
        for mask in (0x01, 0x04, 0x06, 0x80, 0xFF)
    ]
    assert set(to_multiset(unpack(spark, *corrupt_zips).lines, "raw_line")) == {
        ("some text " * 5,)
    }


def test_large_member_is_numbered_consecutively_across_partitions(spark):
    text = "".join(f"{line_no}::é{'x' * 200}\r\n" for line_no in range(1, 40_001))
    lines_df = unpack(spark, make_zip({"ratings.dat": text})).lines
    intact_df = lines_df.filter(f"raw_line = concat(line_no, '::é{'x' * 200}')")
    partition_counts = to_multiset(
        intact_df.select(F.spark_partition_id().alias("task"))
    )
    assert sum(partition_counts.values()) == 40_000
    assert len(partition_counts) > 1


def test_every_file_in_directory_is_read_or_reported_unreadable(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for name in ("deep/a.zip", "b.zip", "UP.ZIP", "50% of é+.zip"):
        (tmp_path / name).write_bytes(make_zip({"m": "x"}))
    (tmp_path / "notes.txt").write_text("no delivery")
    (tmp_path / "no bytes.zip").touch()
    lines_df, unreadable_df, _ = unpack_archives(read_zip_files(spark, str(tmp_path)))
    assert len(to_multiset(lines_df, "archive_id")) == lines_df.count() == 4
    unreadable_names = sorted(
        Path(row.file_name).name for row in unreadable_df.collect() if row.reason
    )
    assert unreadable_names == ["no bytes.zip", "notes.txt"]


def read_titles_with_plain_spark(spark, directory):
    """Read titles with Spark's built-in CSV reader, as an external consumer would."""
    return to_multiset(
        spark.read.csv(str(directory), header=True, recursiveFileLookup=True), "title"
    )


def test_input_fingerprint_depends_on_rows_not_order_or_partitioning(spark):
    rows = [(1, 2, 3.0, None), (4, 5, 1.0, 6)]
    variants = [
        rows[:1],
        rows * 3,
        [(1, 2, 3.0, 0), rows[1]],
        [(None, 1, 3.0, 2), rows[1]],
        [],
    ]
    fingerprint = compute_input_fingerprint(make_df(spark, rows))
    assert (
        compute_input_fingerprint(make_df(spark, rows[::-1]).repartition(3))
        == fingerprint
    )
    assert all(
        compute_input_fingerprint(make_df(spark, variant)) != fingerprint
        for variant in variants
    )


def test_failed_commit_leaves_store_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(
        replace={"a": spark.range(1)}, append={"b": spark.range(1)}, batch=Batch("x", 0)
    )
    failing_df = spark.range(1).select(
        F.raise_error("stopped").cast("long").alias("id")
    )
    with pytest.raises(PySparkException, match="stopped"):
        store.commit(
            replace={"a": spark.range(5)}, append={"b": failing_df}, batch=Batch("x", 1)
        )
    assert (store.read("a").count(), store.read("b").count()) == (1, 1)
    assert store.has_applied(Batch("x", 0))
    assert not store.has_applied(Batch("x", 1))

    snapshot = store.pinned()
    store.commit(
        replace={"a": spark.range(5)}, append={"b": spark.range(2)}, batch=Batch("x", 1)
    )
    assert store.read("a").count() == 5
    assert to_multiset(store.read("b")) == Counter([(0,), (0,), (1,)])
    assert snapshot.read("a").count() == 1


def test_failed_check_aborts_commit(spark, tmp_path):
    def failing_check(pending_store):
        raise ValueError(f"saw {pending_store.read('a').count()} rows")

    store = Store(spark, str(tmp_path))
    with pytest.raises(ValueError, match="saw 3 rows"):
        store.commit(replace={"a": spark.range(3)}, check=failing_check)
    with pytest.raises(IncompleteOutputError):
        store.read("a")


def test_reading_table_with_missing_file_raises(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(replace={"a": spark.range(100)})
    next(Path(store.paths("a")[0]).glob("*.parquet")).unlink()
    with pytest.raises(IncompleteOutputError):
        store.read("a")


def test_cleanup_removes_only_tables_staged_within_context(spark):
    existing_df = stage(spark.range(3))
    with removing_staged_tables(spark):
        (file_uri,) = stage(existing_df.coalesce(1)).inputFiles()
        assert Path(urlparse(file_uri).path).exists()
    assert not Path(urlparse(file_uri).path).exists()
    assert existing_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=settings)

    assert (
        get_checkpoint_dir(make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_cluster_session({}))
