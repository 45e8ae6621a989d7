"""Tests that streams match batch results regardless of batching, ordering, restarts or replays."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelfit.plans import all_queries, live_sql
from reelfit.sources.origins import ChangedInputError
from reelfit.sources.tables import MOVIES_SCHEMA, SCHEMAS, stream_table
from reelfit.sources.text_files import stream_text_files
from reelfit.streaming.effects import LiveItemEffects
from reelfit.streaming.outcomes import RequestOutcomes
from reelfit.streaming.sessions import RatingSessions
from reelfit.streaming.tables import RatingIngest
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    to_multiset,
    make_df,
    recorded_plans,
    run_duckdb_query,
    stopping,
)

STREAM_TABLES = ("rating_events", "score_requests", "rating_lines")


def append_input_file(data_dir: Path, table: str, rows: list) -> None:
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), table_dir / file_name)


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name.startswith("stream_")]
)
def test_stream_resumes_without_data_loss_or_duplicates(spark, odd_dir, tmp_path, name):
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    for table in ("ratings", "movies"):
        append_input_file(data_dir, table, tables[table])
    for table in STREAM_TABLES:
        random.Random(1).shuffle(tables[table])

    def append_batch_and_run(batch_index):
        for table in STREAM_TABLES:
            append_input_file(data_dir, table, tables[table][batch_index::3])
        return all_queries()[name](spark, str(data_dir), str(tmp_path / "job"))

    # The first batch commits to the store but not to Spark; the second is written but uncommitted.
    for batch_index, published in enumerate([True, False]):
        injected_failure = stopping(tmp_path / "job" / "tables", published)
        with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            append_batch_and_run(batch_index)
    assert_same_rows(
        append_batch_and_run(2),
        run_duckdb_query(odd_dir, getattr(live_sql, name.upper())),
    )


def test_job_returns_result_before_any_input_arrives(spark, tmp_path):
    (tmp_path / "rating_events.parquet").mkdir()
    job = LiveItemEffects(
        spark, str(tmp_path / "job"), make_df(spark, [(1, 7, 4.0, 0)])
    )
    effects_df = job.catch_up(stream_table(spark, str(tmp_path), "rating_events"))
    assert to_multiset(effects_df) == {(7, 1, 0, 0.0, 4.0): 1}


def test_restart_reuses_stored_history_and_rejects_changed_input(spark, tmp_path):
    LiveItemEffects(spark, str(tmp_path), make_df(spark, [(1, 7, 4.0, 0)]))
    with pytest.raises(ChangedInputError):
        LiveItemEffects(spark, str(tmp_path), make_df(spark, [(1, 7, 1.0, 0)]))
    assert LiveItemEffects(spark, str(tmp_path), None).frozen.mu == 4


def test_watermark_bounds_state_and_still_deduplicates(spark, tmp_path):
    job = LiveItemEffects(
        spark, str(tmp_path / "job"), make_df(spark, []), horizon="2 days"
    )
    job.thins_copies = True

    def ingest_and_count_state_rows(*days):
        events = [(day, 1, 7, "rate", 4.0, 0, day * 86_400_000_000) for day in days]
        append_input_file(tmp_path, "rating_events", events)
        query = job.start(stream_table(spark, str(tmp_path), "rating_events"))
        query.awaitTermination()
        return max(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    assert ingest_and_count_state_rows(*range(1, 101)) <= 5
    assert ingest_and_count_state_rows(1, 100, 101) <= 5
    assert to_multiset(job.result(), "n") == {(101,): 1}
    assert sum(job.too_late.values()) == 1


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = RatingSessions(spark, str(tmp_path / "job"))

    def ingest_and_get_sessions(*timestamps):
        append_input_file(
            tmp_path,
            "rating_events",
            [(ts, 1, 7, "rate", 4.0, ts, 0) for ts in timestamps],
        )
        sessions_df = job.catch_up(stream_table(spark, str(tmp_path), "rating_events"))
        return set(to_multiset(sessions_df, "first_ts", "last_ts", "n_items"))

    assert ingest_and_get_sessions(100, 3700, 5501) == {
        (100, 100, 1),
        (3700, 3700, 1),
        (5501, 5501, 1),
    }
    with recorded_plans(spark) as plans:
        assert ingest_and_get_sessions(1900) == {(100, 3700, 1), (5501, 5501, 1)}
    assert len(re.findall(r"PartitionFilters: \[[^]]*day#\w+ >= ", "".join(plans))) == 2
    changes_df = job.store.read("sessions", parts=slice(1, None))
    assert set(to_multiset(changes_df, "first_ts", "n")) == {
        (100, -1),
        (3700, -1),
        (100, 3),
    }


def test_rating_batch_prunes_request_partitions_to_adjacent_days(spark, tmp_path):
    job = RequestOutcomes(spark, str(tmp_path / "job"))
    day_seconds = 86_400
    append_input_file(
        tmp_path,
        "score_requests",
        [(n, 1, 7, n * day_seconds + 100) for n in range(10)],
    )
    for events in ([], [(1, 1, 7, "rate", 4.0, 6 * day_seconds + 50, 0)]):
        append_input_file(tmp_path, "rating_events", events)
        with recorded_plans(spark) as plans:
            streams = (
                stream_table(spark, str(tmp_path), name)
                for name in STREAM_TABLES[1::-1]
            )
            outcomes_df = job.catch_up(*streams)
    assert re.search(r"PartitionFilters: \[day#\w+ IN \(5,6,7\)", "".join(plans))
    assert to_multiset(outcomes_df.dropna(), "request_id", "wait_seconds") == {
        (5, day_seconds - 50): 1
    }


def test_text_files_are_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = RatingIngest(
        spark, str(tmp_path / "job"), make_df(spark, [(2, "", "Drama")], MOVIES_SCHEMA)
    )
    for name in ("a.dat", "b.dat"):
        (input_dir / name).write_text("1::2::3::4\nnonsense\n")
        loaded_df = job.catch_up(stream_text_files(spark, str(input_dir)))
    assert to_multiset(loaded_df, "item_id", "genres") == {(2, "Drama"): 2}
    quarantined_rows = job.store.read("quarantine").collect()
    assert sorted(Path(row.file_name).name for row in quarantined_rows) == [
        "a.dat",
        "b.dat",
    ]


def test_many_batches_are_compacted_and_keep_unique_ids(spark, tmp_path):
    for i in range(18):
        (tmp_path / f"{i}.dat").write_text("1::2::3::4\n" * 2)
    job = RatingIngest(spark, str(tmp_path / "_job"), make_df(spark, [], MOVIES_SCHEMA))
    loaded_df = job.catch_up(
        stream_text_files(spark, f"{tmp_path}/*.dat", files_per_batch=1)
    )
    assert len(to_multiset(loaded_df, "line_id")) == loaded_df.count() == 36
    assert len(job.store.paths("loaded")) < 8
