"""Tests for batch job output, idempotency and recovery after interruption."""

import csv
import re
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelfit.cli import main
from reelfit.jobs.ingest import load_movies, load_ratings
from reelfit.jobs.merge import Catalogue, CurrentRatings
from reelfit.jobs.promotion import run_weekly_promotion
from reelfit.jobs.refresh import catch_up, refresh_model, initialize_model
from reelfit.jobs.serving import load_model, save_model, score_requests
from reelfit.models.effects import fit_baseline
from reelfit.operators.merging import MergedTable
from reelfit.operators.sums import add_up
from reelfit.plans import end_to_end_sql, loading_sql
from reelfit.sources.folders import IncompleteOutputError
from reelfit.sources.origins import ChangedInputError
from reelfit.sources.store import Batch, Store
from reelfit.sources.tables import SCHEMAS, read_rated, read_table
from reelfit.sources.text_files import read_text_files
from tests.support import (
    Stopped,
    assert_same_rows,
    to_multiset,
    make_df,
    recorded_plans,
    run_duckdb_query,
    stopping,
)


def read_published_rows(spark, output_dir):
    (results_dir,) = Store(spark, f"{output_dir}/results").paths("results")
    (csv_path,) = Path(results_dir).glob("*.csv")
    return list(csv.DictReader(csv_path.read_text().splitlines()))


def test_file_ingestion_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a.dat").write_text("1::2::3.5::4\n1::2::3.5::4\nnonsense\n")
    load_ratings(read_text_files(spark, str(input_dir)), output_dir)
    (input_dir / "b.dat").write_bytes(b"1::2::3.5::4\r\n\r\n")
    lines_df = load_ratings(read_text_files(spark, str(input_dir)), output_dir)
    assert to_multiset(lines_df, "status", "rating") == {
        ("ok", 3.5): 3,
        ("field_count", None): 1,
        ("blank", None): 1,
    }
    assert len(to_multiset(lines_df, "line_id")) == 5
    quarantine_df = Store(spark, output_dir).read("quarantine")
    quarantined_lines = to_multiset(
        quarantine_df.withColumn("file", F.substring("file_name", -5, 5)),
        "file",
        "raw_line",
    )
    assert quarantined_lines == Counter([("a.dat", "nonsense"), ("b.dat", "")])
    (input_dir / "b.dat").write_text("9::9::1::4\n")
    with pytest.raises(ChangedInputError, match="b.dat"):
        load_ratings(read_text_files(spark, str(input_dir)), output_dir)


def test_movies_with_invalid_id_are_quarantined(spark, tmp_path):
    (tmp_path / "m.dat").write_text("1e1::A::B::C\nx::D\n")
    load_movies(read_text_files(spark, str(tmp_path / "m.dat")), str(tmp_path / "out"))
    store = Store(spark, str(tmp_path / "out"))
    assert to_multiset(store.read("loaded"), "item_id", "title", "genres") == {
        (10, "A", "B::C"): 1
    }
    assert to_multiset(store.read("quarantine"), "raw_line", "status") == {
        ("x::D", "bad_id"): 1
    }
    (tmp_path / "a.dat").write_text("2::E\n")
    lines_df = load_movies(
        read_text_files(spark, f"{tmp_path}/*.dat"), str(tmp_path / "out")
    )
    assert len(to_multiset(lines_df, "line_id")) == lines_df.count() == 3


def test_candidate_is_promoted_only_if_it_outperforms_live_model(spark, tmp_path):
    # With a single user and movie, every model predicts the mean of its training rows.
    ratings_by_week = {1: [1.0, 1.0], 8: [5.0, 5.0], 15: [1.0], 22: [4.0]}
    rows = [
        (
            10 * day + i,
            1,
            1,
            "rate",
            stars,
            0,
            datetime(2024, 1, day + 6 * i, 23, tzinfo=UTC),
        )
        for day, ratings in ratings_by_week.items()
        for i, stars in enumerate(ratings)
    ]
    empty_df = make_df(spark, [])
    events_df = make_df(spark, rows * 2, SCHEMAS["rating_events"])
    run_weekly_promotion(
        empty_df, empty_df, events_df.filter("event_id < 200"), str(tmp_path)
    )
    with stopping(tmp_path), pytest.raises(Stopped):
        run_weekly_promotion(empty_df, empty_df, events_df, str(tmp_path))
    assert load_model(spark, str(tmp_path)).mu == 1
    decisions = sorted(
        run_weekly_promotion(empty_df, empty_df, events_df, str(tmp_path)).collect()
    )
    first_promotion_week = date(2024, 1, 8)
    assert [(row.week_start.day, *row[1:]) for row in decisions] == [
        (1, 0, 2, None, None, None, None, False),
        (8, 2, 2, 0, 4, None, None, True),
        (15, 4, 1, 0, 2, first_promotion_week, 0, False),
        (22, 5, 1, 0, pytest.approx(1.4), first_promotion_week, 3, True),
    ]
    assert load_model(spark, str(tmp_path)).mu == 2.6
    assert load_model(spark, f"{tmp_path}/candidates/2024-01-15").mu == 3


def make_daily_events(spark, days, stars=4.0):
    rows = [
        (day, 1, 1, "rate", stars, 0, datetime(2024, 1, day, tzinfo=UTC))
        for day in days
    ]
    return make_df(spark, rows, SCHEMAS["rating_events"])


def test_promotion_rejects_changed_input_for_processed_weeks(spark, tmp_path):
    history_df, changed_history_df = (
        make_df(spark, [(1, 1, stars, 0)] * n) for stars, n in ((1.0, 100), (5.0, 300))
    )
    model_dir = str(tmp_path)
    events_df = make_daily_events(spark, range(8, 17))
    first_run_df = run_weekly_promotion(
        history_df, history_df, events_df, model_dir, as_of=date(2024, 1, 21)
    )
    assert to_multiset(first_run_df, "n_train", "n_scored") == {(100, 7): 1}
    changed_inputs = [
        (changed_history_df, history_df, events_df),
        (history_df, changed_history_df, events_df),
        (history_df, history_df, make_daily_events(spark, range(9, 17))),
        (history_df, history_df, make_daily_events(spark, range(7, 17))),
        (history_df, history_df, make_daily_events(spark, range(8, 17), stars=3.0)),
        (history_df, history_df, events_df.limit(0)),
    ]
    for inputs in changed_inputs:
        with pytest.raises(ChangedInputError):
            run_weekly_promotion(*inputs, model_dir)
    extended_events_df = make_daily_events(spark, [*range(8, 23), 8]).repartition(3)
    second_run_df = run_weekly_promotion(
        history_df, history_df, extended_events_df, model_dir, as_of=date(2024, 1, 22)
    )
    assert to_multiset(second_run_df, "n_train", "n_scored") == {
        (100, 7): 1,
        (107, 7): 1,
    }


def test_model_refresh_rejects_changed_input(spark, tmp_path):
    history_df, changed_history_df = (
        make_df(spark, [(1, 1, stars, 0)] * n) for stars, n in ((1.0, 6), (5.0, 300))
    )
    model_dir = str(tmp_path)
    events_df = make_daily_events(spark, [1])
    catch_up(history_df, events_df, model_dir)
    changed_events_df = make_daily_events(spark, [1], stars=2.0)
    for inputs in [
        (changed_history_df, events_df),
        (history_df, events_df.limit(0)),
        (history_df, changed_events_df),
    ]:
        with pytest.raises(ChangedInputError):
            catch_up(*inputs, model_dir)
    with pytest.raises(ChangedInputError):
        initialize_model(history_df, model_dir, lam=1)
    catch_up(
        history_df.repartition(2), make_daily_events(spark, [1, 1, 2, 3]), model_dir
    )
    assert load_model(spark, model_dir).mu == 2


def test_model_is_published_atomically(spark, odd_dir, tmp_path):
    train_df = read_rated(spark, odd_dir)
    model_dir = str(tmp_path / "model")
    old_model = fit_baseline(train_df, 1.0)
    new_model = fit_baseline(train_df, 2.0)
    with pytest.raises(IncompleteOutputError):
        load_model(spark, model_dir)
    save_model(old_model, model_dir)
    with stopping(model_dir), pytest.raises(Stopped):
        save_model(new_model, model_dir)
    assert_same_rows(load_model(spark, model_dir).listing(), old_model.listing())
    save_model(new_model, model_dir)
    assert_same_rows(load_model(spark, model_dir).listing(), new_model.listing())

    requests_df = read_table(spark, odd_dir, "score_requests")
    for _ in range(2):
        scores_df = score_requests(requests_df, model_dir, str(tmp_path / "scores"))
        assert scores_df.count() == requests_df.count()
    next(
        Path(Store(spark, model_dir).paths("user_effects")[0]).glob("*.parquet")
    ).unlink()
    with pytest.raises(IncompleteOutputError):
        score_requests(requests_df, model_dir, str(tmp_path / "scores"))


def test_model_refresh_handles_overlapping_replayed_and_interrupted_batches(
    spark, odd_dir, tmp_path
):
    model_dir = str(tmp_path)
    events_df = read_table(spark, odd_dir, "rating_events")
    initialize_model(read_rated(spark, odd_dir), model_dir, n_buckets=8)
    refresh_model(events_df.filter("event_id > 6000"), model_dir)
    with recorded_plans(spark) as plans:
        refresh_model(events_df.filter("item_id = 1"), model_dir)
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+ = \d", "".join(plans))
    with stopping(model_dir), pytest.raises(Stopped):
        refresh_model(events_df.filter("event_id < 7000"), model_dir)
    initialize_model(read_rated(spark, odd_dir), model_dir)
    for _ in range(2):
        refresh_model(events_df.filter("event_id < 7000"), model_dir)
    expected = run_duckdb_query(odd_dir, end_to_end_sql.REFRESH_MODEL_INCREMENTALLY)
    assert_same_rows(load_model(spark, model_dir).listing(), expected)


def test_rating_event_merge_is_order_independent(spark, odd_dir, tmp_path):
    table = CurrentRatings(spark, str(tmp_path))
    events_df = read_table(spark, odd_dir, "rating_events")
    table.apply(events_df.filter("kind = 'retract'"))
    table.load(read_table(spark, odd_dir, "ratings"))
    rows_before_failure = to_multiset(table.read())
    with stopping(tmp_path), pytest.raises(Stopped):
        table.apply(events_df)
    assert to_multiset(table.read()) == rows_before_failure
    for _ in range(2):
        table.apply(events_df.filter("kind != 'retract'"))
    table.load(read_table(spark, odd_dir, "ratings"))
    with pytest.raises(ChangedInputError):
        table.load(read_table(spark, odd_dir, "test_ratings"))
    assert_same_rows(
        table.read(), run_duckdb_query(odd_dir, loading_sql.MERGE_RATING_EVENTS)
    )


def test_catalogue_merge_is_order_independent(spark, odd_dir, tmp_path):
    table = Catalogue(spark, str(tmp_path))
    changes_df = read_table(spark, odd_dir, "movie_changes")
    table.load(read_table(spark, odd_dir, "movies"))
    for batch_df in (changes_df, changes_df.filter("kind = 'upsert'"), changes_df):
        table.apply(batch_df)
    with pytest.raises(ChangedInputError):
        table.load(
            read_table(spark, odd_dir, "movies").withColumn("title", F.lit("Other"))
        )
    assert_same_rows(
        table.read(),
        run_duckdb_query(odd_dir, loading_sql.MERGE_MOVIE_CHANGES).drop("status"),
    )


@pytest.mark.parametrize("n_keys", [2, 100_000])
def test_merged_table_compacts_and_applies_batches_exactly_once(
    spark, tmp_path, n_keys
):
    table = MergedTable(
        Store(spark, str(tmp_path)), "counts", ["key"], add_up, most_parts=3
    )
    table.apply(spark.range(n_keys).selectExpr("int(id) AS key", "0L AS n"))
    (first_part_path,) = table.store.paths("counts")
    for batch_id in [0, 1, 1, 2, 3, 4, 2, 5]:
        changes_df = make_df(spark, [(None, 1), (batch_id % 2, 1)], "key int, n bigint")
        table.apply(changes_df, Batch("test", batch_id))
        assert len(table.store.paths("counts")) <= 3
    assert table.read().count() == n_keys + 1
    assert dict(table.read().filter("n > 0").collect()) == {None: 6, 0: 3, 1: 3}
    assert (first_part_path in table.store.paths("counts")) == (n_keys > 2)


def test_cli_runs_jobs_and_queries(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert "item_effects: Each movie's" in capsys.readouterr().out
    main(["load-ratings", f"{odd_dir}/rating_lines.parquet", str(tmp_path / "loaded")])
    assert "bad_number" in capsys.readouterr().out
    main(["query", "model_mean", odd_dir, str(tmp_path / "report")])
    assert Store(spark, str(tmp_path / "report")).read("model_mean").count() == 1
    with pytest.raises(SystemExit):
        main(["leaderboard", str(tmp_path / "nothing"), str(tmp_path / "results")])
    assert "no complete release" in capsys.readouterr().err


def test_cli_rejects_directory_without_input_files(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["study", str(tmp_path), str(tmp_path / "out")])
    assert "no input files" in capsys.readouterr().err
