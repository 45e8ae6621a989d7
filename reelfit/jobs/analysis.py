"""Jobs that run the model study on saved splits, zipped deliveries or raw lines.

Each job publishes its results under `output/results` as a single CSV file rounded to significant
figures, and returns them at full precision.
"""

from functools import partial

from pyspark.sql import DataFrame

from reelfit.jobs.prepare import prepare_deliveries, prepare_lines
from reelfit.models.study import for_display, leaderboard, winning_model_summary
from reelfit.operators.splitting import DEFAULT_SEED
from reelfit.session import run_concurrently
from reelfit.sources.csv_splits import Splits, csv_format
from reelfit.sources.scratch import checkpoint, stage
from reelfit.sources.store import Store
from reelfit.sources.tables import filter_rated


def analyse_splits(splits: Splits, output_dir: str) -> DataFrame:
    """Fit, tune and rank all twelve models on enriched splits, as returned by `load_splits`."""
    columns = ("user_id", "item_id", "rating", "genres", "rating_year")
    # Fitting scans the data several times, so stage it to parse the CSV only once.
    staging_tasks = (partial(stage, filter_rated(df).select(*columns)) for df in splits)
    staged_splits = Splits(*run_concurrently(splits.train.sparkSession, *staging_tasks))
    return _publish_results(leaderboard(staged_splits), output_dir)


def analyse_deliveries(
    archives: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run the full study: prepare splits from zipped deliveries, then rank all twelve models."""
    splits = Splits.from_labelled(prepare_deliveries(archives, output_dir, seed))
    return _publish_results(leaderboard(splits), output_dir)


def verify_winning_model(
    lines: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the winning model's summary from raw rating lines, using reproducible splits."""
    splits = Splits.from_labelled(prepare_lines(lines, output_dir, seed))
    return _publish_results(winning_model_summary(splits), output_dir)


def _publish_results(results: DataFrame, output_dir: str) -> DataFrame:
    results = checkpoint(results)
    store = Store(results.sparkSession, f"{output_dir}/results", csv_format())
    store.commit(replace={"results": for_display(results)})
    return results.orderBy("step")
