"""Incremental ingestion of deliveries into typed tables.

The output directory has three tables: `loaded` (valid rows), `quarantine` (invalid lines with their
file name, raw text and status) and `files` (names and checksums of ingested files). Reloading a
file is a no-op, but different content under an ingested file name raises `ChangedInputError`. Lines
without ids are assigned ids that continue from the maximum id of previous loads.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfit.operators.lookup import Lookup
from reelfit.operators.merging import MergedTable, apply_atomically
from reelfit.operators.parsing import parse_movie_lines, parse_rating_lines
from reelfit.operators.sums import checksum_exprs, sum_by_key
from reelfit.sources.archives import unpack_archives
from reelfit.sources.origins import ChangedInputError
from reelfit.sources.store import Store
from reelfit.sources.tables import LINES_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA
from reelfit.sources.text_files import next_line_id, with_line_ids

LOADED_RATINGS_SCHEMA = f"line_id bigint, file_name string, {RATINGS_SCHEMA}"
LOADED_MOVIES_SCHEMA = f"line_id bigint, file_name string, {MOVIES_SCHEMA}"
QUARANTINE_SCHEMA = f"{LINES_SCHEMA}, status string"


def unpack_deliveries(archives: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the `lines` of all valid archives, and record the rest in `unreadable`."""
    store = Store(archives.sparkSession, output_dir)
    lines, unreadable, _ = unpack_archives(archives)
    store.commit(replace={"lines": lines, "unreadable": unreadable})
    return store.read("lines")


def load_ratings(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load rating lines from new files and return all lines in `output_dir` with their status."""
    return _load_new_files(lines, output_dir, parse_rating_lines, LOADED_RATINGS_SCHEMA)


def load_movies(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load movie lines from new files and return all lines in `output_dir` with their status."""
    return _load_new_files(lines, output_dir, parse_movie_lines, LOADED_MOVIES_SCHEMA)


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation, in the quarantine schema."""
    return parsed.filter("status != 'ok'").to(StructType.fromDDL(QUARANTINE_SCHEMA))


def _load_new_files(
    lines: DataFrame,
    output_dir: str,
    parse: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    store = Store(lines.sparkSession, output_dir)
    if store.has("files"):
        loaded_files = Lookup.of(store.read("files"), "file_name")
        if (
            changed_file := _compute_file_checksums(
                loaded_files.join(lines, "left_semi")
            )
            .subtract(loaded_files.table)
            .first()
        ):
            raise ChangedInputError(f"other lines of {changed_file.file_name}")
        lines = loaded_files.join(lines, "left_anti")
    first_id = store.details().get("next_line_id", 0)
    lines = with_line_ids(lines, first_id)
    parsed = parse(lines)
    changes = {
        MergedTable(store, "loaded"): parsed.filter("status = 'ok'").to(
            StructType.fromDDL(schema)
        ),
        MergedTable(store, "quarantine"): get_quarantined_lines(parsed),
        MergedTable(store, "files"): _compute_file_checksums(lines),
    }
    apply_atomically(changes, details={"next_line_id": next_line_id(lines, first_id)})
    loaded = store.read("loaded", schema).withColumn("status", F.lit("ok"))
    quarantined = parse(store.read("quarantine", QUARANTINE_SCHEMA).drop("status"))
    return loaded.unionByName(quarantined.drop("raw_line"))


def _compute_file_checksums(lines: DataFrame) -> DataFrame:
    return sum_by_key(lines, ["file_name"], checksum_exprs(["raw_line"]))
