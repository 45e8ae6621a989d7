"""Find obsolete data in an output directory. Deletion is left to the directory's owner."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from reelfit.sources.folders import Folder
from reelfit.sources.store import Store

_PART_NAME_PATTERN = re.compile(r"(\d{8})-[0-9a-f]{8}")


def find_superseded_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the `path` and `n_bytes` of data under `output_dir` that is no longer referenced.

    This covers replaced CSV splits and table parts that were replaced, compacted or orphaned by an
    interrupted job. Parts newer than all active parts are skipped, as a write may be in progress.
    Readers that started before a part was replaced may still be using it.
    """
    return spark.createDataFrame(
        list(_iter_superseded_paths(spark, output_dir)), "path string, n_bytes bigint"
    )


def _iter_superseded_paths(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    folder = Folder(spark, path)
    store = Store(spark, path).pinned()
    for name in folder.subfolders():
        subfolder = Folder(spark, f"{folder.path}/{name}")
        if active_parts := [part.rpartition("/")[2] for part in store.paths(name)]:
            latest_version = _PART_NAME_PATTERN.fullmatch(active_parts[-1])[1]
            matches = filter(
                None, map(_PART_NAME_PATTERN.fullmatch, subfolder.subfolders())
            )
            superseded = [
                m[0]
                for m in matches
                if m[1] <= latest_version and m[0] not in active_parts
            ]
        elif name == "_replaced":
            superseded = subfolder.subfolders()
        else:
            yield from _iter_superseded_paths(spark, subfolder.path)
            continue
        yield from (
            (f"{subfolder.path}/{part}", subfolder.size(part)) for part in superseded
        )
