"""Input fingerprints, stored with a job's output, that distinguish a restart from changed input."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from reelfit.operators.sums import checksum
from reelfit.session import run_concurrently
from reelfit.sources.store import Store


class ChangedInputError(RuntimeError):
    """Raised when a job tries to resume from state that was produced from different input."""

    def __init__(self, description: str) -> None:
        super().__init__(
            f"The output was made from {description}. Restore that, or use a new folder."
        )


def compute_input_fingerprint(*inputs: DataFrame, **settings: Any) -> dict[str, Any]:
    """Return commit `details` that fingerprint the input data and settings of a run.

    The inputs are scanned to compute checksums, since file names and modification times do not
    identify a DataFrame's contents.
    """
    checksums = run_concurrently(
        inputs[0].sparkSession, *(partial(checksum, df) for df in inputs)
    )
    return {"inputs": checksums, **settings}


def require_matching_fingerprint(
    store: Store, fingerprint: Mapping[str, Any], mismatch_description: str
) -> None:
    """Raise `ChangedInputError` unless `store` was committed with this `fingerprint`."""
    if not fingerprint.items() <= store.details().items():
        raise ChangedInputError(mismatch_description)
