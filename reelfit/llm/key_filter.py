"""A Bloom filter in pure Spark SQL that keeps non-matching rows out of a join's shuffle.

When a table is too large to broadcast, its join keys go into a split-block Bloom filter (Putze,
Sanders and Singler, 2007), which is small enough: each key sets one bit in each of the eight masks
of one slot. The filter has few false positives and no false negatives, so join results stay exact.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup
from reelfit.sources.scratch import checkpoint

# This load gives a false positive rate of about 1 in 5,000.
_KEYS_PER_SLOT = 24

# Caps the masks at 32 MB. The false positive rate is 1% at 25M keys and one third at 64M.
MAX_SLOTS = 500_000
_MAX_FILTER_KEYS = 128 * MAX_SLOTS

# Offsets of the eight 6-bit fields in a key's hash that select the bit to set in each mask.
_HASH_BIT_OFFSETS = range(16, 64, 6)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter stored as a table of `slots`, with the join `condition` that probes it."""

    slots: DataFrame
    condition: list[Column]

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int) -> "KeyFilter":
        """Build a filter from the rows of `keys`, sized for about `n_keys` distinct keys."""
        key_hash = F.xxhash64(
            *(F.col(key.name).try_cast(key.dataType) for key in keys.schema)
        )
        slot = F.pmod(key_hash, F.lit(min(n_keys // _KEYS_PER_SLOT + 1, MAX_SLOTS)))
        bits = {
            f"_mask_{offset}": _bit_mask(F.shiftright(key_hash, offset).bitwiseAND(63))
            for offset in _HASH_BIT_OFFSETS
        }
        masks = (F.bit_or(bit).alias(name) for name, bit in bits.items())
        slots = checkpoint(keys.groupBy(slot.alias("_slot")).agg(*masks))
        bit_checks = (slots[name].bitwiseAND(bit) != 0 for name, bit in bits.items())
        return cls(slots, [slots["_slot"] == slot, *bit_checks])

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, without shuffling them."""
        return df.join(F.broadcast(self.slots), self.condition, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(F.broadcast(self.slots), self.condition, "left_anti")


def join_with_key_filter(
    lookup: Lookup, docs: DataFrame, how: str = "left"
) -> DataFrame:
    """Join like `lookup.join`, but avoid shuffling documents that the Bloom filter rules out.

    Intended for joins where most documents have no match. If `lookup` has enough keys to saturate
    the filter, all documents are shuffled.
    """
    if lookup.is_small or lookup.n_rows > _MAX_FILTER_KEYS:
        return lookup.join(docs, how)
    key_filter = KeyFilter.of(lookup.table.select(*lookup.keys), lookup.n_rows)
    joined = lookup.join(key_filter.passed(docs), how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(key_filter.stopped(docs), allowMissingColumns=True)


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
