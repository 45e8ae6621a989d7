"""A Katz backoff language model with sharded counting, storage and scoring.

    p(w | h) = c*(h w) / c(h)           if the n-gram h w occurs in training
             = backoff(h) * p(w | h')   otherwise, where h' is h without its oldest word

c* is the Good-Turing discounted count, and backoff(h) normalizes p(. | h) to sum to one.
The discounted unigram mass is spread over out-of-vocabulary words, so each of those is at most
as likely as a word seen once. N-grams are not pruned. A text is tokenized into words, with A to Z
lowercased, followed by one boundary token.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelfit.llm.arrays import (
    factorize,
    fingerprint,
    flatten,
    numbers,
    lengths_to_offsets,
    segment_ids,
    find_runs,
    stable_argsort,
    sum_by_unique_key,
)
from reelfit.llm.ngram_tables import (
    COUNTED_SCHEMA,
    N_CLASSES,
    NGRAMS_SCHEMA,
    TABLE_SCHEMA,
    Discounts,
    ShardLayout,
    Shard,
    ShardIndex,
    Weighting,
    count_class,
    build_counted_shard,
    list_ngrams,
    pack_weights,
)
from reelfit.llm.shards import (
    CHUNKS_SCHEMA,
    MAX_HOT_KEYS,
    Shards,
    group_for_cogroup,
    iter_chunk_batches,
    records,
    get_records_per_shard,
    unpack,
)
from reelfit.llm.vocabulary import (
    BOUNDARY_ID,
    FrequencyClasses,
    Vocabulary,
    split_into_blocks,
)
from reelfit.llm.workspace import Workspace
from reelfit.operators.lookup import Lookup
from reelfit.operators.ranking import with_position
from reelfit.operators.sums import collect_aggregates

_RESPONSES_SCHEMA = f"{CHUNKS_SCHEMA}, is_term boolean"

# A context is a hot key if its count exceeds this fraction of the records per shard.
_HOT_SHARD_FRACTION = 0.125

# The largest shuffles run in this many sequential waves to reduce peak disk usage.
_TASK_WAVES = 2

# Log probabilities are summed in fixed point, so scores do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-32


@dataclass(frozen=True)
class Unigrams:
    """The unigram distribution, which any task can evaluate from token ids alone.

    The unknown id represents `n_unseen` out-of-vocabulary words, each with probability `unknown`.
    """

    frequencies: FrequencyClasses
    discounts: Discounts
    unknown: float
    n_unseen: float

    @classmethod
    def of(cls, frequencies: FrequencyClasses) -> "Unigrams":
        """Build the distribution by applying Good-Turing discounting to vocabulary counts."""
        count_of_counts = np.bincount(
            count_class(frequencies.counts), frequencies.n_ids, N_CLASSES
        )
        discounts = Discounts.good_turing(count_of_counts)
        n_tokens = frequencies.n_tokens
        if not n_tokens:
            return cls(frequencies, discounts, 1, 1)
        unseen_mass, (n1, n2) = (
            count_of_counts @ discounts.given_up,
            count_of_counts[1:3],
        )
        # Chao (1984) estimate, raised if needed so no unseen word is likelier than a singleton.
        chao_estimate = n1 * (n1 - 1) / (2 * n2 + 2)
        n_unseen = max(chao_estimate, unseen_mass / (1 - discounts.given_up[1]), 1)
        return cls(frequencies, discounts, unseen_mass / n_tokens / n_unseen, n_unseen)

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each token."""
        counts = self.frequencies.of(ids)
        known_probs = self.discounts.apply(counts) / max(self.frequencies.n_tokens, 1)
        return np.where(counts > 0, known_probs, self.unknown)


@dataclass(frozen=True)
class Order:
    """The n-grams with `depth` words of context, stored in `table` as one packed row per shard.

    `lanes` lists the shards skewed by a single frequent n-gram, and the number of tasks that each
    one's lookups are salted across.
    """

    depth: int
    table: DataFrame
    layout: ShardLayout
    weighting: Weighting
    lanes: Lookup

    def ngrams(self) -> DataFrame:
        """Unpack the table into word, context, count, probability and the context's `backoff`."""
        unpack_ngrams = partial(list_ngrams, weighting=self.weighting)
        return self.table.mapInArrow(unpack_ngrams, NGRAMS_SCHEMA)

    def waves(self, most: int) -> list["Order"]:
        """Split this order into waves, each serving a subset of the shards."""
        layouts = (
            replace(self.layout, shards=wave) for wave in self.layout.shards.waves(most)
        )
        return [replace(self, layout=layout) for layout in layouts]

    def serve(self, chunks: DataFrame, handler: Callable, schema: str) -> DataFrame:
        """Apply `handler(index, *columns)` to records partitioned by this order's layout."""
        weighting = self.weighting
        shards = self.layout.shards

        def serve_group(requests: pa.Table, shard_rows: pa.Table) -> pa.Table:
            if not len(requests):
                return pa.table({})
            index = ShardIndex(shard_rows, weighting)
            responses = (
                handler(index, *records(batch))
                for batch in iter_chunk_batches(requests)
            )
            return pa.Table.from_batches(chain.from_iterable(responses))

        def group_with_salt(df: DataFrame, salt_expr: str) -> GroupedData:
            return group_for_cogroup(
                self.lanes.join(df).withColumn("lane", F.expr(salt_expr)),
                "shard",
                "lane",
            )

        requests = group_with_salt(
            shards.route(chunks), "nvl2(n_lanes, crc32(data) % n_lanes, 0)"
        )
        table = group_with_salt(
            shards.select(self.table), "explode(sequence(0L, nvl(n_lanes, 1) - 1))"
        )
        return requests.cogroup(table).applyInArrow(serve_group, schema)


@dataclass(frozen=True)
class KatzModel:
    """A vocabulary and the n-gram tables of order two and up, all stored in the shared folder."""

    vocabulary: Vocabulary
    unigrams: Unigrams
    orders: tuple[Order, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of `docs` (doc_id, text), including rows with null or duplicate ids.

        The output columns are doc_id, `trained` (always false here), `n_tokens`, `n_known` (tokens
        seen in training), `score` (the text's log10 probability) and `base_score` (the same under
        an add-one smoothed unigram model). Texts are never truncated, and a null or empty text is
        scored as a single boundary token. Other columns are ignored. Empty input gives empty output.
        """
        with Workspace(docs.sparkSession) as workspace:
            blocks = split_into_blocks(workspace, docs, F.lit(False))
            return self._score(
                workspace, _encode_blocks(workspace, self.vocabulary, blocks)
            )

    def _score(self, workspace: Workspace, blocks: DataFrame) -> DataFrame:
        (n_tokens,) = collect_aggregates(
            blocks, "coalesce(sum(aggregate(lengths, 0L, (a, b) -> a + b)), 0)"
        )
        doc_shards = Shards.holding(blocks.sparkSession, n_tokens)
        depth = len(self.orders)

        def build_requests(layout: ShardLayout) -> DataFrame:
            return blocks.mapInArrow(
                partial(_emit_token_requests, layout=layout, depth=depth), CHUNKS_SCHEMA
            )

        text_stats = blocks.mapInArrow(
            partial(_compute_text_stats, frequencies=self.unigrams.frequencies),
            "row long, doc_id long, trained boolean, n_tokens long, n_known long, "
            "base_score double",
        )
        with doc_shards.spread_out(blocks.sparkSession):
            terms = self._evaluate(workspace, build_requests, depth, doc_shards)
            scores = doc_shards.gather(terms).applyInArrow(
                _sum_score_terms, "row long, score double"
            )
            return workspace.keep(text_stats.join(scores, "row").drop("row"))

    def _evaluate(
        self,
        workspace: Workspace,
        build_requests: Callable[[ShardLayout], DataFrame],
        depth: int,
        homes: Shards,
    ) -> DataFrame:
        """Compute the score terms of each text, backing off to lower orders for unseen n-grams."""
        order = self.orders[depth - 1]
        lower = self.orders[depth - 2].layout if depth > 1 else self.unigrams
        handler = partial(
            _back_off, discounts=order.weighting.discounts, lower=lower, homes=homes
        )
        waves = order.waves(_TASK_WAVES if depth == len(self.orders) else 1)
        responses = workspace.stage(
            *(
                wave.serve(build_requests(wave.layout), handler, _RESPONSES_SCHEMA)
                for wave in waves
            )
        )
        terms, unseen = (
            responses.filter(f"is_term = {x}").drop("is_term") for x in (True, False)
        )
        if depth == 1:
            return terms
        return terms.union(
            self._evaluate(workspace, lambda _: unseen, depth - 1, homes)
        )


def train_and_score(
    docs: DataFrame, trains: Column | None = None, order: int = 3
) -> tuple[KatzModel, DataFrame]:
    """Train a model on the `docs` where `trains` is true (default: all) and score every row.

    The scores match `KatzModel.score`, but the texts are read only once. Duplicate rows are each
    counted. With no training text, every token is out of vocabulary and every score is 0.
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of two or more.")
    with Workspace(docs.sparkSession) as workspace:
        blocks = split_into_blocks(
            workspace, docs, F.lit(True) if trains is None else trains
        )
        vocabulary = Vocabulary.learn(workspace, blocks)
        blocks = _encode_blocks(workspace, vocabulary, blocks)
        unigrams = Unigrams.of(vocabulary.frequencies)
        model = KatzModel(
            vocabulary, unigrams, _train_orders(workspace, blocks, unigrams, order)
        )
        return model, model._score(workspace, blocks)


def _encode_blocks(
    workspace: Workspace, vocabulary: Vocabulary, blocks: DataFrame
) -> DataFrame:
    """Encode blocks as token ids and add `first_row`, the row number of each block's first text."""
    sizes = blocks.selectExpr("block", "bigint(size(lengths)) AS n")
    offsets = with_position(sizes, [], ["block"], "n").selectExpr(
        "block", "position AS first_row"
    )
    encoded = workspace.stage(vocabulary.encode(blocks))
    indexed_blocks = Lookup.build(offsets, "block").join(encoded, "inner")
    workspace.discard(blocks)
    return indexed_blocks


def _train_orders(
    workspace: Workspace, blocks: DataFrame, unigrams: Unigrams, max_order: int
) -> tuple[Order, ...]:
    spark = blocks.sparkSession
    frequencies = unigrams.frequencies
    shards = Shards.holding(spark, frequencies.n_tokens)
    hot_threshold = int(_HOT_SHARD_FRACTION * get_records_per_shard(spark))
    hot_threshold = max(hot_threshold, frequencies.n_tokens // MAX_HOT_KEYS) + 1
    common_ids = np.arange(
        2 + frequencies.n_ids[2:][frequencies.counts[2:] > hot_threshold].sum()
    )
    hot_keys = fingerprint(common_ids)
    hot_counts = frequencies.of(common_ids)
    orders: list[Order] = []
    for depth in range(1, max_order):
        layout = ShardLayout(shards, hot_threshold, hot_keys, hot_counts)
        lower = orders[-1] if orders else unigrams
        with shards.spread_out(spark):
            counted = _count_order(workspace, blocks, layout, lower, len(common_ids))
        weighting = _weighting(counted)
        finalize = partial(_finalize_shards, weighting=weighting)
        table = workspace.keep(counted.mapInArrow(finalize, TABLE_SCHEMA))
        salt_counts = counted.selectExpr(
            "shard", f"n_tokens DIV {2 * get_records_per_shard(spark)} AS n_lanes"
        )
        skewed_shards = Lookup.build(salt_counts.filter("n_lanes > 1"), "shard")
        orders.append(Order(depth, table, layout, weighting, skewed_shards))
        # Frequent n-grams and the start-of-text context become the next order's hot keys.
        frequent = counted.select(F.inline("frequent")).toArrow()
        start_key = fingerprint(*np.full((depth + 1, 1), BOUNDARY_ID))
        hot_keys = np.append(start_key, numbers(frequent["key"]))
        hot_counts = np.append(frequencies.counts[BOUNDARY_ID], numbers(frequent["n"]))
        workspace.discard(counted)
    return tuple(orders)


def _count_order(
    workspace: Workspace,
    blocks: DataFrame,
    layout: ShardLayout,
    lower: Order | Unigrams,
    n_common: int,
) -> DataFrame:
    """Count the n-grams one order above `lower`, attaching each one's lower-order probability."""

    def partition_ngrams(depth: int, to: ShardLayout, to_depth: int) -> DataFrame:
        emit = partial(
            _emit_training_ngrams,
            depth=depth,
            to=to,
            to_depth=to_depth,
            n_common=n_common,
        )
        return blocks.mapInArrow(emit, CHUNKS_SCHEMA)

    def count(ngrams: GroupedData, lower_model: Discounts | Unigrams) -> DataFrame:
        return ngrams.applyInArrow(
            lambda chunks: _count_shard(chunks, layout, lower_model), COUNTED_SCHEMA
        )

    if isinstance(lower, Unigrams):
        return workspace.stage(
            count(layout.shards.gather(partition_ngrams(1, layout, 1)), lower)
        )
    add_lower_counts = partial(_with_lower_order_counts, to=layout)
    lower_requests = partition_ngrams(lower.depth + 1, lower.layout, lower.depth)
    ngrams = workspace.stage(
        lower.serve(lower_requests, add_lower_counts, CHUNKS_SCHEMA)
    )
    discounts = lower.weighting.discounts
    waves = layout.shards.waves(_TASK_WAVES)
    counted = workspace.stage(
        *(count(wave.gather(ngrams), discounts) for wave in waves)
    )
    workspace.discard(ngrams)
    return counted


def _weighting(counted: DataFrame) -> Weighting:
    """Aggregate the per-shard counts. Per-context results are collected only for hot contexts."""
    class_sums = (f"coalesce(sum(classes[{n}]), 0)" for n in range(N_CLASSES))
    discounts = Discounts.good_turing(
        np.array(collect_aggregates(counted, *class_sums))
    )
    discounted_mass = (
        F.sum(F.col("classes")[n]) * float(x) for n, x in enumerate(discounts.given_up)
    )
    backoff = sum(discounted_mass) / F.sum("total") / (1 - F.sum("lower"))
    hot_stats = (
        counted.select(F.inline("crowded")).groupBy("key").agg(F.sum("total"), backoff)
    )
    return Weighting(discounts, *map(np.asarray, hot_stats.toArrow().columns))


def _iter_block_ngrams(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[np.ndarray]]]:
    """Yield each block, its text lengths, and its token column plus `depth` lagged columns."""
    for batch in batches:
        for row in range(len(batch)):
            block = batch.slice(row, 1)
            (ids,), (lengths, _) = unpack(block["ids"][0]), flatten(block["lengths"])
            columns = [ids]
            for _ in range(depth):
                columns.append(np.roll(columns[-1], 1))
                columns[-1][lengths_to_offsets(lengths)[:-1]] = BOUNDARY_ID
            yield block, lengths, columns


def _emit_training_ngrams(
    batches: Iterator[pa.RecordBatch],
    depth: int,
    to: ShardLayout,
    to_depth: int,
    n_common: int,
) -> Iterator[pa.RecordBatch]:
    """Yield (word, context, count) records. Only common-word n-grams are worth pre-aggregating."""
    for block, lengths, columns in _iter_block_ngrams(batches, depth):
        is_training = np.repeat(flatten(block["trains"])[0], lengths)
        common_idx = np.flatnonzero(
            is_training & (reduce(np.maximum, columns) < n_common)
        )
        counts = is_training.astype(np.int64)
        unique_idx, sums = sum_by_unique_key(
            [column[common_idx] for column in columns], counts[common_idx]
        )
        counts[common_idx], counts[common_idx[unique_idx]] = 0, sums
        nonzero_idx = np.flatnonzero(counts > 0)
        yield to.deal(to_depth, *(column[nonzero_idx] for column in (*columns, counts)))


def _with_lower_order_counts(
    index: ShardIndex, *columns: np.ndarray, to: ShardLayout
) -> list[pa.RecordBatch]:
    """Append the count and context total of each n-gram with its oldest word dropped."""
    positions = index.find(*columns[:-2])
    # Sorting by position gives most columns runs of repeated values, which compress well.
    order = stable_argsort(positions)
    lower_counts = (
        index.counts[positions := positions[order]],
        index.totals[positions],
    )
    return [
        to.deal(len(columns) - 2, *(column[order] for column in columns), *lower_counts)
    ]


def _count_shard(
    chunks: pa.Table, layout: ShardLayout, lower: Discounts | Unigrams
) -> pa.Table:
    columns = records(chunks)
    word, *context, counts = columns if isinstance(lower, Unigrams) else columns[:-2]
    unique_idx, counts = sum_by_unique_key([*context, word], counts)
    ngram_columns = [column[unique_idx] for column in (word, *context)]
    if isinstance(lower, Unigrams):
        probabilities = lower.probabilities(ngram_columns[0])
    else:
        probabilities = (lower.apply(columns[-2]) / columns[-1])[unique_idx]
    counted = build_counted_shard(ngram_columns, counts, probabilities, layout)
    return pa.table({"shard": chunks["shard"][:1], **counted})


def _finalize_shards(
    batches: Iterator[pa.RecordBatch], weighting: Weighting
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            weights = pack_weights(Shard(row, weighting).backoff_weights())
            yield row.select(["shard", "grams", "counts"]).append_column(
                "weights", [weights]
            )


def _emit_token_requests(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield a (word, context, text row number) record for every token."""
    for block, lengths, columns in _iter_block_ngrams(batches, depth):
        yield layout.deal(
            depth, *columns, block["first_row"][0].as_py() + segment_ids(lengths)
        )


def _back_off(
    index: ShardIndex,
    *columns: np.ndarray,
    discounts: Discounts,
    lower: ShardLayout | Unigrams,
    homes: Shards,
) -> Iterator[pa.RecordBatch]:
    """Run one backoff step, yielding score terms and lower-order requests for unseen n-grams."""
    word, *context, row = columns
    positions = index.find(word, *context)
    unseen = np.flatnonzero(positions < 0)
    factors = np.append(discounts.apply(index.counts) / index.totals, 0)[positions]
    factors[unseen] = index.backoffs(*(column[unseen] for column in context))
    if isinstance(lower, Unigrams):
        factors[unseen] *= lower.probabilities(word[unseen])
    else:
        lower_columns = (column[unseen] for column in (word, *context[:-1], row))
        yield _with_term_flag(
            lower.deal(len(context) - 1, *lower_columns), is_term=False
        )
    # A text's tokens arrive contiguously, so summing each run gives one term per text.
    run_starts, _ = find_runs(row)
    terms = np.add.reduceat(
        np.rint(-np.log10(factors) / _FIXED_POINT_UNIT).astype(np.int64), run_starts
    )
    row, magnitudes, increases_score = (
        row[run_starts],
        np.abs(terms),
        (terms < 0).astype(np.int64),
    )
    yield _with_term_flag(
        homes.deal(row % homes.count, row, magnitudes, increases_score), is_term=True
    )


def _with_term_flag(chunks: pa.RecordBatch, is_term: bool) -> pa.RecordBatch:
    return chunks.append_column("is_term", pa.repeat(is_term, len(chunks)))


def _sum_score_terms(chunks: pa.Table) -> pa.Table:
    row, magnitudes, increases_score = records(chunks)
    codes, unique_rows = factorize(row)
    sums = np.zeros(len(unique_rows), np.int64)
    np.add.at(sums, codes, np.where(increases_score, magnitudes, -magnitudes))
    return pa.table({"row": unique_rows, "score": sums * _FIXED_POINT_UNIT})


def _compute_text_stats(
    batches: Iterator[pa.RecordBatch], frequencies: FrequencyClasses
) -> Iterator[pa.RecordBatch]:
    smoothed_total = frequencies.n_tokens + frequencies.n_distinct + 1
    for block, lengths, (ids,) in _iter_block_ngrams(batches, 0):
        log_probs = np.log10((frequencies.of(ids) + 1) / smoothed_total)
        yield pa.record_batch(
            {
                "row": block["first_row"][0].as_py() + np.arange(len(lengths)),
                "doc_id": block["doc_ids"].flatten(),
                "trained": block["trains"].flatten(),
                "n_tokens": lengths,
                "n_known": block["n_known"].flatten(),
                "base_score": np.bincount(segment_ids(lengths), log_probs),
            }
        )
