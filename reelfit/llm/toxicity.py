"""A toxicity classifier trained with weak supervision (Ratner et al., VLDB 2018).

1. Labeling functions vote on each text: lexicons, regexes, and lexicons induced from any labels.
2. A generative `LabelModel` estimates their accuracies and dependencies from the votes on the
   whole corpus, and assigns each text a posterior label.
3. A logistic regression over passage terms is trained on those posterior labels. It generalizes to
   terms that no labeling function covers, and is the only model used to score new texts.

A text is scored by its most toxic passage, so surrounding benign text does not mask abuse.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.arrays import (
    to_list_array,
    fingerprint,
    flatten,
    numbers,
    lengths_to_offsets,
    segment_ids,
)
from reelfit.llm.corpus import build_label_lookup
from reelfit.llm.label_model import LabelModel
from reelfit.llm.logistic import Examples, fit_logistic, sigmoid
from reelfit.llm.terms import Terms, TermSet, select_informative_terms
from reelfit.llm.words import (
    LARGE_BATCH_BYTES,
    Words,
    per_text,
    phrase_fingerprints,
    split_batches,
)
from reelfit.llm.workspace import Workspace
from reelfit.operators.lookup import Lookup
from reelfit.operators.sums import collect_aggregates
from reelfit.sources.scratch import checkpoint

# Abusive English words by category; each lexicon votes separately.
LEXICONS = {
    "insults": "cretin dimwit dumbass idiot idiots imbecile jerk loser losers moron morons".split(),
    "belittling": "brainless dumb idiotic incompetent pathetic stupid useless worthless".split(),
    "dehumanising": "filth garbage parasite parasites scum subhuman trash vermin".split(),
    "disgust": "despicable disgusting loathsome repulsive revolting vile".split(),
    "mockery": "buffoon clown clowns fool fools freak laughingstock".split(),
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit".split(),
}

# RE2 patterns for hostile phrasing and typography; each is one labeling function.
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re) (?:an? |such an? |so |nothing but )",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill|hurt|destroy|beat) (?:you|yourself)\b",
    "masked_word": r"[A-Za-z][*#@$%]{2,}[A-Za-z]",
    "shouting": r"[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}",
    "outburst": r"[!?]{3}",
}

_VALID_TEXT_SQL = "make_valid_utf8(string(text))"
_TOTAL_BYTES_SQL = "coalesce(sum(octet_length(text)), 0)"

_SIGNATURE_WORDS = 5
_SIGNATURE_HASHES = 3

_FALSE_DISCOVERY_RATES = {
    "induced_sure": 1e-3,
    "induced_likely": 0.1,
    "induced_doubtful": 0.5,
}
_MIN_PRECISION = 0.5


@dataclass(frozen=True)
class LabelingFunctions:
    """Lexicon and regex labeling functions, keyed by name.

    Each lexicon casts two votes: one if a text has any match, and one if a passage has several.
    """

    lexicons: Mapping[str, TermSet]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """The labeling function names, in vote matrix column order."""
        return [
            *self.lexicons,
            *(f"{name}_twice" for name in self.lexicons),
            *self.patterns,
        ]

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return the text-by-function vote matrix: 1 if the function fires, 0 if it abstains."""
        terms = Terms(texts)
        n_hits = terms.per_text(
            terms.count(terms.listed_in(list(self.lexicons.values())))
        )
        matches = (
            pc.match_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        )
        votes = [
            n_hits > 0,
            n_hits > 1,
            *(matched.fill_null(False) for matched in matches),
        ]
        return np.column_stack(votes).astype(np.int8)


@dataclass(frozen=True)
class Features:
    """Binary passage features: one per term in `terms`, and two per pool (1+ and 2+ matches).

    The `pools` are the union of the seed lexicons, followed by each induced lexicon without the
    seed words. Pooling lets a rare word share the weight learned for its group.
    """

    terms: TermSet
    pools: Sequence[TermSet]
    chance_words: int

    def __len__(self) -> int:
        return len(self.terms) + 2 * len(self.pools)

    def of(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return the (passage, feature) indices of all active features."""
        passage_idx, term_idx = terms.among(self.terms)
        in_pool = terms.listed_in(self.pools)
        in_pool[in_pool[:, 0], 1:] = False
        counts = terms.count(in_pool)
        pool_passage_idx, pool_idx = np.nonzero(np.hstack([counts > 0, counts > 1]))
        return np.append(passage_idx, pool_passage_idx), np.append(
            term_idx, len(self.terms) + pool_idx
        )

    def length_offsets(self, terms: Terms) -> np.ndarray:
        """Return each text's log-odds length penalty, as longer texts have more chance matches."""
        return -np.log1p(terms.lengths / self.chance_words)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    features: Features
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the toxicity probability, which depends only on `text`.

        Every passage of every row is scored regardless of text length, and null is treated as
        empty. Identical texts therefore get the same score, whatever their ids. Other columns are
        preserved, and empty input gives empty output.
        """
        return docs.withColumn(
            "score", per_text(self._probabilities, "double", _VALID_TEXT_SQL)
        )

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        terms = Terms(texts)
        passage_idx, feature_idx = self.features.of(terms)
        max_scores = terms.per_text(
            np.bincount(passage_idx, self.weights[feature_idx], terms.passages[-1])
        )
        return pa.array(
            sigmoid(self.intercept + max_scores + self.features.length_offsets(terms))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    label_col: str = "toxic",
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    unlabelled_weight: float = 1.0,
    chance_words: int = 5000,
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Fit a model on `docs` (doc_id, text), with optional 0/1 `labels` (doc_id, `label_col`).

    Votes and term counts cover every document, and every term that occurs mostly in toxic texts
    becomes a feature, with no cap on their number. The label model weights each unlabelled text by
    `unlabelled_weight` relative to a labelled one; lower it if labeling functions are correlated
    for reasons other than toxicity. A text's odds are those of its most toxic passage, divided by
    1 + words / `chance_words`.

    The classifier trains on each text's passage with the most features. Texts with identical
    features are merged into one weighted example, and at most `max_examples` are randomly sampled.

    Labels with a null id or value are ignored, multiple labels for an id are averaged, and
    duplicate documents each count. If fitted on an empty corpus, the model scores empty text 0.5.
    """
    texts = docs.selectExpr("doc_id", f"{_VALID_TEXT_SQL} AS text")
    if labels is None:
        corpus_df = texts.withColumn("label", F.lit(None).cast("double"))
    else:
        corpus_df = build_label_lookup(labels, label_col).join(texts)
    seed_terms = _words_to_terms(chain(*lexicons.values()))
    # Use seed words only in their exact form, or their stems would absorb part of their weight.
    seed_stems_df, seed_words_df = (
        docs.sparkSession.createDataFrame(pa.table({"term": terms.ravel()}))
        for terms in (seed_terms.forms[1:], seed_terms.words)
    )
    with Workspace(docs.sparkSession) as workspace:
        deduplicated_df = _drop_near_duplicates(corpus_df.filter("label IS NOT NULL"))
        induced_lexicons = _induce_lexicons(workspace, deduplicated_df, seed_stems_df)
        seed_lexicons = {
            name: TermSet.of(_words_to_terms(words).words)
            for name, words in lexicons.items()
        }
        labeling_fns = LabelingFunctions(seed_lexicons | induced_lexicons, patterns)
        votes_df = workspace.stage(_apply_labeling_functions(corpus_df, labeling_fns))
        label_model = _fit_label_model(
            votes_df, len(labeling_fns.names), unlabelled_weight
        )
        train_df = _with_posteriors(corpus_df, votes_df, label_model)
        (n_bytes,) = collect_aggregates(votes_df, "coalesce(sum(n_bytes), 0)")
        informative_df = select_informative_terms(
            train_df, n_bytes, _MIN_PRECISION
        ).select("term")
        terms = TermSet.of_table(
            informative_df.join(seed_stems_df, "term", "left_anti").union(seed_words_df)
        )
        features = Features(
            terms,
            [TermSet.of(seed_terms.words), *induced_lexicons.values()],
            chance_words,
        )
        examples = _sample_examples(train_df, features, max_examples)
    return ToxicityModel(
        labeling_fns, label_model, features, *fit_logistic(examples, len(features))
    )


def _words_to_terms(words: Iterable[str]) -> Terms:
    return Terms(pa.array([" ".join(words)]))


def _drop_near_duplicates(labelled_df: DataFrame) -> DataFrame:
    """Drop texts that share a MinHash with a lower `doc_id`, so near-duplicates count once.

    Otherwise every rare word in a heavily duplicated toxic text would look abusive.
    """
    hashes = per_text(_compute_minhashes, "array<long>")
    signatures_df = checkpoint(labelled_df.select("doc_id", hashes.alias("hashes")))
    hashes_df = signatures_df.select("doc_id", F.explode("hashes").alias("hash"))
    buckets_df = hashes_df.groupBy("hash").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates_df = (
        Lookup.build(buckets_df.filter("first < last"), "hash")
        .join(hashes_df)
        .filter("doc_id > first")
    )
    duplicate_lookup = Lookup.build(duplicates_df.select("doc_id").distinct(), "doc_id")
    return duplicate_lookup.join(labelled_df, "left_anti", probe=signatures_df)


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    starts, counts = words.window_starts(_SIGNATURE_WORDS)
    shingles = phrase_fingerprints(words.fingerprints(), starts, _SIGNATURE_WORDS)
    minhashes = []
    for _ in range(_SIGNATURE_HASHES):
        shingles = fingerprint(shingles)
        minhashes.append(
            np.minimum.reduceat(shingles, lengths_to_offsets(counts)[:-1][counts > 0])
        )
    return to_list_array(
        np.column_stack(minhashes).ravel(), (counts > 0) * _SIGNATURE_HASHES
    )


def _induce_lexicons(
    workspace: Workspace, labelled_df: DataFrame, excluded_df: DataFrame
) -> dict[str, TermSet]:
    """Return one lexicon of terms associated with the toxic label per false discovery rate."""
    n_bytes, base_rate = collect_aggregates(
        labelled_df, _TOTAL_BYTES_SQL, "coalesce(avg(label), 0)"
    )
    if not 0 < base_rate < 1:
        return {}
    weighted_df = labelled_df.selectExpr("text", "1.0D AS n", "label AS positive")
    candidates_df = select_informative_terms(weighted_df, n_bytes, _MIN_PRECISION).join(
        excluded_df, "term", "left_anti"
    )
    # Log-likelihood ratio (LLR) of a term's labels under its own positive rate vs. the base rate.
    llr_sql = " + ".join(
        f"ifnull({count} * ln({count} / n / {expected}), 0)"
        for count, expected in (
            ("positive", base_rate),
            ("(n - positive)", 1 - base_rate),
        )
    )
    # There are at most 10,001 distinct scores, so the histogram is always safe to collect.
    scored_df = workspace.stage(
        candidates_df.selectExpr("term", f"round(least({llr_sql}, 100), 2) AS grade")
    )
    histogram = (
        scored_df.groupBy("grade").count().toArrow().sort_by([("grade", "descending")])
    )
    scores, counts = map(np.asarray, histogram.columns)
    # Most candidates occur in two texts that are both toxic by chance, which gives an estimate of
    # the number of terms tested. The rest is the Benjamini-Hochberg procedure (1995).
    fdr = counts.sum() / base_rate**2 * np.exp(-scores) / counts.cumsum()
    thresholds = (
        scores[fdr <= max_fdr].min(initial=np.inf)
        for max_fdr in _FALSE_DISCOVERY_RATES.values()
    )
    lexicons = (
        TermSet.of_table(scored_df.filter(F.col("grade") >= float(threshold)))
        for threshold in thresholds
    )
    return dict(zip(_FALSE_DISCOVERY_RATES, lexicons, strict=True))


def _apply_labeling_functions(
    corpus_df: DataFrame, labeling_fns: LabelingFunctions
) -> DataFrame:
    """Return each row's `votes` bitmask, label and size, plus its text if flagged and unlabelled."""
    if not 0 < len(labeling_fns.names) < 64:
        raise ValueError("There must be between 1 and 63 voters.")
    bits = 1 << np.arange(len(labeling_fns.names))
    votes_df = corpus_df.withColumn(
        "votes", per_text(lambda x: pa.array(labeling_fns.votes(x) @ bits), "long")
    )
    flagged_text_sql = "if(votes != 0 AND label IS NULL, text, NULL) AS text"
    return votes_df.selectExpr(
        "votes", "label", "octet_length(text) AS n_bytes", flagged_text_sql
    )


def _fit_label_model(
    votes_df: DataFrame, n_functions: int, unlabelled_weight: float
) -> LabelModel:
    """Fit the label model on counts per vote pattern.

    The number of patterns depends on the labeling functions, not on the corpus size.
    """
    aggregates = F.count("*"), F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))
    counts = votes_df.groupBy("votes").agg(*aggregates).toArrow().sort_by("votes")
    patterns, n, n_labelled, n_positive = map(np.asarray, counts.columns)
    label_counts = np.stack([n_labelled - n_positive, n_positive])
    votes = _unpack_votes(patterns, n_functions)
    return LabelModel.fit(votes, unlabelled_weight * (n - n_labelled), label_counts)


def _unpack_votes(votes: np.ndarray, n_functions: int) -> np.ndarray:
    return votes[:, None] >> np.arange(n_functions) & 1


def _with_posteriors(
    corpus_df: DataFrame, votes_df: DataFrame, model: LabelModel
) -> DataFrame:
    """Return rows (text, n, positive) that sum, per text, to 1 and to its label or posterior.

    Every text gets a baseline row that assumes all labeling functions abstained. The few flagged,
    unlabelled texts also get a correction row with the difference. This avoids both recomputing
    the votes and shuffling the texts to join them with their votes.
    """

    def posterior(votes: pa.Array) -> pa.Array:
        return pa.array(
            model.posterior(_unpack_votes(numbers(votes), len(model.parents)))
        )

    abstain_posterior = F.lit(posterior(pa.array([0]))[0].as_py())
    baseline_df = corpus_df.select(
        "text", F.lit(1.0), F.coalesce("label", abstain_posterior)
    )
    delta = F.arrow_udf(posterior, "double")("votes") - abstain_posterior
    corrections_df = votes_df.filter("text IS NOT NULL").select(
        "text", F.lit(0.0), delta
    )
    return baseline_df.union(corrections_df).toDF("text", "n", "positive")


def _sample_examples(train_df: DataFrame, features: Features, most: int) -> Examples:
    """Draw a priority sample (Duffield, Lund and Thorup, 2007), weighted to keep sums unbiased."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=LARGE_BATCH_BYTES):
            terms = Terms(batch["text"])
            active_features = _select_top_passage_features(terms, features)
            offset = features.length_offsets(terms)
            columns = [active_features, offset.round(1), batch["n"], batch["positive"]]
            yield pa.record_batch(columns, ["used", "offset", "n", "positive"])

    schema = "used array<long>, offset double, n double, positive double"
    groups = train_df.mapInArrow(featurize, schema).groupBy("used", "offset")
    groups = groups.agg(
        F.sum("n").alias("n"), F.expr("round(sum(positive) / sum(n), 9) AS share")
    )
    priority = F.expr(
        "n / ((shiftrightunsigned(xxhash64(used, offset), 11) + 1) / pow(2, 53))"
    )
    sample = (
        groups.withColumn("priority", priority)
        .orderBy(F.desc("priority"))
        .limit(most + 1)
    )
    sample = sample.toArrow()
    min_weight = sample["priority"][most].as_py() if len(sample) > most else 0.0
    sample = sample.slice(0, most)
    (feature_idx, lengths), n = flatten(sample["used"]), np.maximum(
        sample["n"], min_weight
    )
    offset = np.asarray(sample["offset"])
    positive_rate = np.asarray(sample["share"])
    return Examples(segment_ids(lengths), feature_idx, offset, n, n * positive_rate)


def _select_top_passage_features(terms: Terms, features: Features) -> pa.ListArray:
    """Return the sorted features of each text's passage with the most features (first on ties)."""
    passage_idx, feature_idx = features.of(terms)
    text_idx = segment_ids(np.diff(terms.passages))
    top_passages = np.lexsort(
        (-np.bincount(passage_idx, minlength=len(text_idx)), text_idx)
    )[terms.passages[:-1]]
    is_top = top_passages[text_idx[passage_idx]] == passage_idx
    text_idx = text_idx[passage_idx[is_top]]
    feature_idx = feature_idx[is_top]
    return to_list_array(
        feature_idx[np.lexsort((feature_idx, text_idx))],
        np.bincount(text_idx, minlength=len(top_passages)),
    )
