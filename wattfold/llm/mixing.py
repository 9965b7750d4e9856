"""Resample a corpus to target mixture weights using probabilistic domain labels.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over domains.
A document sampled at `rate` contributes `rate * tokens * posterior` to the expected token count of
each domain. Projected gradient descent finds nonnegative rates that minimise the squared error
between expected and target totals. Sources are treated as additional one-hot memberships.

Each gradient step updates a rate by a linear function of the document's memberships, so the short
step history fully describes the solution. Each pass replays it on a membership table and aggregates
tokens by source; per-document rates are never stored, shuffled or collected. A step consists of a
direction over domains and one term per source. Only the direction is collected to the driver. The
terms stay in a DataFrame joined on source, which scales to any number of sources.
"""

import warnings
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.llm.hashed_ngrams import HashedNgrams, quantize_weights
from wattfold.llm.tasks import (
    ColumnBatches,
    map_batches,
    materialize,
    share,
    unpack_row,
    with_fields,
)
from wattfold.llm.text import byte_lengths, split_words, text_slices
from wattfold.llm.training import training_sample
from wattfold.operators.frames import lookup_join
from wattfold.session import create_summary_df

# Domains and sources sum to the same total, so their Gram matrix needs ridge regularisation.
_RIDGE = 1e-3


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed n-grams.

    The effective number of independent n-grams per text is capped at `evidence`. This keeps the
    posterior soft for long mixed-domain texts, where plain naive Bayes would be overconfident in
    the dominant domain.
    """

    domains: tuple[str, ...]
    features: HashedNgrams
    log_likelihoods: np.ndarray
    evidence: float

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return posterior probabilities of shape (n_texts, n_domains) under a uniform prior."""
        logits = self.features.mean_weights(texts, self.log_likelihoods)
        logits *= np.minimum(byte_lengths(texts), self.evidence)[:, None]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_domains(
    examples: DataFrame,
    bytes_per_domain: int = 4 * 2**20,
    features: HashedNgrams = HashedNgrams(size=3, bits=16),
    evidence: float = 8.0,
) -> DomainClassifier:
    """Train a domain classifier on the `text` and `domain` columns of `examples`.

    About `bytes_per_domain` bytes are sampled per domain (see `training_sample`). Rows with a
    missing text or domain are ignored.
    """
    labelled = examples.select("text", F.col("domain").alias("label"))
    counts = features.count(training_sample(labelled, bytes_per_domain))
    smoothed = np.array(list(counts.values())).reshape(-1, 2**features.bits) + 0.1
    log_likelihoods = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return DomainClassifier(
        tuple(counts), features, quantize_weights(log_likelihoods), evidence
    )


def tempered_source_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weight each source by its byte size raised to `exponent`, to downweight dominant sources.

    Returns one (source, weight) row per source with non-empty text, including the null source.
    """
    sizes = docs.groupBy("source").agg(
        (F.sum(F.octet_length("text")) ** exponent).alias("weight")
    )
    return sizes.filter("weight > 0")


@dataclass(frozen=True)
class DescentHistory:
    """The (momentum, direction) steps from the initial rate `start` to the fitted rates."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(
        self, posteriors: np.ndarray, terms: pa.Array, source_idx: np.ndarray
    ) -> np.ndarray:
        """Replay the steps to compute rates. `source_idx` maps documents to rows of `terms`."""
        terms_by_step = _lists_to_matrix(terms, len(terms)).T
        rates = prev = np.full(len(posteriors), float(self.start))
        for (momentum, direction), term in zip(self.steps, terms_by_step):
            updated = (
                rates
                + momentum * (rates - prev)
                + posteriors @ direction
                + term[source_idx]
            )
            rates, prev = np.clip(updated, 0, self.max_rate), rates
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling model. `targets` and `expected` hold token totals per domain.

    `sources` holds the `target` and `expected` totals per `source`, plus its `terms`, one per
    step. The null source row also covers sources that have no explicit weight.
    """

    classifier: DomainClassifier
    descent: DescentHistory
    sources: DataFrame
    targets: np.ndarray
    expected: np.ndarray


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float],
    source_weights: DataFrame | Mapping[str | None, float] | None = None,
    budget: float = 1.0,
    max_rate: float = np.inf,
    tolerance: float = 1e-4,
    source_tolerance: float = 1e-3,
) -> Mixture:
    """Fit sampling rates that yield `budget` times the tokens (words) in `docs`, split by weight.

    Weights are relative, and `source_weights` may be a (source, weight) DataFrame. Classifier
    domains without a weight get no tokens. Neither do unlisted sources, unless None has a weight.
    Weights for domains unknown to the classifier or sources absent from `docs` are ignored.

    Gradient descent runs over all rows. It converges when every total is within `tolerance` of its
    target, relative to the token budget, and every source, however small, is within
    `source_tolerance`, relative to its own target. Rates are uncapped unless `max_rate` is set.
    If the targets are infeasible, it warns and returns the closest fit.
    """
    if not isinstance(source_weights, DataFrame):
        rows = (source_weights or {None: 1.0}).items()
        source_weights = create_summary_df(
            docs.sparkSession, rows, "source string, weight double"
        )
    weights = materialize(
        source_weights.groupBy(_source_column()).agg(F.sum("weight").alias("weight"))
    )
    min_weight = min(
        [*domain_weights.values(), weights.agg(F.min("weight")).first()[0] or 0]
    )
    if min(budget, max_rate) <= 0 or min_weight < 0:
        raise ValueError("budget and max_rate must be positive, and no weight negative")
    memberships = lookup_join(
        _compute_memberships(docs, classifier), weights, ["source"], "left"
    )
    source_key = F.when(F.isnotnull("weight"), F.col("source")).alias("source")
    memberships = materialize(memberships.select(source_key, "n_tokens", "posteriors"))

    n_domains = len(classifier.domains)
    initial_rate = min(budget, max_rate)
    baseline = _source_totals(
        memberships.withColumn("terms", _to_array_column([])),
        DescentHistory(1, 1),
        n_domains,
    )
    baseline = materialize(_join_on_source(baseline, weights).fillna(0, "weight"))
    sums = baseline.agg(
        F.sum("expected"), F.sum("weight"), _vector_sum("by_domain", n_domains)
    )
    total_tokens, total_weight, domain_tokens = sums.first()
    token_budget = budget * (total_tokens or 0)
    domain_tokens = np.array(domain_tokens)
    target_shares = _shares(
        [domain_weights.get(name, 0) for name in classifier.domains], domain_tokens
    )
    sources = baseline.withColumns(
        {
            "tokens": F.col("expected"),
            "domain_tokens": F.col("by_domain"),
            "target": (
                token_budget * F.col("weight") / total_weight
                if total_weight
                else budget * F.col("expected")
            ),
            "expected": initial_rate * F.col("expected"),
            "before": initial_rate * F.col("expected"),
            "by_domain": F.transform("by_domain", lambda x: initial_rate * x),
            "terms": _to_array_column([]),
        }
    )
    descent = DescentHistory(initial_rate, max_rate)
    mixture = Mixture(
        classifier,
        descent,
        sources,
        token_budget * target_shares,
        initial_rate * domain_tokens,
    )
    return (
        _run_gradient_descent(
            memberships, mixture, tolerance * token_budget, source_tolerance
        )
        if token_budget
        else mixture
    )


def with_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add `n_tokens`, domain `posteriors`, `rate` and `copies` (the stochastically rounded rate).

    Rounding uses a hash of `seed`, `doc_id` and `text`, so duplicate rows get the same number of
    copies. Texts that are null or contain no words get a rate of 0. A `source` that is null or was
    not seen during fitting is treated as an unlisted source.
    """
    rand = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2**53
    packed = docs.select(
        F.struct("*").alias("row"), "text", _source_column(), rand.alias("lot")
    )
    scored = _with_mixture_fields(packed, mixture)
    new_cols = {name: F.col(name) for name in ("n_tokens", "posteriors", "rate")}
    return unpack_row(
        scored, **new_cols, copies=F.floor(F.col("rate") + F.col("lot")).cast("int")
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample `docs`, emitting each row unchanged `copies` times (see `with_rates`)."""
    packed = docs.select(F.struct("*").alias("original"), "doc_id", "text", "source")
    with_copies = with_rates(packed, mixture, seed)
    return with_copies.select(F.inline(F.array_repeat("original", F.col("copies"))))


def _shares(weights: list[float], tokens: np.ndarray) -> np.ndarray:
    """Normalise the weights of entries with tokens, falling back to token shares if all are 0."""
    effective_weights = np.array(weights, float) * (tokens > 0)
    effective_weights = effective_weights if effective_weights.any() else tokens
    return effective_weights / (effective_weights.sum() or 1)


def _run_gradient_descent(
    memberships: DataFrame, mixture: Mixture, atol: float, source_rtol: float
) -> Mixture:
    """Run accelerated projected gradient descent, with one pass over `memberships` per step.

    Residuals are preconditioned by the inverse Gram matrix of the memberships. This bounds the
    curvature by 1, so a unit step is safe and reaches the targets unless a rate is clipped. Each
    document has one source, so the source block of the matrix is diagonal and is eliminated exactly
    (Schur complement): solve the reduced system for the direction, then back-substitute for each
    source's term.
    """
    descent = mixture.descent
    sources = mixture.sources
    n_domains = len(mixture.targets)
    gram = _sum_over_batches(memberships, _gram_matrix, n_domains * n_domains).reshape(
        n_domains, n_domains
    )
    source_gram = _sum_over_batches(
        sources, _source_gram_matrix, n_domains * n_domains
    ).reshape(n_domains, n_domains)
    inv_gram = np.linalg.pinv(
        gram + _RIDGE * np.diag(np.diag(gram)) - source_gram, hermitian=True
    )
    error = F.col("target") - F.col("expected")
    diagonal = (1 + _RIDGE) * F.col("tokens")
    scale = F.when(F.col("target") > 0, F.col("target")).otherwise(F.col("tokens"))
    agg_exprs = (
        _vector_sum("by_domain", n_domains),
        _vector_sum("domain_tokens", n_domains, error / diagonal),
        F.sum(error * error / diagonal),
        F.every(F.abs(error) <= F.least(F.lit(atol), source_rtol * scale)),
    )

    def evaluate_progress(df: DataFrame) -> _DescentProgress:
        expected, source_correction, source_loss, sources_converged = df.agg(
            *agg_exprs
        ).first()
        domain_error = mixture.targets - expected
        residual = domain_error - source_correction
        converged = sources_converged and np.abs(domain_error).max(initial=0) <= atol
        loss = residual @ inv_gram @ residual + source_loss
        return _DescentProgress(np.array(expected), residual, loss, converged)

    current = prev = evaluate_progress(sources)
    steps_since_restart = 0
    while not current.is_met:
        momentum = steps_since_restart / (steps_since_restart + 3)
        direction = inv_gram @ (
            current.residual + momentum * (current.residual - prev.residual)
        )
        descent = replace(descent, steps=(*descent.steps, (momentum, direction)))
        domain_delta = sum(
            F.col("domain_tokens")[i] * x for i, x in enumerate(direction.tolist())
        )
        term = (
            error - momentum * (F.col("expected") - F.col("before")) - domain_delta
        ) / diagonal
        updated = sources.select(
            *("source", "tokens", "domain_tokens", "target"),
            F.array_append("terms", term).alias("terms"),
            F.col("expected").alias("before"),
        )
        totals = _source_totals(
            _join_on_source(memberships, updated.select("source", "terms")),
            descent,
            n_domains,
        )
        sources = materialize(_join_on_source(totals, updated))
        current, prev = evaluate_progress(sources), current
        improved = current.is_met or current.loss < (1 - 1e-4) * prev.loss
        if not improved and steps_since_restart == 0:
            warnings.warn(
                "the targets are out of reach; the rates come as close as they can"
            )
            break
        steps_since_restart = steps_since_restart + 1 if improved else 0
    return replace(mixture, descent=descent, sources=sources, expected=current.expected)


@dataclass(frozen=True)
class _DescentProgress:
    """Optimiser state: domain totals and their `residual` after correcting per-source errors."""

    expected: np.ndarray
    residual: np.ndarray
    loss: float
    is_met: bool


def _compute_memberships(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Compute `n_tokens` and `posteriors` for texts with words, as arrays per batch and `source`.

    Packing lets a source's terms be joined once per array instead of once per document.
    """
    shared_classifier = share(docs, classifier)

    def pack_by_source(batch: pa.RecordBatch) -> ColumnBatches:
        tokens, posteriors = _score_texts(shared_classifier.value, batch["text"])
        codes = pc.dictionary_encode(
            batch["source"], null_encoding="encode"
        ).indices.to_numpy()
        order = np.flatnonzero(tokens)
        order = order[np.argsort(codes[order], kind="stable")]
        starts = np.unique(codes[order], return_index=True)[1]
        offsets = np.append(starts, len(order))
        sources = batch["source"].take(order[starts])
        yield sources, _matrix_to_lists(tokens[order, None], offsets), _matrix_to_lists(
            posteriors[order], offsets
        )

    schema = "source string, n_tokens array<long>, posteriors array<double>"
    return map_batches(docs.select("text", _source_column()), pack_by_source, schema)


def _with_mixture_fields(docs: DataFrame, mixture: Mixture) -> DataFrame:
    shared_model = share(docs, (mixture.classifier, mixture.descent))

    def score_batch(batch: pa.StructArray) -> ColumnBatches:
        (classifier, descent), (texts, terms) = shared_model.value, batch.flatten()
        tokens, posteriors = _score_texts(classifier, texts)
        # Round away floating-point noise, which depends on the summation order during fitting.
        rates = descent.rates(posteriors, terms, np.arange(len(texts))).round(9)
        yield tokens, _matrix_to_lists(posteriors, np.arange(len(texts) + 1)), rates * (
            tokens > 0
        )

    source_terms = mixture.sources.select("source", "terms")
    null_source = source_terms.filter(F.isnull("source")).first()
    default_terms = _to_array_column(
        null_source.terms if null_source else [0.0] * len(mixture.descent.steps)
    )
    inputs = F.struct("text", F.coalesce("terms", default_terms).alias("terms"))
    schema = "n_tokens long, posteriors array<double>, rate double"
    return with_fields(
        lookup_join(docs, source_terms, ["source"], "left"), inputs, score_batch, schema
    )


def _score_texts(
    classifier: DomainClassifier, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    tokens = np.concatenate([split_words(chunk)[1] for chunk in text_slices(texts)])
    return tokens, classifier.posteriors(texts)


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _join_on_source(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Left join `df` to `source_df` on `source` using null-safe equality."""
    keyed = source_df.withColumnRenamed("source", "key")
    return df.join(keyed, F.col("source").eqNullSafe(F.col("key")), "left").drop("key")


def _to_array_column(values: Iterable[Column | float]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<double>")


def _vector_sum(name: str, size: int, factor: Column | float = 1.0) -> Column:
    return _to_array_column(
        F.coalesce(F.sum(F.col(name)[i] * factor), F.lit(0.0)) for i in range(size)
    )


def _matrix_to_lists(matrix: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Flatten the rows of `matrix` between consecutive `offsets` into one list per range."""
    return pa.ListArray.from_arrays(
        (offsets * matrix.shape[1]).astype(np.int32), matrix.ravel()
    )


def _lists_to_matrix(lists: pa.Array, n_rows: int) -> np.ndarray:
    values = lists.flatten().to_numpy()
    return values.reshape(n_rows, len(values) // max(n_rows, 1))


def _read_memberships(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    tokens = batch["n_tokens"].flatten().to_numpy()
    return tokens, _lists_to_matrix(batch["posteriors"], len(tokens))


def _gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
    tokens, posteriors = _read_memberships(batch)
    return (posteriors.T * tokens @ posteriors).ravel()


def _source_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
    by_domain = _lists_to_matrix(batch["domain_tokens"], len(batch))
    return (
        by_domain.T / ((1 + _RIDGE) * batch["tokens"].to_numpy()) @ by_domain
    ).ravel()


def _expected_tokens(descent: DescentHistory, batch: pa.RecordBatch) -> ColumnBatches:
    tokens, posteriors = _read_memberships(batch)
    lengths = pc.list_value_length(batch["n_tokens"]).to_numpy()
    source_idx = np.repeat(np.arange(len(batch)), lengths)
    starts = np.cumsum(lengths) - lengths
    expected = tokens * descent.rates(posteriors, batch["terms"], source_idx)
    by_domain = np.add.reduceat(expected[:, None] * posteriors, starts)
    domain_lists = _matrix_to_lists(by_domain, np.arange(len(batch) + 1))
    yield batch["source"], np.add.reduceat(expected, starts), domain_lists


def _source_totals(
    memberships: DataFrame, descent: DescentHistory, n_domains: int
) -> DataFrame:
    """Aggregate `expected` tokens per source after `descent`, with a `by_domain` breakdown."""
    schema = "source string, expected double, by_domain array<double>"
    partial_sums = map_batches(memberships, partial(_expected_tokens, descent), schema)
    return partial_sums.groupBy("source").agg(
        F.sum("expected").alias("expected"),
        _vector_sum("by_domain", n_domains).alias("by_domain"),
    )


def _sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply `batch_fn` to each batch and sum the resulting vectors of length `size`."""
    partial_sums = map_batches(
        df, lambda batch: [(np.arange(size), batch_fn(batch))], "i long, x double"
    )
    sums = partial_sums.groupBy("i").agg(F.sum("x").alias("x")).toArrow()
    return np.bincount(sums["i"].to_numpy(), sums["x"].to_numpy(), size).astype(float)
