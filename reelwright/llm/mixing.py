"""Corpus mixing to target domain weights, using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior for every domain. Projected
gradient descent then fits a sampling rate per document so that each domain's expected token count meets its target.
All row-level processing uses Spark's built-in functions.
"""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.batches import as_string_column
from reelwright.llm.corpus import hash_uniform, sample_training_rows
from reelwright.operators.columns import named
from reelwright.scratch import materialize, materialize_with_metrics, release

logger = logging.getLogger(__name__)

MAX_TRAINING_DOCUMENTS = 20_000
# Words are hashed into MAX_FEATURES buckets, or fewer if the broadcast model would exceed MAX_WEIGHTS.
MAX_FEATURES, MAX_WEIGHTS = 2**15, 2**21
# By default, a domain's weight is its token count raised to this power, which upweights small domains.
SMOOTHING_POWER = 0.7
# More repetition has diminishing returns (Muennighoff et al., "Scaling data-constrained language models").
MAX_RATE = 4.0
TOLERANCE = 1e-3
MAX_STEPS = 200
MAX_IDLE_STEPS = 3


def _features(docs: DataFrame, key: Column, text: str, n_features: int) -> DataFrame:
    """Return a `key` and hashed `feature` per word. A document without words still gets a row with a null feature."""
    words = docs.select(
        key.alias("key"),
        F.explode_outer(F.split(as_string_column(text), r"[\x20\x09-\x0D]")).alias(
            "word"
        ),
    )
    return words.select(
        "key",
        F.when(F.col("word") != "", F.pmod(F.hash("word"), F.lit(n_features))).alias(
            "feature"
        ),
    )


def _double_array(values: Sequence[Column]) -> Column:
    return F.array(*values).cast("array<double>")


def _to_domain_map(domains: Iterable[str], values: Column) -> Column:
    return F.map_from_arrays(F.lit(list(domains)).cast("array<string>"), values)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model. `weights` has one row per `feature`, with log `likelihoods` in the order of `domains`."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame
    n_features: int

    def memberships(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each `doc_id` with its word count, `n_tokens`, and its `posteriors` in the order of `domains`."""
        words = _features(docs, named(id_column), text, self.n_features)
        log_likelihoods = [
            F.zeroifnull(F.sum(F.col("likelihoods")[i]))
            for i in range(len(self.domains))
        ]
        # Words are not independent, so scale down the log-likelihoods to avoid overconfident posteriors.
        temperature = F.sqrt(F.greatest(F.count("feature"), F.lit(1)))
        logits = _double_array(
            [
                prior + total / temperature
                for prior, total in zip(self.log_priors, log_likelihoods)
            ]
        )
        by_document = words.join(F.broadcast(self.weights), "feature", "left").groupBy(
            F.col("key").alias("doc_id")
        )
        return (
            by_document.agg(
                F.count("feature").alias("n_tokens"), logits.alias("logits")
            )
            .withColumn(
                "odds",
                F.transform(
                    "logits", lambda logit: F.exp(logit - F.array_max("logits"))
                ),
            )
            .withColumn("total", _array_sum(F.col("odds")))
            .select(
                "doc_id",
                "n_tokens",
                F.transform("odds", lambda odds: odds / F.col("total")).alias(
                    "posteriors"
                ),
            )
        )


def fit_domain_classifier(
    labelled: DataFrame,
    domain: str,
    id_column: str = "doc_id",
    text: str = "text",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> DomainClassifier:
    """Train a classifier on a deterministic sample of at most `max_documents` documents with a non-null domain.

    The sample is roughly balanced across domains, so rare domains are represented however large the others are.
    Priors are computed over all labelled rows. Raises ValueError if there are more domains than `max_documents`.
    """
    rows = labelled.select(
        named(id_column).alias("id"),
        as_string_column(domain).alias("domain"),
        as_string_column(text).alias("text"),
    )
    rows = rows.filter("domain IS NOT NULL")
    domain_sizes = dict(
        sorted(rows.groupBy("domain").count().limit(max_documents + 1).collect())
    )
    if len(domain_sizes) > max_documents:
        raise ValueError(
            f"A sample of {max_documents} documents cannot cover every value of {domain}."
        )
    size_map = _to_domain_map(
        domain_sizes,
        F.lit([float(size) for size in domain_sizes.values()]).cast("array<double>"),
    )
    sample = sample_training_rows(
        rows, "id", max_documents, class_size=size_map[F.col("domain")]
    )
    n_features = min(MAX_FEATURES, MAX_WEIGHTS // max(len(domain_sizes), 1))
    words = _features(sample, F.col("domain"), "text", n_features).dropna()
    counts = materialize(words.groupBy("feature", "key").count())
    n_words = dict(counts.groupBy("key").sum("count").collect())

    def log_likelihood(name: str) -> Column:
        count = F.zeroifnull(F.sum(F.when(F.col("key") == name, F.col("count"))))
        return F.log((count + 1) / (n_words.get(name, 0) + n_features))

    weights = materialize(
        counts.groupBy("feature").agg(
            _double_array(list(map(log_likelihood, domain_sizes))).alias("likelihoods")
        )
    )
    release(counts)
    return DomainClassifier(
        tuple(domain_sizes),
        tuple(map(math.log, domain_sizes.values())),
        weights,
        n_features,
    )


def _apply_known_domains(
    memberships: DataFrame, labels: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Average each document's posteriors over its rows, treating rows labelled with a known domain as one-hot."""
    label_shares = _double_array(
        [F.avg(F.col("domain").eqNullSafe(domain).cast("int")) for domain in domains]
    )
    shares_df = (
        labels.toDF("id", "domain").groupBy("id").agg(label_shares.alias("shares"))
    )
    shares_df = shares_df.withColumn(
        "unknown", F.greatest(1 - _array_sum(F.col("shares")), F.lit(0.0))
    )
    blended = F.zip_with(
        "shares",
        "posteriors",
        lambda share, posterior: share + F.col("unknown") * posterior,
    )
    joined = memberships.join(shares_df, F.col("doc_id").eqNullSafe(F.col("id")))
    return joined.select("doc_id", "n_tokens", blended.alias("posteriors"))


def _expected_tokens(n_domains: int, rate: Column) -> Column:
    tokens = rate * F.col("n_tokens")
    return _double_array(
        [F.zeroifnull(F.sum(tokens * F.col("posteriors")[i])) for i in range(n_domains)]
    )


def fit_rates(
    memberships: DataFrame,
    targets: Sequence[float],
    max_rate: float = MAX_RATE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add a sampling `rate`, from 0 to `max_rate`, to each row of `n_tokens` and `posteriors`.

    The rates minimize the sum over domains of (expected tokens - target)^2 / available tokens. With that scaling,
    and with each rate weighted by its token count, a step size of 1 is always stable. Nesterov momentum builds while
    the loss decreases. Each step is a single shuffle-free pass that returns one total per domain to the driver.

    The solver converges when every total is within `tolerance * sum(targets)` of its target. If the targets are
    infeasible, it stops near the closest feasible mix and logs a warning.
    """
    rate = F.col("rate")
    last_rate = F.col("last_rate")
    abs_tolerance = tolerance * sum(targets)
    expected_tokens = _expected_tokens(len(targets), rate)
    initial_rate = min(1.0, max_rate)
    state = memberships.withColumns(
        {"rate": F.lit(initial_rate), "last_rate": F.lit(initial_rate)}
    )
    state, metrics = materialize_with_metrics(state, totals=expected_tokens)
    totals = last_totals = metrics["totals"]
    available = [total / initial_rate or 1.0 for total in totals]

    def compute_loss(domain_totals: Sequence[float]) -> float:
        return sum(
            (total - target) ** 2 / size
            for total, target, size in zip(domain_totals, targets, available)
        )

    def has_converged() -> bool:
        return all(
            abs(total - target) <= abs_tolerance
            for total, target in zip(totals, targets)
        )

    steps_since_restart = idle_steps = 0
    for _ in range(MAX_STEPS):
        if has_converged() or idle_steps == MAX_IDLE_STEPS:
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = [
            total + momentum * (total - last)
            for total, last in zip(totals, last_totals)
        ]
        residuals = F.lit(
            [
                (total - target) / size
                for total, target, size in zip(lookahead, targets, available)
            ]
        )
        gradient = _array_sum(
            F.zip_with(
                "posteriors",
                residuals,
                lambda posterior, residual: posterior * residual,
            )
        )
        projected = F.least(
            F.greatest(rate + momentum * (rate - last_rate) - gradient, F.lit(0.0)),
            F.lit(max_rate),
        )
        last_state = state
        state, metrics = materialize_with_metrics(
            last_state.withColumns({"rate": projected, "last_rate": rate}),
            totals=expected_tokens,
        )
        release(last_state)
        totals, last_totals = metrics["totals"], totals
        improvement = compute_loss(last_totals) - compute_loss(totals)
        steps_since_restart = steps_since_restart + 1 if improvement > 0 else 0
        idle_steps = (
            idle_steps + 1 if improvement <= tolerance * compute_loss(totals) else 0
        )
    if not has_converged():
        logger.warning(
            "The mix has %s tokens by domain, against targets of %s.", totals, targets
        )
    return state.drop("last_rate")


def _targets(
    available: Mapping[str, float],
    weights: Mapping[str, float] | None,
    total_tokens: float | None,
    max_rate: float,
) -> list[float]:
    if weights is None:
        weights = {domain: size**SMOOTHING_POWER for domain, size in available.items()}
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    active_weights = {
        domain: weight
        for domain, weight in weights.items()
        if weight and available.get(domain)
    }
    shares = {
        domain: weight / sum(active_weights.values())
        for domain, weight in active_weights.items()
    }
    if total_tokens is None:
        total_tokens = min(
            [
                sum(available.values()),
                *(max_rate * available[name] / shares[name] for name in shares),
            ]
        )
    return [total_tokens * shares.get(domain, 0.0) for domain in available]


def plan_mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
    known_domain: str | None = None,
) -> DataFrame:
    """Return `n_tokens`, `posteriors` by domain, `rate` and its stochastic rounding `n_copies` for each `doc_id`.

    Domains missing from `weights` get zero weight, and the weight of a domain without tokens is redistributed. By
    default the mix is the size of the corpus, capped by what the scarcest domain can supply at `max_rate`. A row whose
    `known_domain` column holds one of the domains is assigned entirely to it; other rows use the classifier.

    A null or empty text has no tokens, and its posteriors equal the domain priors. Texts are never truncated, and
    equal posteriors give equal rates. Rows with the same id, including null, are merged into one document with their
    combined tokens. If the classifier has no domains, every rate is `min(1, max_rate)`. Other columns are never read,
    and an empty input produces an empty plan.
    """
    domains = classifier.domains
    memberships = classifier.memberships(docs, id_column, text)
    if known_domain is not None:
        memberships = _apply_known_domains(
            memberships,
            docs.select(named(id_column), as_string_column(known_domain)),
            domains,
        )
    materialized, metrics = materialize_with_metrics(
        memberships, tokens=_expected_tokens(len(domains), F.lit(1))
    )
    rates = fit_rates(
        materialized,
        _targets(
            dict(zip(domains, metrics["tokens"])), weights, total_tokens, max_rate
        ),
        max_rate,
    )
    release(materialized)
    n_copies = F.floor(
        F.col("rate") + hash_uniform(F.col("doc_id"), f"mix {seed}")
    ).cast("int")
    return rates.withColumns(
        {
            "posteriors": _to_domain_map(domains, F.col("posteriors")),
            "n_copies": n_copies,
        }
    )


def resample(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Repeat each row of `docs` `n_copies` times, according to a plan from `plan_mix`."""
    rows = docs.select(named(id_column).alias("id"), F.struct("*").alias("row"))
    joined = rows.join(
        plan.filter("n_copies > 0"), F.col("id").eqNullSafe(F.col("doc_id"))
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "n_copies"))).select(
        "row.*"
    )
