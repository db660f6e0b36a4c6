"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``n`` tokens, sampled at rate ``r``, contributes an expected ``r * n * p`` tokens to
a domain for which its posterior is ``p``. The rates are fitted to the targets by least squares,
using projected gradient descent. Each step is one aggregation over a narrow table and collects
only one value per domain to the driver. Only built-in DataFrame functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.hashing import shuffle_key
from staycast.llm.corpus import DOCUMENT_KEY, join_decisions
from staycast.llm.domains import DomainClassifier, domain_posteriors
from staycast.sources.files import stage_table


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts per domain.

    ``rates`` has the columns of :func:`domain_posteriors`, plus ``rate`` and ``copies``. ``copies``
    is the rate stochastically rounded using a document hash, so its expected value is the rate.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] that give each domain its share of ``total_tokens``.

    ``total_tokens`` defaults to the corpus size, reduced if a domain cannot reach its share at
    ``max_rate``. A domain that is not the most likely one for any document is treated as absent,
    and its weight is redistributed. Fitting stops early when every domain is within
    ``tolerance * total_tokens`` of its target, or when the totals plateau; compare
    ``expected_tokens`` with the targets to tell which.

    Documents without words, including null texts, get rate 0. Rows with the same id and text share
    one rate, and each counts towards the totals. An empty input produces no rates.
    """
    domains = classifier.domains
    if (
        set(weights) - set(domains)
        or min(weights.values()) < 0
        or not any(weights.values())
    ):
        raise ValueError(
            f"weights must be for {domains}, not negative and not all zero"
        )
    posteriors = stage_table(domain_posteriors(docs, classifier), "domain-posteriors")
    available, is_present = _get_available_tokens(posteriors, len(domains))
    shares = [
        weights.get(domain, 0.0) * present
        for domain, present in zip(domains, is_present)
    ]
    shares = [share / (sum(shares) or 1) for share in shares]
    if total_tokens is None:
        limits = (
            max_rate * tokens / share
            for tokens, share in zip(available, shares)
            if share
        )
        total_tokens = min([sum(available), *limits])
    targets = [share * total_tokens for share in shares]

    steps, expected = _run_gradient_descent(
        posteriors, available, targets, max_rate, tolerance * total_tokens, max_steps
    )
    uniform = (
        F.shiftrightunsigned(shuffle_key("mixture", seed, *DOCUMENT_KEY), 11) / 2.0**53
    )
    rate = F.when(F.col("n_tokens") > 0, _rate_from_steps(steps, max_rate)).otherwise(
        0.0
    )
    rates = posteriors.withColumn("rate", rate).withColumn(
        "copies", F.floor(F.col("rate") + uniform)
    )
    return Mixture(rates, dict(zip(domains, targets)), dict(zip(domains, expected)))


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row that the mixture was fitted on, unchanged and repeated ``copies`` times."""
    sampled = mixture.rates.filter(F.col("copies") > 0).select(*DOCUMENT_KEY, "copies")
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        join_decisions(docs, sampled, "inner").select("row", copy_index).select("row.*")
    )


def _expected_domain_tokens(domain_index: int) -> Column:
    return F.col("n_rows") * F.col("n_tokens") * F.col("posterior")[domain_index]


def _get_available_tokens(
    posteriors: DataFrame, n_domains: int
) -> tuple[list[float], list[bool]]:
    """Return each domain's expected tokens at rate 1 and whether it ranks first for any document."""
    top_domain = F.array_position("posterior", F.array_max("posterior")) - 1
    domain_stats = posteriors.filter(F.col("n_tokens") > 0).agg(
        *(F.sum(_expected_domain_tokens(i)) for i in range(n_domains)),
        *(F.bool_or(top_domain == i) for i in range(n_domains)),
    )
    row = domain_stats.first()
    return [tokens or 0.0 for tokens in row[:n_domains]], list(
        map(bool, row[n_domains:])
    )


def _run_gradient_descent(
    posteriors: DataFrame,
    available: Sequence[float],
    targets: Sequence[float],
    max_rate: float,
    abs_tolerance: float,
    max_steps: int,
) -> tuple[list[list[float]], list[float]]:
    """Run accelerated projected gradient descent and return its steps and final domain totals.

    The loss is the sum over domains of (total - target)^2 / available. With rates weighted by
    tokens its curvature is at most 1, so a step size of 1 is safe. Each step is recorded as its
    momentum followed by one negative gradient component per domain.
    """
    steps, steps_since_restart = [], 0
    totals = prev_totals = [tokens * min(1.0, max_rate) for tokens in available]

    def loss(totals: Sequence[float]) -> float:
        return sum(
            (t - target) ** 2 / a
            for t, target, a in zip(totals, targets, available)
            if a
        )

    while (
        len(steps) < max_steps and _max_abs_difference(totals, targets) > abs_tolerance
    ):
        steps_since_restart = (
            0 if loss(totals) >= loss(prev_totals) else steps_since_restart + 1
        )
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = [
            curr + momentum * (curr - prev) for curr, prev in zip(totals, prev_totals)
        ]
        updates = [
            (target - t) / a if a else 0.0
            for t, target, a in zip(lookahead, targets, available)
        ]
        steps.append([momentum, *updates])
        rates = posteriors.withColumn("rate", _rate_from_steps(steps, max_rate))
        sum_exprs = (
            F.sum(F.col("rate") * _expected_domain_tokens(i))
            for i in range(len(targets))
        )
        prev_totals, totals = totals, [
            total or 0.0 for total in rates.agg(*sum_exprs).first()
        ]
        if _max_abs_difference(totals, prev_totals) <= abs_tolerance / 100:
            break
    return steps, totals


def _max_abs_difference(left: Sequence[float], right: Sequence[float]) -> float:
    return max(abs(a - b) for a, b in zip(left, right))


def _rate_from_steps(steps: Sequence[Sequence[float]], max_rate: float) -> Column:
    """Compute a document's rate by replaying the steps on its posterior, avoiding table rewrites."""
    initial_rate = F.lit(min(1.0, max_rate)).cast("double")
    if not steps:
        return initial_rate

    def apply_step(state: Column, step: Column) -> Column:
        lookahead = state["rate"] + step[0] * (state["rate"] - state["before"])
        update = sum(
            F.col("posterior")[i - 1] * step[i] for i in range(1, len(steps[0]))
        )
        rate = F.least(
            F.greatest(lookahead + update, F.lit(0.0)), F.lit(float(max_rate))
        )
        return F.struct(rate.alias("rate"), state["rate"].alias("before"))

    step_history = F.from_json(F.lit(str(steps)), "array<array<double>>")
    initial_state = F.struct(initial_rate.alias("rate"), initial_rate.alias("before"))
    return F.aggregate(
        step_history, initial_state, apply_step, lambda state: state["rate"]
    )
