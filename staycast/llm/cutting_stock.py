"""Bin packing over a histogram of item lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP minimises the total
fractional usage of configurations while covering the demand for every length (Gilmore and
Gomory, 1961). Its size depends only on the bin capacity, not on the number of items.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import chain

import numpy as np

from staycast.llm import runs

Configuration = tuple[int, ...]

PRICING_ROUNDS = 16
REFINEMENT_ROUNDS = 8
UPDATES_PER_ROUND = 30
ROUND_UP_THRESHOLD = 0.2


@dataclass(frozen=True)
class Relaxation:
    """A fractional LP solution and a lower bound on the number of bins."""

    amounts: dict[Configuration, float]
    lower_bound: float


def plan_bins(demand: np.ndarray) -> Counter[Configuration]:
    """Return bin counts per configuration that pack exactly ``demand[length]`` items per length.

    The capacity is ``len(demand) - 1``, and ``demand[0]`` must be zero. The fractional solution is
    approximate, so it is rounded both with and without the partially filled configurations, and
    the plan with fewer bins is returned.
    """
    amounts = solve_relaxation(demand).amounts
    full = {
        config: amount
        for config, amount in amounts.items()
        if sum(config) == len(demand) - 1
    }
    return min(
        _round_solution(amounts, demand),
        _round_solution(full, demand),
        key=Counter.total,
    )


def solve_relaxation(demand: np.ndarray) -> Relaxation:
    """Solve the LP relaxation using multiplicative weights and knapsack-based column generation.

    Each length has a weight, and a configuration's usage is proportional to the product of its
    items' weights. A weight increases while the demand for its length is unmet, and decreases
    otherwise. The dual prices are the log weights times the temperature. The knapsack pricing step
    adds the highest-value configurations at these prices, and the temperature is annealed so that
    the solution concentrates on the best ones.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return Relaxation({}, 0.0)
    prices = np.arange(capacity + 1) / capacity
    lower_bound = 0.0
    amounts = Counter({(length,): float(demand[length]) for length in lengths.tolist()})
    rng = np.random.default_rng(0)
    for step, temperature in enumerate(
        np.geomspace(0.05, 0.004, PRICING_ROUNDS + REFINEMENT_ROUNDS)
    ):
        values = knapsack(prices, lengths)
        lower_bound = max(lower_bound, prices @ demand / values[-1])
        if step < PRICING_ROUNDS:
            for config in _best_configurations(
                prices, values, demand, temperature, rng
            ):
                amounts[config] += (
                    temperature * min(demand[item] for item in config) / len(config)
                )
        amounts, prices = _update_weights(amounts, prices, demand, temperature)
    return Relaxation(amounts, lower_bound)


def knapsack(prices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the maximum total price for each capacity."""
    values = np.zeros(len(prices))
    for capacity, n_choices in enumerate(
        np.searchsorted(lengths, np.arange(len(prices)), "right")
    ):
        choices = lengths[:n_choices]
        values[capacity] = (prices[choices] + values[capacity - choices]).max(initial=0)
    return values


def _best_configurations(
    prices: np.ndarray,
    values: np.ndarray,
    demand: np.ndarray,
    temperature: float,
    rng: np.random.Generator,
) -> list[Configuration]:
    """Sample a near-optimal configuration containing each length by knapsack backtracking.

    Near ties are sampled in proportion to demand. Otherwise every length would be packed with the
    same few lengths.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    capacities = np.arange(lengths[0], capacity + 1)[:, None]
    regret = (
        values[capacities]
        - prices[lengths]
        - values[np.maximum(capacities - lengths, 0)]
    )
    weights = (
        np.exp(-np.where(lengths <= capacities, regret, np.inf) / temperature)
        * demand[lengths]
    )
    # The CDF for capacity c is offset to span [c, c + 1], so one search can sample from any rows.
    offset_cdfs = (
        weights.cumsum(axis=1) / weights.sum(axis=1, keepdims=True) + capacities
    ).ravel()
    configs = [[length] for length in lengths.tolist()]
    free_space = capacity - lengths
    while len(unfilled := np.flatnonzero(free_space >= lengths[0])):
        draws = free_space[unfilled] + rng.uniform(1e-9, 1 - 1e-9, len(unfilled))
        sampled_lengths = lengths[np.searchsorted(offset_cdfs, draws) % len(lengths)]
        free_space[unfilled] -= sampled_lengths
        for i, item in zip(unfilled.tolist(), sampled_lengths.tolist()):
            configs[i].append(item)
    return [tuple(sorted(config, reverse=True)) for config in configs]


def _update_weights(
    amounts: Counter[Configuration],
    prices: np.ndarray,
    demand: np.ndarray,
    temperature: float,
) -> tuple[Counter[Configuration], np.ndarray]:
    """Update the weights so the current configurations approximately match each length's demand."""
    sizes = np.fromiter(map(len, amounts), int)
    items = np.fromiter(chain.from_iterable(amounts), int)
    config_ids = runs.run_ids(sizes)
    starts = runs.bounds(sizes)[:-1]
    config_sizes = sizes[config_ids]
    log_base = np.log(np.fromiter(amounts.values(), float)) - 1 / temperature
    log_weights = prices / temperature
    lengths = np.flatnonzero(demand)
    for _ in range(UPDATES_PER_ROUND):
        usage = np.exp(
            np.clip(log_base + np.add.reduceat(log_weights[items], starts), -200, 200)
        )
        coverage = np.bincount(items, usage[config_ids], len(demand))[lengths]
        # Damp by the mean configuration size, or the combined item updates would overshoot.
        damping = (
            np.bincount(items, usage[config_ids] * config_sizes, len(demand))[lengths]
            / coverage
        )
        delta = np.log(demand[lengths] / coverage) / damping
        log_weights[lengths] = np.maximum(log_weights[lengths] + delta, 0)
    keep_mask = (sizes == 1) | (
        usage > 1e-5 * np.minimum.reduceat(demand[items], starts)
    )
    retained = {
        c: amount for c, amount, keep in zip(amounts, usage.tolist(), keep_mask) if keep
    }
    return Counter(retained), log_weights * temperature


def _round_solution(
    amounts: dict[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round all amounts down, then round up the largest fractional parts while demand remains."""
    plan, remaining = Counter(), demand.tolist()
    floors = sorted((int(x), config) for config, x in amounts.items() if x >= 1)
    fractions = sorted(
        (x % 1, config) for config, x in amounts.items() if x % 1 >= ROUND_UP_THRESHOLD
    )
    for target, config in [
        *reversed(floors),
        *((1, config) for _, config in reversed(fractions)),
    ]:
        n_bins = min(
            target,
            *(remaining[item] // count for item, count in Counter(config).items()),
        )
        plan[config] += n_bins
        for item in config:
            remaining[item] -= n_bins
    return _best_fit(+plan, remaining)


def _best_fit(
    plan: Counter[Configuration], remaining: list[int]
) -> Counter[Configuration]:
    """Pack the items remaining after rounding using best-fit decreasing."""
    capacity = len(remaining) - 1
    by_slack = defaultdict(list)
    for config, n_bins in plan.items():
        by_slack[capacity - sum(config)].append((config, n_bins))
    for length in range(capacity, 0, -1):
        while remaining[length]:
            slack = next(
                (slack for slack in range(length, capacity) if by_slack[slack]),
                capacity,
            )
            config, n_bins = (
                by_slack[slack].pop() if by_slack[slack] else ((), remaining[length])
            )
            n_per_bin = min(slack // length, remaining[length])
            n_filled = min(n_bins, remaining[length] // n_per_bin)
            remaining[length] -= n_filled * n_per_bin
            by_slack[slack - n_per_bin * length].append(
                (config + (length,) * n_per_bin, n_filled)
            )
            if config and n_bins > n_filled:
                by_slack[slack].append((config, n_bins - n_filled))
    final_plan = Counter()
    for config, n_bins in chain.from_iterable(by_slack.values()):
        final_plan[config] += n_bins
    return final_plan
