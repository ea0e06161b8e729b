"""Bin packing over a length histogram by solving and rounding a configuration linear program (LP).

A pattern is a multiset of lengths that fits in one sequence. The LP assigns each pattern a
fractional usage so that all items are covered by as few sequences as possible. It is solved with
multiplicative weights: each length has a dual price, a knapsack DP finds the highest-priced pattern,
that pattern's usage is increased, and the prices of its lengths decay. See Plotkin, Shmoys and
Tardos, "Fast approximation algorithms for fractional packing and covering problems", 1995.

A single greedy pass covers all items but never backtracks. Unless the result is already close to a
lower bound, it is refined with multiplicative primal-dual updates and knapsack-based column
generation, until the dual prices certify that the plan is near-optimal.

Running time depends on the capacity, not on the number of items.
"""

import warnings
from collections import Counter
from collections.abc import Iterator

import numpy as np

# The item lengths in one sequence, in descending order.
Pattern = tuple[int, ...]

# Maximum fraction of a length's items covered in one step.
STEP = 0.25

# Covering all items of a length decays its price by a total factor of exp(-RATE).
RATE = 0.02

# Initial prices are slightly superlinear in length, because short items are easy to place.
START_POWER = 1.03

# A knapsack table is reused while its patterns are within this relative tolerance of its optimum.
TOLERANCE = 0.002

# The LP has converged once a plan is within this relative gap, plus one sequence, of a lower bound.
GAP = 0.002

# Primal-dual updates between knapsack solves. The product of the two rates must stay below 1.
CORRECTION_STEPS = 100
USE_RATE = 3.0
PRICE_RATE = 0.16

# Halve the rates whenever this many knapsack solves fail to narrow the gap, down to MIN_STEP_SCALE.
PATIENCE = 40
MIN_STEP_SCALE = 1 / 64

# Maximum fraction of a length's items covered by all new patterns from one knapsack solve.
ENTRY_SHARE = 0.01

# Prune a pattern if its usage is falling and it covers less than this fraction of each of its lengths.
EXIT_SHARE = 1e-4


def plan_sequences(counts: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences per pattern needed to pack exactly the items in ``counts``.

    ``counts[n]`` is the number of items of length ``n``, and the last index is the capacity.
    A fractional solution is rounded down, and the remaining items are placed by best-fit
    decreasing. The result is never worse than best-fit decreasing alone.
    """
    plans = (
        _round_plan(usage, counts) for usage in (*iter_fractional_plans(counts), {})
    )
    return min(plans, key=Counter.total)


def iter_fractional_plans(counts: np.ndarray) -> Iterator[dict[Pattern, float]]:
    """Yield solutions to the configuration LP, ending with the one closest to optimal."""
    usage = _build_initial_plan(counts)
    yield usage
    lower_bound = _size_lower_bound(counts)
    if not _is_near_optimal(sum(usage.values()), lower_bound):
        yield _refine_plan(usage, counts, lower_bound)


def _is_near_optimal(num_sequences: float, lower_bound: float) -> bool:
    return num_sequences <= (1 + GAP) * lower_bound + 1


def _size_lower_bound(counts: np.ndarray) -> float:
    """Return a size-based lower bound on the number of sequences.

    Items that leave less free space than a threshold count as a full sequence, and items shorter
    than that threshold count as zero. The threshold giving the tightest bound is used.
    """
    capacity = len(counts) - 1
    loads = np.arange(capacity + 1) / capacity * counts
    gains = ((counts - loads)[::-1] - loads)[: (capacity + 1) // 2]
    return loads.sum() + gains.cumsum().max()


def _round_plan(usage: dict[Pattern, float], counts: np.ndarray) -> Counter[Pattern]:
    plan: Counter[Pattern] = Counter()
    remaining = counts.copy()
    for pattern, amount in usage.items():
        available = (
            remaining[length] // copies for length, copies in Counter(pattern).items()
        )
        if num_sequences := int(min(amount, *available)):
            plan[pattern] = num_sequences
            np.subtract.at(remaining, list(pattern), num_sequences)
    return _fill_by_best_fit(plan, remaining)


def _refine_plan(
    usage: dict[Pattern, float], counts: np.ndarray, lower_bound: float
) -> dict[Pattern, float]:
    """Refine ``usage`` until it is near-optimal, counting extra sequences for any uncovered items.

    The total price of all items divided by the highest pattern price is a lower bound on any plan.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    demand = counts[lengths].astype(float)
    prices = np.full(capacity + 1, -np.inf)
    prices[lengths] = lengths / capacity
    best_usage = usage
    upper_bound = sum(usage.values())
    step_scale = 1.0
    while step_scale >= MIN_STEP_SCALE:
        previous_gap = upper_bound - lower_bound
        for _ in range(PATIENCE):
            usage, prices[lengths], covered = _update_primal_dual(
                usage, prices[lengths], lengths, demand, step_scale
            )
            prices[lengths] = np.minimum(prices[lengths], 1 / (capacity // lengths))
            knapsack_table = _solve_knapsack(prices)
            lower_bound = max(
                lower_bound, prices[lengths] @ demand / knapsack_table[-1]
            )
            extra_sequences = (
                np.maximum(demand - covered, 0) / (capacity // lengths)
            ).sum()
            if (num_sequences := sum(usage.values()) + extra_sequences) < upper_bound:
                best_usage, upper_bound = usage, num_sequences
            if _is_near_optimal(upper_bound, lower_bound):
                return best_usage
            usage = _refresh_patterns(usage, counts, prices, knapsack_table)
        if upper_bound - lower_bound > 0.99 * previous_gap:
            step_scale /= 2
    warnings.warn(
        f"packing stalled at {upper_bound:.0f} sequences; at least {lower_bound:.0f} are needed"
    )
    return best_usage


def _refresh_patterns(
    usage: dict[Pattern, float],
    counts: np.ndarray,
    prices: np.ndarray,
    knapsack_table: np.ndarray,
) -> dict[Pattern, float]:
    """Prune negligible patterns and add each improving pattern with a small initial usage."""
    min_coverage = (EXIT_SHARE * counts).tolist()
    price_list = prices.tolist()
    updated_usage = {
        pattern: amount
        for pattern, amount in usage.items()
        if any(amount * len(pattern) > min_coverage[n] for n in pattern)
        or sum(price_list[n] for n in pattern) > 1
    }
    improving_patterns = sorted(set(_iter_improving_patterns(prices, knapsack_table)))
    occurrences = Counter(
        length for pattern in improving_patterns for length in pattern
    )
    for pattern in improving_patterns:
        initial_amount = ENTRY_SHARE * min(
            counts[length] / occurrences[length] for length in set(pattern)
        )
        updated_usage[pattern] = max(updated_usage.get(pattern, 0.0), initial_amount)
    return updated_usage


def _update_primal_dual(
    usage: dict[Pattern, float],
    prices: np.ndarray,
    lengths: np.ndarray,
    demand: np.ndarray,
    step_scale: float,
) -> tuple[dict[Pattern, float], np.ndarray, np.ndarray]:
    """Return updated usage and prices, and the number of items covered for each of ``lengths``.

    A pattern's usage grows if its total price exceeds the cost of one sequence, and a length's price
    grows if its demand is unmet. Plain updates tend to oscillate around the optimum, so this takes
    extragradient steps and averages the iterates.
    """
    pattern_indices = np.repeat(np.arange(len(usage)), list(map(len, usage)))
    length_indices = np.searchsorted(
        lengths, [length for pattern in usage for length in pattern]
    )
    amounts = np.array(list(usage.values()))

    def take_step(
        trial_amounts: np.ndarray, trial_prices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pattern_prices = np.bincount(pattern_indices, trial_prices[length_indices])
        coverage = (
            np.bincount(length_indices, trial_amounts[pattern_indices], len(lengths))
            / demand
        )
        return (
            amounts * (pattern_prices**USE_RATE).clip(1 / 3, 3) ** step_scale,
            prices / np.maximum(coverage, 1 / 3) ** (step_scale * PRICE_RATE),
        )

    amount_sums = np.zeros(len(amounts))
    price_sums = np.zeros(len(prices))
    for _ in range(CORRECTION_STEPS):
        amounts, prices = take_step(*take_step(amounts, prices))
        amount_sums += amounts
        price_sums += prices
    amounts, prices = amount_sums / CORRECTION_STEPS, price_sums / CORRECTION_STEPS
    return (
        dict(zip(usage, amounts)),
        prices,
        np.bincount(length_indices, amounts[pattern_indices], len(lengths)),
    )


def _iter_improving_patterns(
    prices: np.ndarray, knapsack_table: np.ndarray
) -> Iterator[Pattern]:
    """For each length, yield the highest-priced pattern containing it if that price exceeds 1."""
    best_patterns: list[Pattern] = []
    for free_space in range(len(prices)):
        length = int(
            (prices[: free_space + 1] + knapsack_table[free_space::-1]).argmax()
        )
        best_patterns.append(
            (length, *best_patterns[free_space - length]) if length else ()
        )
    for length in np.flatnonzero(prices + knapsack_table[::-1] > 1).tolist():
        yield tuple(sorted((length, *best_patterns[-1 - length]), reverse=True))


def _build_initial_plan(counts: np.ndarray) -> dict[Pattern, float]:
    """Build an initial solution by greedily covering items with the highest-priced patterns."""
    capacity = len(counts) - 1
    uncovered = counts.astype(float)
    prices = np.where(
        counts > 0, (np.arange(capacity + 1) / capacity) ** START_POWER, -np.inf
    )
    usage: dict[Pattern, float] = {}
    while prices.max() > 0:
        for pattern in _iter_max_price_patterns(prices):
            lengths, copies = np.unique(pattern, return_counts=True)
            max_items = np.minimum(
                uncovered[lengths], np.maximum(STEP * counts[lengths], 1)
            )
            amount = (max_items / copies).min()
            usage[pattern] = usage.get(pattern, 0.0) + amount
            uncovered[lengths] -= amount * copies
            prices[lengths] *= np.exp(-RATE * amount * copies / counts[lengths])
            prices[lengths[uncovered[lengths] < 0.5]] = -np.inf
    return usage


def _iter_max_price_patterns(prices: np.ndarray) -> Iterator[Pattern]:
    """Yield the highest-priced patterns, reusing one table as the caller lowers ``prices`` in place."""
    knapsack_table = _solve_knapsack(prices)
    while True:
        free_space, pattern = len(prices) - 1, []
        while (
            total_prices := prices[: free_space + 1] + knapsack_table[free_space::-1]
        ).max() > 0:
            pattern.append(int(total_prices.argmax()))
            free_space -= pattern[-1]
        if prices[pattern].sum() < (1 - TOLERANCE) * knapsack_table[-1]:
            return
        yield tuple(sorted(pattern, reverse=True))


def _solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the maximum total price for each capacity."""
    knapsack_table = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        knapsack_table[capacity] = (
            prices[1 : capacity + 1] + knapsack_table[capacity - 1 :: -1]
        ).max(initial=0)
    return knapsack_table


def _fill_by_best_fit(plan: Counter[Pattern], counts: np.ndarray) -> Counter[Pattern]:
    """Place the items in ``counts`` by best-fit decreasing, opening new sequences as needed."""
    capacity = len(counts) - 1
    bins_by_space: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity + 1)]
    for pattern, num_sequences in plan.items():
        bins_by_space[capacity - sum(pattern)].append((pattern, num_sequences))
    bins_by_space[capacity].append(((), int(counts.sum())))

    for length in range(capacity, 0, -1):
        remaining = int(counts[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if bins_by_space[space]
            )
            pattern, num_sequences = bins_by_space[free_space].pop()
            copies = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // copies)
            if num_filled < num_sequences:
                bins_by_space[free_space].append((pattern, num_sequences - num_filled))
            bins_by_space[free_space - copies * length].append(
                (pattern + (length,) * copies, num_filled)
            )
            remaining -= num_filled * copies

    filled_plan: Counter[Pattern] = Counter()
    for bins in bins_by_space[:capacity]:
        for pattern, num_sequences in bins:
            filled_plan[tuple(sorted(pattern, reverse=True))] += num_sequences
    return filled_plan
