"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the number of tables per dish. Summing over all
arrangements of c customers at t tables gives the generalised Stirling number S(c, t), so that

    P(t | c, everything else)  is proportional to  S(c, t) * weight ** t,

where weight is the weight of a new table for this dish (Teh, 2006). Sampling t reseats all
customers of a dish in one step, in O(sqrt(c)) time.
"""

from functools import cache

import numpy as np

from ridgecast.llm.arrays import sizes_to_offsets, ranges, reduce_segments

MAX_TABULATED_CUSTOMERS = 1024
_DISH_BATCH_SIZE = 1 << 15


@cache
def _build_stirling_ratio_table(discount: float) -> np.ndarray:
    """Tabulate log S(c, t) - log S(c, t - 1) at ``[c, t]``.

    Uses the recurrence S(c + 1, t) = S(c, t - 1) + (c - discount * t) * S(c, t).
    """
    ratios = np.zeros((MAX_TABULATED_CUSTOMERS + 1, MAX_TABULATED_CUSTOMERS + 1))
    log_stirling = np.zeros(1)
    for n_customers in range(1, MAX_TABULATED_CUSTOMERS):
        log_join_existing = log_stirling + np.log(
            n_customers - discount * np.arange(1, n_customers + 1)
        )
        log_stirling = np.logaddexp(
            np.append(log_join_existing, -np.inf), np.append(-np.inf, log_stirling)
        )
        ratios[n_customers + 1, 2 : n_customers + 2] = np.diff(log_stirling)
    return ratios


@cache
def _saddle_point_curve(discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Return interpolation points for log(t / c) and log(t * S(c, t + 1) / S(c, t)) in the large-c limit."""
    logit = np.linspace(-12, 40 / (1 - discount), 40_000)[::-1]
    log_point = -np.logaddexp(0, -logit)
    log_complement = -np.logaddexp(0, logit)
    log_ratio = np.log(-np.expm1(discount * log_complement) / discount)
    return log_ratio - log_point + (1 - discount) * log_complement, log_ratio


def log_stirling_ratio(
    customer_counts: np.ndarray, table_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Compute log S(c, t) - log S(c, t - 1).

    Exact up to ``MAX_TABULATED_CUSTOMERS`` customers; larger counts use the saddle-point approximation.
    """
    ratios = _build_stirling_ratio_table(discount)[
        np.minimum(customer_counts, MAX_TABULATED_CUSTOMERS),
        np.minimum(table_counts, MAX_TABULATED_CUSTOMERS),
    ]
    approx_indices = np.flatnonzero(
        (customer_counts > MAX_TABULATED_CUSTOMERS) & (table_counts > 1)
    )
    log_prev_tables = np.log(table_counts[approx_indices] - 1)
    ratios[approx_indices] = (
        np.interp(
            log_prev_tables - np.log(customer_counts[approx_indices]),
            *_saddle_point_curve(discount),
        )
        - log_prev_tables
    )
    return ratios


def _sample_inverse_cdf(
    customer_counts: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts by inverting the CDF over a window around the mode. The mass outside it is negligible."""
    log_table_fraction, log_ratio = _saddle_point_curve(discount)
    log_new_table_weights = np.log(np.maximum(new_table_weights, 1e-300))
    mode = customer_counts * np.exp(
        np.interp(
            log_new_table_weights - np.log(customer_counts),
            log_table_fraction - log_ratio,
            log_table_fraction,
        )
    )
    margin = 8 + 6 * np.sqrt(mode / (1 - discount))
    min_tables = np.maximum(1, mode - margin).astype(np.int64)
    sizes = np.minimum(customer_counts, mode + margin).astype(np.int64) - min_tables + 1
    starts = sizes_to_offsets(sizes)[:-1]

    def segmented_cumsum(values: np.ndarray) -> np.ndarray:
        sums = np.cumsum(values)
        return sums - np.repeat(sums[starts] - values[starts], sizes)

    log_increments = log_stirling_ratio(
        np.repeat(customer_counts, sizes), ranges(min_tables, sizes), discount
    )
    log_weights = segmented_cumsum(
        log_increments + np.repeat(log_new_table_weights, sizes)
    )
    cumulative_mass = segmented_cumsum(
        np.exp(
            log_weights
            - np.repeat(reduce_segments(np.maximum, log_weights, sizes), sizes)
        )
    )
    thresholds = rng.random(len(sizes)) * cumulative_mass[starts + sizes - 1]
    return min_tables + reduce_segments(
        np.add, cumulative_mass < np.repeat(thresholds, sizes), sizes
    )


def sample_table_counts(
    customer_counts: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables for each dish. Dishes with 0 or 1 customers always get that many tables."""
    table_counts = customer_counts.astype(np.int64)
    indices_to_sample = np.flatnonzero(customer_counts > 1)
    for start in range(0, len(indices_to_sample), _DISH_BATCH_SIZE):
        batch = indices_to_sample[start : start + _DISH_BATCH_SIZE]
        table_counts[batch] = _sample_inverse_cdf(
            customer_counts[batch], new_table_weights[batch], discount, rng
        )
    return table_counts


def sample_new_table_weight(
    table_counts: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's new-table weight from a gamma with mean ``strength + discount * table_counts``.

    Given this auxiliary variable, a restaurant's dishes are independent and can be sampled in separate tasks.
    """
    return rng.gamma(strength / discount + table_counts, discount)
