"""Rules that map a forecast to an allocation: 0 is all cash, 1 is fully invested, 2 is 2x market exposure.

No rule returns null. A missing forecast is treated as no signal: a return of 0 or a probability of 0.5.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewick.functions.numeric import Operand, as_column, clip, null_to_zero

MIN_ALLOCATION = 0.0
NEUTRAL = 1.0
MAX_ALLOCATION = 2.0
NEUTRAL_PROBABILITY = 0.5

# An expected daily return smaller in magnitude than this is treated as noise.
RETURN_DEAD_ZONE = 0.0005

# The threshold rule takes this position whenever the expected return exceeds the hurdle rate.
THRESHOLD_POSITION = 0.600132
THRESHOLD_HURDLE_RATE = 9.43717e-05


@dataclass(frozen=True)
class Blend:
    """Settings for blending a direction classifier and two return regressors. Each field is a number or a column."""

    dead_zone: Operand = 0.015
    gain: Operand = 6.0
    w_classifier: Operand = 0.7
    w_boosted: Operand = 0.3
    w_deep: Operand = 0.0


DEFAULT_BLEND = Blend()


def clip_allocation(allocation: Operand) -> Column:
    """Clip ``allocation`` to the allowed range."""
    return clip(allocation, MIN_ALLOCATION, MAX_ALLOCATION)


def alloc_linear(
    expected: Operand, gain: float = 50.0, dead_zone: float = RETURN_DEAD_ZONE
) -> Column:
    """Allocate ``NEUTRAL`` plus ``gain`` times the expected return, clipped; stay neutral inside the dead zone."""
    expected = null_to_zero(expected)
    return F.when(F.abs(expected) < dead_zone, NEUTRAL).otherwise(
        clip_allocation(NEUTRAL + gain * expected)
    )


def alloc_scaled(expected: Operand, gain: float = 400.0) -> Column:
    """Allocate ``gain`` times the expected return, clipped, so a non-positive forecast takes no position."""
    return clip_allocation(gain * null_to_zero(expected))


def alloc_threshold(
    expected: Operand,
    hurdle: float = THRESHOLD_HURDLE_RATE,
    position: float = THRESHOLD_POSITION,
    low: float = MIN_ALLOCATION,
    high: float = MAX_ALLOCATION,
) -> Column:
    """Allocate ``position`` if the expected return is strictly above ``hurdle``, else 0; clip both to [low, high]."""
    invested_alloc, cash_alloc = (
        float(min(max(size, low), high)) for size in (position, 0.0)
    )
    return F.when(as_column(expected) > hurdle, invested_alloc).otherwise(cash_alloc)


def alloc_from_return(
    expected: Operand, dead_zone: Operand = RETURN_DEAD_ZONE, gain: Operand = 250.0
) -> Column:
    """Map the expected return through a tanh curve centered on neutral; stay neutral inside the dead zone."""
    expected = as_column(expected)
    allocation = NEUTRAL + F.tanh(as_column(gain) * expected)
    return F.when(F.abs(expected) >= as_column(dead_zone), allocation).otherwise(
        NEUTRAL
    )


def alloc_from_probability(
    p_up: Operand,
    dead_zone: Operand = DEFAULT_BLEND.dead_zone,
    gain: Operand = DEFAULT_BLEND.gain,
) -> Column:
    """Apply the tanh rule of ``alloc_from_return`` to ``p_up - 0.5``."""
    return alloc_from_return(as_column(p_up) - NEUTRAL_PROBABILITY, dead_zone, gain)


def alloc_from_candle_probability(p_up: Operand) -> Column:
    """Clip ``p_up`` to [0, 1] and apply the more conservative probability rule used for candle markets."""
    return alloc_from_probability(clip(p_up, 0.0, 1.0), dead_zone=0.02, gain=4.0)


def alloc_by_model_kind(model: Operand, p_up: Operand, expected: Operand) -> Column:
    """Apply the candle rule for each row's model type: probability for ``cls``, expected return for ``reg``."""
    return F.when(
        as_column(model) == "cls", alloc_from_candle_probability(p_up)
    ).otherwise(alloc_from_return(expected))


def alloc_ensemble(
    allocations: Sequence[Operand], weights: Sequence[Operand]
) -> Column:
    """Return the weighted mean of the allocations, or the first allocation if the total weight is not positive."""
    weighted_allocs = [
        as_column(weight) * as_column(alloc)
        for alloc, weight in zip(allocations, weights, strict=True)
    ]
    total_weight = reduce(add, map(as_column, weights))
    mean = F.try_divide(reduce(add, weighted_allocs), total_weight)
    return clip_allocation(
        F.when(total_weight > 0, mean).otherwise(as_column(allocations[0]))
    )


def alloc_fallback(forecast: Operand, allocation: Operand, fallback: Operand) -> Column:
    """Return ``allocation``, or ``fallback`` where the model failed and the forecast is null."""
    return F.when(as_column(forecast).isNull(), as_column(fallback)).otherwise(
        as_column(allocation)
    )


def blend_allocations(blend: Blend = DEFAULT_BLEND) -> dict[str, Column]:
    """Build per-model and blended allocations from the ``p_up``, ``boosted_pred`` and ``deep_pred`` columns.

    On failure, the classifier falls back to neutral, the boosted regressor to cash, and the deep regressor to the
    classifier's allocation.
    """
    classifier_alloc = alloc_from_probability("p_up", blend.dead_zone, blend.gain)
    model_allocs = {
        "alloc_classifier": classifier_alloc,
        "alloc_boosted": alloc_threshold("boosted_pred"),
        "alloc_deep": alloc_fallback(
            "deep_pred", alloc_threshold("deep_pred"), classifier_alloc
        ),
    }
    weights = (blend.w_classifier, blend.w_boosted, blend.w_deep)
    return {
        **model_allocs,
        "allocation": alloc_ensemble(list(model_allocs.values()), weights),
    }


def shrink_to_neutral(allocation: Operand, k: Operand) -> Column:
    """Shrink the allocation toward neutral by scaling its deviation by ``k``."""
    return NEUTRAL + as_column(k) * (as_column(allocation) - NEUTRAL)


def momentum_signal(columns: Sequence[str]) -> Column:
    """Compute the previous day's excess return from the highest-priority source in ``columns``.

    The source depends only on which columns exist. A null is treated as 0 and never falls back to the next source.
    """
    if "lagged_market_forward_excess_returns" in columns:
        return null_to_zero("lagged_market_forward_excess_returns")
    if "lagged_forward_returns" in columns and "risk_free_rate" in columns:
        return null_to_zero("lagged_forward_returns") - null_to_zero("risk_free_rate")
    return F.lit(0.0)
