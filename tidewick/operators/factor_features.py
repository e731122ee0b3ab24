"""Feature engineering for factor series, with feature sets for modelling and screening."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewick.columns import (
    DAY_KEY,
    LAGGED_OUTCOMES,
    OUTCOMES,
    get_factor_columns,
    quoted,
)
from tidewick.functions.dates import day_of_cycle
from tidewick.functions.numeric import pair_difference, ratio_epsilon, ratio_filled
from tidewick.functions.windows import lag
from tidewick.kernels.ewm import Ewm
from tidewick.operators.rolling import RollingSpec, with_rolling_stats
from tidewick.operators.series import Series

# Lookback periods for the factor features, in days.
LAGS = (1, 5)
ROLLING_SIZES = (5, 10, 20)
EMA_SPANS = (10, 30, 60)

IS_SCORING = "_is_scoring"

HISTORY_SUFFIXES = (
    *(f"lag_{offset}" for offset in LAGS),
    *(f"roll_mean_{size}" for size in ROLLING_SIZES),
    *(f"roll_std_{size}" for size in ROLLING_SIZES),
    *(f"ema_{span}" for span in EMA_SPANS),
)


@dataclass(frozen=True)
class FeatureSet:
    """Configuration of the features to build. Features with a missing input column are skipped.

    Each factor in ``bases`` gets lags, rolling statistics and exponential moving averages, and each of ``pairs`` gets
    a ratio and a difference. ``full_windows`` leaves a rolling statistic null unless its window is fully populated,
    and ``filled_divisors`` treats a null divisor as a near-zero value.
    """

    bases: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]
    lagged_outcomes: bool = True
    full_windows: bool = False
    filled_divisors: bool = False

    @classmethod
    def of_families(cls, families: str, **options: bool) -> "FeatureSet":
        """Build a feature set that uses each family's first factor as a base, paired with its second factor."""
        pairs = tuple((f"{family}1", f"{family}2") for family in families)
        return cls(tuple(base for base, _ in pairs), pairs, **options)

    def available(self, columns: Sequence[str]) -> "FeatureSet":
        """Return a copy restricted to the bases and pairs present in ``columns``."""
        bases = tuple(base for base in self.bases if base in columns)
        return replace(
            self,
            bases=bases,
            pairs=tuple(pair for pair in self.pairs if set(pair) <= set(columns)),
        )

    def names(self, columns: Sequence[str]) -> list[str]:
        """Return the output feature names, including raw factors, for the given input ``columns``."""
        available = self.available(columns)
        lagged = [
            name
            for name, source in zip(LAGGED_OUTCOMES, OUTCOMES)
            if name in columns or source in columns
        ]
        return [
            *get_factor_columns(columns),
            "day_of_cycle",
            *(lagged if self.lagged_outcomes else ()),
            *(
                f"{base}_{suffix}"
                for base in available.bases
                for suffix in HISTORY_SUFFIXES
            ),
            *(
                f"{left}_{op}_{right}"
                for left, right in available.pairs
                for op in ("div", "minus")
            ),
        ]


MODEL_FEATURES = FeatureSet.of_families("deimpstv")
LEAN_FEATURES = FeatureSet.of_families("dempstv", lagged_outcomes=False)
SCREENING_FEATURES = FeatureSet.of_families(
    "deimpsv", lagged_outcomes=False, full_windows=True, filled_divisors=True
)


def with_factor_features(
    df: DataFrame,
    series: Series,
    features: FeatureSet = MODEL_FEATURES,
    keep: Sequence[str] = (),
    only: str | None = None,
) -> DataFrame:
    """Return one row per day with its key, the ``keep`` columns and ``features.names(df.columns)``.

    ``only`` names a boolean column that flags the output rows; other rows only provide lookback history. Lagged
    outcomes come from the previous row unless already present in the input. Features never depend on later days.
    """
    features = features.available(df.columns)
    names = features.names(df.columns)
    to_lag = {
        name: source
        for name, source in zip(LAGGED_OUTCOMES, OUTCOMES)
        if name in set(names) - set(df.columns)
    }
    lag_specs = {name: (source, 1) for name, source in to_lag.items()}
    lag_specs |= {
        f"{base}_lag_{offset}": (base, offset)
        for base in features.bases
        for offset in LAGS
    }
    rolling_specs = [
        RollingSpec(f"{base}_roll_{statistic}_{size}", base, statistic, size)
        for base, statistic, size in product(
            features.bases, ("mean", "std"), ROLLING_SIZES
        )
    ]
    ewm_specs = [
        Ewm(f"{base}_ema_{span}", base, span)
        for base, span in product(features.bases, EMA_SPANS)
    ]

    def add_window_features(rows: DataFrame, window: str) -> DataFrame:
        lag_cols = {
            name: lag(column, offset, window)
            for name, (column, offset) in lag_specs.items()
        }
        return with_rolling_stats(
            rows.withColumns(lag_cols), window, rolling_specs, features.full_windows
        )

    output_cols = [*series.keys, *keep, *names]
    input_df = df.selectExpr(
        *(
            quoted(name)
            for name in df.columns
            if name in {*output_cols, *to_lag.values(), only}
        )
    )
    features_df = series.with_history(
        input_df, add_window_features, max(*LAGS, *ROLLING_SIZES), ewm_specs, only
    )
    return features_df.withColumns(_build_same_day_features(features)).selectExpr(
        *map(quoted, output_cols)
    )


def with_scoring_features(
    scoring: DataFrame,
    history: DataFrame,
    series: Series,
    features: FeatureSet = MODEL_FEATURES,
) -> DataFrame:
    """Compute factor features for scoring days, warming up on ``history`` to avoid training-serving skew."""
    return with_factor_features(
        build_scoring_timeline(scoring, history, features),
        series,
        features,
        only=IS_SCORING,
    )


def build_scoring_timeline(
    scoring: DataFrame, history: DataFrame, features: FeatureSet = MODEL_FEATURES
) -> DataFrame:
    """Full outer join the scoring and history days, with ``IS_SCORING`` true for scoring days and null otherwise.

    The scoring row takes precedence when a day is in both tables. Only the base factors are read from ``history``,
    which prevents target leakage.
    """
    bases = features.available(
        [name for name in history.columns if name in scoring.columns]
    ).bases
    history_factors = history.selectExpr(
        *DAY_KEY, *(f"{base} AS _past_{base}" for base in bases)
    )
    joined = scoring.withColumn(IS_SCORING, F.lit(True)).join(
        history_factors, list(DAY_KEY), "full"
    )
    timeline = joined.withColumns(
        {base: F.expr(f"if({IS_SCORING}, {base}, _past_{base})") for base in bases}
    )
    return timeline.drop(*(f"_past_{base}" for base in bases))


def unpivot_by_base(wide_df: DataFrame, features: FeatureSet) -> DataFrame:
    """Unpivot wide features to one row per day and ``base``, with columns such as ``x_lag_1`` and ``x_div_z``."""
    columns = set(wide_df.columns)
    pair_by_base = dict(features.pairs)
    structs, unpivoted_cols = [], set()
    for base in (
        base for base in features.bases if f"{base}_{HISTORY_SUFFIXES[0]}" in columns
    ):
        sources = {f"x_{suffix}": f"{base}_{suffix}" for suffix in HISTORY_SUFFIXES}
        for op in ("div", "minus") if pair_by_base else ():
            pair_col = f"{base}_{op}_{pair_by_base.get(base)}"
            sources[f"x_{op}_z"] = pair_col if pair_col in columns else "double(NULL)"
        unpivoted_cols.update(sources.values())
        structs.append(
            f"struct('{base}' AS base, {', '.join(f'{sql} AS {name}' for name, sql in sources.items())})"
        )
    shared = [
        name
        for name in wide_df.columns
        if name not in unpivoted_cols and name not in DAY_KEY
    ]
    long_df = wide_df.selectExpr(
        *DAY_KEY, *shared, f"inline(array({', '.join(structs)}))"
    )
    return long_df.selectExpr(
        *DAY_KEY,
        "base",
        *shared,
        *(name for name in long_df.columns if name.startswith("x_")),
    )


def _build_same_day_features(features: FeatureSet) -> dict[str, Column]:
    ratio_fn = ratio_filled if features.filled_divisors else ratio_epsilon
    feature_cols = {"day_of_cycle": day_of_cycle("date_id")}
    for left, right in features.pairs:
        feature_cols[f"{left}_div_{right}"] = ratio_fn(left, right)
        feature_cols[f"{left}_minus_{right}"] = pair_difference(left, right)
    return feature_cols
