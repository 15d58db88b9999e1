"""Reconcile delivered bars with the stored history, bar by bar and in both directions."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.values import any_of
from barlytics.operators.cleaning import BAR_KEY
from barlytics.operators.series import Series
from barlytics.settings import BAR_VALUES, PRICES

PRICE_TOLERANCE = 0.005
MIN_RESCALED_BAR_COUNT = 3

_SIDES = ("stored", "delivered")


def reconcile_bars(
    stored: DataFrame, delivered: DataFrame, tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Full outer join two cleaned bar tables, keeping both sides' values and adding a ``finding``.

    The finding is ``stored_only``, ``delivered_only``, ``price_break`` if a price differs by more
    than ``tolerance`` times the stored price, or null. The join key is ticker and timestamp, so a
    ticker with many bars does not skew the join.
    """
    left, right = (
        bars.select(
            *BAR_KEY, *(F.col(name).alias(f"{side}_{name}") for name in BAR_VALUES)
        )
        for side, bars in zip(_SIDES, (stored, delivered))
    )
    is_price_break = any_of(
        _abs_price_diff(name) > tolerance * F.abs(f"stored_{name}") for name in PRICES
    )
    finding = (
        F.when(F.col("delivered_close").isNull(), "stored_only")
        .when(F.col("stored_close").isNull(), "delivered_only")
        .when(is_price_break, "price_break")
    )
    return left.join(right, BAR_KEY, "full").withColumn("finding", finding)


def daily_findings(reconciled: DataFrame) -> DataFrame:
    """Summarize :func:`reconcile_bars` by ticker and date: counts, max close difference, volumes."""
    finding = F.col("finding")
    volumes = (F.sum(F.coalesce(f"{side}_volume", F.lit(0))) for side in _SIDES)
    return reconciled.groupBy("ticker", F.to_date("ts").alias("trade_date")).agg(
        *(
            F.count_if(finding == f"{side}_only").alias(f"{side}_only")
            for side in _SIDES
        ),
        F.count(_abs_price_diff("close")).alias("matched_bars"),
        F.count_if(finding == "price_break").alias("price_breaks"),
        F.max(_abs_price_diff("close")).alias("max_close_gap"),
        *(volume.alias(f"{side}_volume") for side, volume in zip(_SIDES, volumes)),
    )


def find_mismatch_runs(
    reconciled: DataFrame, tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Group a ticker's consecutive bars with the same :func:`reconcile_bars` finding into runs.

    An outage or an unapplied stock split is then one incident, not thousands of breaks. A run of at
    least three bars has a ``price_factor`` if all its delivered prices are the same positive
    multiple of the stored ones, within ``tolerance``. Large tickers are split across tasks, even
    within a single run.
    """
    ratios = [F.try_divide(f"delivered_{name}", f"stored_{name}") for name in PRICES]
    ratios = [F.coalesce(ratio, F.lit(0.0)) for ratio in ratios]
    finding = F.col("finding")
    min_ratio = F.min("least")
    max_ratio = F.max("greatest")
    is_rescaled = (min_ratio > 0) & (max_ratio <= min_ratio * (1 + tolerance))
    factor = F.when(
        is_rescaled & (F.count("*") >= MIN_RESCALED_BAR_COUNT),
        (min_ratio + max_ratio) / 2,
    )

    def flag_run_starts(window: WindowSpec) -> dict[str, Column]:
        return {"begins": ~finding.eqNullSafe(F.lag(finding).over(window))}

    def summarize_runs(mismatches: DataFrame) -> DataFrame:
        return mismatches.groupBy("ticker", "finding", "run").agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("bar_count"),
            factor.alias("price_factor"),
        )

    return (
        Series.of(reconciled, ["ticker"])
        .select(
            finding,
            F.least(*ratios).alias("least"),
            F.greatest(*ratios).alias("greatest"),
        )
        .with_windows(flag_run_starts, before=1)
        .with_running_sums({"run": F.col("begins").cast("int")})
        .where(finding.isNotNull())
        .per_series(summarize_runs)
        .drop("run")
    )


def _abs_price_diff(price_col: str) -> Column:
    return F.abs(F.col(f"delivered_{price_col}") - F.col(f"stored_{price_col}"))
