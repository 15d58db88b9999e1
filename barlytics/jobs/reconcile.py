"""Reconcile incoming bars against the stored history and save the differences for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.operators.reconciliation import (
    PRICE_TOLERANCE,
    daily_findings,
    reconcile_bars,
)
from barlytics.scratch import stage
from barlytics.sources.tables import write_table


def reconcile(
    stored: DataFrame,
    incoming: DataFrame,
    breaks_path: str,
    tolerance: float = PRICE_TOLERANCE,
) -> DataFrame:
    """Write unmatched bars and price breaks to ``breaks_path`` and return the daily findings."""
    reconciled_df = stage(reconcile_bars(stored, incoming, tolerance))
    write_table(reconciled_df.where(F.col("finding").isNotNull()), breaks_path)
    return daily_findings(reconciled_df)
