"""Models fitted across all tickers.

Spark aggregates the data into sums or counts whose size is independent of the input size, and
scores every row. Only those aggregates and the fitted parameters leave the executors.
"""
