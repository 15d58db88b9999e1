"""DataFrame transformations.

Unless an operator states otherwise, ``bars`` must be clean: columns ``ticker, ts, open, high, low,
close, volume``, with non-null, finite values and one row per ticker and timestamp.
"""
