"""Generic DataFrame transformations, independent of domain concepts such as sites and probes.

Operators that put a whole *daily* series into one window partition assume one row per key and date, so the
date range bounds the partition size however large the table grows. Series of readings and lists of scores are
unbounded, so ``fill`` and ``ranks`` split them into blocks.
"""
