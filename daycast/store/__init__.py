"""The feature store: keyed tables, published datasets, reports and saved definitions in one shared folder.

Spark writes Parquet, CSV or JSON to a new folder, and a small JSON commit record then makes the data visible.
If a job fails partway through, the previous state remains readable. Only dashboard documents are overwritten
in place, because their consumers read from a fixed path.
"""

from daycast.store.feature_store import FeatureStore

__all__ = ["FeatureStore"]
