"""Feature store maintenance commands."""

import logging

from pyspark.sql import DataFrame, SparkSession

from daycast.store.feature_store import FeatureStore
from daycast.store.registry import ModelRegistry

log = logging.getLogger(__name__)


def compact_store(spark: SparkSession, store_dir: str) -> None:
    """Compact every table with multiple upsert batches, so that reads become a plain scan.

    No files are deleted, since running jobs and earlier commits may still reference them. Folders that the
    current tables no longer reference are logged for a retention job.
    """
    store = FeatureStore(spark, store_dir)
    store.root.require()
    for name in store.table_names():
        table = store.open(name)
        if len(table.batches()) > 1:
            table.compact()
        for folder in store.unused_folders(name):
            log.info("Not part of the current table: %s", folder)


def list_models(spark: SparkSession, store_dir: str) -> DataFrame:
    """List every registered model version with its feature view, training set and test metrics."""
    return (
        ModelRegistry(FeatureStore(spark, store_dir))
        .summary()
        .orderBy("model_name", "model_version")
    )
