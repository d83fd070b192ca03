"""Helpers for computing expected model results without Spark."""

import numpy as np

from daycast.models.settings import BoostSettings
from daycast.plans import training_sets_sql
from tests.comparing import run_sql

FAST_BOOST_SETTINGS = BoostSettings(trees=10, depth=2, l2=1.0)
CLASS_COUNT_COLUMNS = ["train_pos", "train_neg", "test_pos", "test_neg"]


def to_sorted_pandas(result, *sort_columns):
    """Convert a Spark DataFrame or Arrow table to a sorted pandas DataFrame."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return table.to_pandas().sort_values(list(sort_columns), ignore_index=True)


def class_counts(train_labels, test_labels):
    """Count the positive and negative train and test labels, in ``CLASS_COUNT_COLUMNS`` order."""
    return [
        int((labels == value).sum())
        for labels in (train_labels, test_labels)
        for value in (1, 0)
    ]


def rank_auc(scores, labels):
    """Compute ROC AUC from the rank sum of the positive examples."""
    not_null = scores.notna() & labels.notna()
    ranks = scores[not_null].rank()
    is_positive = labels[not_null] == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def score_pandas_frame(model, features_pdf):
    """Return the model's predicted probability for each row of a pandas DataFrame."""
    return model.probability(features_pdf[list(model.features)].to_numpy(np.float32).T)


def load_labelled_days(data_dir):
    """Compute the features, labels and split assignment for each site and day using DuckDB."""
    return to_sorted_pandas(
        run_sql(training_sets_sql.TRAINING_SET_RATIO_SPLIT, data_dir),
        "site_id",
        "obs_date",
    )
