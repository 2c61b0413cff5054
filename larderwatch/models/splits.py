"""Time-based train/test split shared by the classifiers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_FROM = date(2017, 1, 1)


def split_name(label: Column, test_from: date = TEST_FROM) -> Column:
    """Return 'unlabelled' if ``label`` is null, 'train' if the alert predates ``test_from``, and 'test' otherwise."""
    return (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("notification_date") < test_from, "train")
        .otherwise("test")
    )
