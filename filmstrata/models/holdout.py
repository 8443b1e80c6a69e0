"""Split movies into a training set, a test set and an unlabeled set to impute."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
FILL = "fill"

_HOLDOUT_MODULUS = 5


def split_by_id(has_label: Column) -> Column:
    """Assign a deterministic split: ``fill`` if unlabeled, ``test`` if the id is divisible by 5, else ``train``."""
    return F.when(
        has_label, F.when(F.col("id") % _HOLDOUT_MODULUS == 0, TEST).otherwise(TRAIN)
    ).otherwise(FILL)
