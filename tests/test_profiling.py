import math

import pytest
from cardsentry.operators import datasets


def test_select_features_names_every_missing_column(spark, sf001):
    df = spark.read.parquet(f"{sf001}/training_rows.parquet").drop("txn_count_1h", "amount_zscore_vs_24h")
    with pytest.raises(datasets.MissingFeatures) as e:
        datasets.select_features(df, keys=["row_id"])
    assert "txn_count_1h" in str(e.value) and "amount_zscore_vs_24h" in str(e.value)
