"""Feature rows are stored without their arrays, and scaled by exact moments."""

import numpy as np
import pytest

from fraudlens.operators import features
from fraudlens.plans import modeling


def test_feature_array_marks_the_level(spark):
    vocabulary = features.Vocabulary(["age"], [("sex", "F"), ("sex", "M"), ("source", "Ads")])
    rows = spark.createDataFrame([(1, "F", "Ads"), (2, "M", "SEO"), (3, None, None)], "age int, sex string, source string")
    found = {r[0][0]: r[0][1:] for r in rows.select(vocabulary.feature_array()).collect()}
    assert found == {1.0: [1, 0, 1], 2.0: [0, 1, 0], 3.0: [0, 0, 0]}


def test_feature_arrays_are_not_stored(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(modeling, "materialize", lambda df: stored.append(df.columns) or df)
    rows = spark.sql("select 1L user_id, timestamp_ntz'2015-01-01 00:00:00' signup_time, timestamp_ntz'2015-02-01 00:00:00' purchase_time, "
                     "2d purchase_value, 'a' device_id, 'Ads' source, 'X' browser, 'F' sex, 3d age, '1' ip_address, 0d class, 'Y' country")
    monkeypatch.setattr(modeling, "enriched", lambda *_: rows)
    assert "features" in modeling.split_features(spark, "")[0].columns
    assert len(stored) == 3 and not any("features" in columns for columns in stored)
