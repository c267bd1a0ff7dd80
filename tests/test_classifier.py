"""The beat classifier on stored features, with a saved model, and on odd rows."""

import pytest

from beatline.operators import classifier
from beatline.schemas import FEATURE_TABLE_SCHEMA

SPLIT = "2026-03-08T00:00:00"


def test_one_label_is_enough_and_none_is_an_error(spark):
    rows = spark.createDataFrame([("x", "N", *[float(i)] * 54) for i in range(3)], FEATURE_TABLE_SCHEMA)
    assert classifier.predict(classifier.train(rows, trees=2), rows).first().predicted == "N"
    with pytest.raises(ValueError):
        classifier.train(rows.where("false"))
