"""Clustering, linking and learned models: checked by their defining properties."""

from __future__ import annotations

import numpy as np
import pytest

from citylayers.operators import learning
from citylayers.plans.inputs import silver_requests


@pytest.mark.parametrize("job", [learning.complaint_type_classifier, learning.resolution_hours_regressor, learning.monthly_volume_forecast])
def test_models_compute_their_input_once(spark, small_dir, job):
    silver = silver_requests(spark, small_dir)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    assert job(silver.mapInPandas(counted, silver.schema)).count() > 0
    assert read.value == silver.count()
