"""The model jobs on the smallest tables: what each result promises, whatever the fitted values are."""

import pytest

from playframe.learn import dataset
from playframe.plans import features


@pytest.fixture(scope="module")
def table(spark, sf_tiny):
    return dataset.play_type_table(spark, sf_tiny)


@pytest.fixture(scope="module")
def test_plays(spark, sf_tiny) -> set:
    split = features.job_holdout_split(spark, sf_tiny)
    return {(r.gameId, r.playId) for r in split.where("split = 'test'").collect()}


@pytest.mark.parametrize("job", [features.job_knn_classify, features.job_knn_classify_approx])
def test_nearest_plays(spark, sf_tiny, test_plays, job):
    rows = job(spark, sf_tiny).collect()
    assert {(r.gameId, r.playId) for r in rows} == test_plays and all(r.prediction is not None for r in rows)
