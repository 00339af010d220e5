"""Training always saves a new model version; scoring uses the newest complete one."""

import functools
import os

from fieldrank import jobs
from fieldrank.plans import model as model_lib


def test_versions(spark, sf001, monkeypatch):
    source = os.path.join(os.path.dirname(sf001), "sf0.001")
    fits = []

    def small(*args, full=model_lib.train_and_save, **kwargs):
        fits.append(args[1])
        return full(*args, n_trees=2, **kwargs)

    monkeypatch.setattr(model_lib, "train_and_save", functools.wraps(model_lib.train_and_save)(small))
    first = jobs.train_order_model(spark, source).first()
    assert first.n_trees == 2 and first.train_rows > first.holdout_rows > 0
    one = jobs.model_path(spark, source)
    assert jobs.feature_importance(spark, source).count() == 12
    jobs.train_order_model(spark, source)
    two = jobs.model_path(spark, source)
    assert fits == [one, two] and two > one
    assert jobs.score_retailers(spark, source, "2026-05-23").count() > 0  # another day fits no trees
    assert len(fits) == 2
