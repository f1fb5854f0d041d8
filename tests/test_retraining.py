"""Choosing between the saved classifiers and ones fitted on fresh posts."""

from __future__ import annotations

import datetime as dt

from postlens.operators import models as model_ops
from postlens.plans import corpus, retraining, training
from tests.conftest import sf_dir


def test_the_better_version_is_kept_for_scoring(spark, tmp_path):
    folder = sf_dir("sf0.001")
    trained = training.train_models(spark, folder)
    out = str(tmp_path / "first")
    got = {(r.model, r.version): r for r in retraining.retrain_on_fresh_posts(
        spark, folder, trained=trained, out_dir=out).collect()}
    assert len(got) == 4 and len({r.n_test for r in got.values()}) == 1

    posts = corpus.labelled(spark, folder, carry=("created_at",)).collect()
    cutoff = retraining.CUTOFF.replace(tzinfo=None)
    seen = {r.clean_text for r in posts if r.created_at < cutoff} | {
        r.clean_text for r in spark.read.parquet(f"{folder}/training_posts.parquet").collect()}
    test = [r for r in posts if r.created_at >= cutoff and r.clean_text not in seen]
    rows = spark.createDataFrame(test)
    for name in model_ops.MODEL_NAMES:
        best = max(("current", "fresh"), key=lambda v: got[name, v].weighted_f1)
        assert [v for v in ("current", "fresh") if got[name, v].chosen] == [best]
        found = model_ops.predict(retraining.load_chosen(spark, out, name), rows,
                                  keep=("category",)).collect()
        right = sum(r.predicted == r.category for r in found) / len(test)
        assert abs(got[name, best].accuracy - right) < 1e-9

    # Nothing to test on, then nothing to fit on: the current models stay.
    for year in (2030, 2000):
        rows = retraining.retrain_on_fresh_posts(
            spark, folder, dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc), trained).collect()
        assert {r.version for r in rows if r.chosen} == {"current"}
