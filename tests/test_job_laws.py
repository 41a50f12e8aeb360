"""Laws the model and maintenance jobs must satisfy, on the smallest sample."""

import pytest

from courtside import jobs
from courtside.operators.features import FEATURE_NAMES
from courtside.plans import training as TR


@pytest.fixture(scope="module")
def d(data_dir):
    return f"{data_dir}/sf0.001"


def test_cv_grid_and_split_laws(spark, d):
    grid = jobs.cv_grid_scores(spark, d).toPandas()
    rows = jobs.model_rows(spark, d)
    n_train = rows.where("is_train").count()
    assert len(grid) == 30 and grid.groupby("c").rows.sum().eq(n_train).all()
    chosen = grid[grid.chosen]
    assert len(chosen) == 3 and chosen.c.nunique() == 1
    means = grid.groupby("c").accuracy.mean()
    assert means[chosen.c.iloc[0]] == means.max() and chosen.c.iloc[0] == means[means == means.max()].index.min()


def test_ablation_laws(spark, d):
    ab = jobs.feature_ablation(spark, d).toPandas()
    assert list(ab.dropped) == ["none", *FEATURE_NAMES]
    assert ab.holdout_rows.nunique() == 1 and ab.accuracy.between(0, 1).all()
    base = ab.accuracy[ab.dropped == "none"].iloc[0]
    assert (ab.delta_accuracy - (ab.accuracy - base)).abs().max() < 1e-12


def test_backtest_train_rows_law(spark, d):
    bt = jobs.rolling_season_backtest(spark, d).toPandas()
    rows = TR.training_rows(jobs.model_games(spark, d), None).groupBy("season").count().toPandas()
    counts = dict(zip(rows.season, rows["count"]))
    for r in bt.itertuples():
        assert r.train_rows == sum(v for s, v in counts.items() if s < r.season)
        assert r.test_rows == counts[r.season]
        assert len([s for s in counts if s < r.season]) >= 3


def test_incremental_table_matches_full_build(spark, d):
    inc = jobs.incremental_model_games(spark, d)
    again = jobs.incremental_model_games(spark, d)
    full = jobs.model_games(spark, d)
    key = ["season", "game_date", "winner", "rows_in_key"]
    assert inc.count() == again.count() == full.select(*key).distinct().count()
    assert inc.select(*key).exceptAll(full.select(*key).distinct()).count() == 0


def test_refresh_all_counts(spark, d):
    got = {r.table_name: r.rows for r in jobs.refresh_all(spark, d).collect()}
    assert got["ingest_ratings_a"] == jobs.ratings_a(spark, d).count()
    assert got["build_model_games"] == jobs.model_games(spark, d).count()
    assert got["audit_summary"] == 1 and got["train_win_model"] == len(FEATURE_NAMES) + 1
    again = {r.table_name: r.rows for r in jobs.refresh_all(spark, d).collect()}
    assert again == got
