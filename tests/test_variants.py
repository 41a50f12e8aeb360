"""Pool brackets, power ratings, name help and model variants against plain versions, on small made-up tables."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.functions.names import normal_form
from courtside.operators.features import FEATURE_NAMES
from courtside.operators.logistic import ModelSpec, UnfinishedFit, fit_many
from courtside.plans import bracket_odds as O
from courtside.plans import name_help as N
from courtside.plans import variants as V
from courtside.sources.tables import GAME_LOG


def test_best_pool_bracket_against_every_filling(spark):
    """Made-up brackets of 8 and 2 entrants."""
    r = random.Random(6)
    rows, best = [], {}
    for division, size in (("L1", 8), ("L2", 2), ("L3", 8)):
        strength = [r.random() + 0.1 for _ in range(size)]
        reach = {e: 1.0 for e in range(size)}
        points, rounds = {}, size.bit_length() - 1
        for k in range(1, rounds + 1):
            block = 2 ** k
            won = {e: reach[e] * sum(reach[o] * strength[e] / (strength[e] + strength[o]) for o in range(size)
                                     if o // block == e // block and o // (block // 2) != e // (block // 2)) for e in range(size)}
            reach = won
            for e in range(size):
                points[k, e] = won[e] * 2 ** (k - 1)
                rows.append((division, 2020, k, f"R{k}", e // block + 1, f"t{e}", won[e]))

        def fillings(k: int, slot: int, points=points):
            """(winner, points) of every way to fill the slot and those below."""
            if k == 0:
                return [(slot, 0.0)]
            return [(w, a + b + points[k, w]) for (x, a), (y, b) in itertools.product(fillings(k - 1, 2 * slot), fillings(k - 1, 2 * slot + 1)) for w in (x, y)]

        best[division] = max(p for _, p in fillings(rounds, 0))
    probs = spark.createDataFrame(rows, "division string, season int, round_no int, round_name string, matchup_id int, team string, win_prob double")
    got = O.best_pool_bracket(probs).collect()
    assert {d: sum(x.expected_points for x in got if x.division == d) for d in best} == pytest.approx(best)
    picks = {(x.division, int(x.round_name[1:]), x.matchup_id): x.pick for x in got}
    assert len(picks) == len(got) == 7 + 1 + 7
    assert all(pick in (picks[d, k - 1, 2 * m - 1], picks[d, k - 1, 2 * m]) for (d, k, m), pick in picks.items() if k > 1)
    assert O.best_pool_bracket(probs.where("false")).isEmpty()


def log_rows(spark, rows):
    """Current log rows from (entry_id, season, team, opponent, team_score, opponent_score) and more by name."""
    names = GAME_LOG.names
    full = []
    for entry, season, team, opponent, own, other, more in rows:
        row = dict.fromkeys(names) | {"entry_id": entry, "season": season, "team": team, "opponent": opponent, "team_score": own,
                                      "opponent_score": other, "division": "L1"} | more
        full.append(tuple(row[n] for n in names))
    return spark.createDataFrame(full, GAME_LOG)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_alias_suggestions_against_all_pairs(spark):
    """Made-up names, near and far from the rated ones."""
    r = random.Random(9)
    rated = {"".join(r.choice("abc é") for _ in range(r.randint(1, 12))).strip() or "x" for _ in range(60)}
    asked = {"".join(r.choice("abcÉ") for _ in range(r.randint(1, 12))) for _ in range(40)} | {"zzzzzzzzzzzzzzzzzzzz", "q", next(iter(rated)).upper()}
    unmatched = spark.createDataFrame([(2020, n, True, i % 2 == 0, 1) for i, n in enumerate(sorted(asked))], "season int, name string, missing_a boolean, missing_b boolean, games long")
    a = spark.createDataFrame([(2020, t) for t in rated] + [(2021, n) for n in asked], "season int, team string")
    b = spark.createDataFrame([(2021, "x")], "season int, team string")
    want = set()
    for n in asked:
        away = {t: edits(normal_form(n), normal_form(t)) for t in rated}
        want |= {(2020, n, "A", t, d) for t, d in away.items() if d == min(away.values())}
    assert {tuple(x) for x in N.alias_suggestions(unmatched, a, b).select("season", "name", "source", "suggestion", "distance").collect()} == want


def test_name_rule_gain(spark):
    """Made-up names: exact, other case and end spaces, a leading space, two loose matches, none."""
    bracket = {"round_name": "Final"}
    log = log_rows(spark, [(1, 2020, "Straße", "Ab", None, None, bracket), (2, 2020, "STRASSE ", " Ab", None, None, bracket), (3, 2020, "Cd", "None", None, None, bracket),
                           (4, 2020, "Not In Brackets", "Ab", None, None, {})])
    a = spark.createDataFrame([(2020, "Straße"), (2020, "AB  "), (2020, "cd"), (2020, "CD")], "season int, team string")
    got = {x.source: tuple(x)[2:] for x in N.name_rule_gain(log, a, a.where("false")).select("season", "source", "names", "exact", "loose", "ambiguous").collect()}
    assert got == {"A": (6, 1, 4, 1), "B": (6, 0, 0, 0)}


def test_weighted_fit_equals_repeated_rows(spark):
    r = np.random.default_rng(1)
    rows = [(float(a), float(b), int(r.random() < 1 / (1 + np.exp(-a))), [0], float(1 + i % 3)) for i, (a, b) in enumerate(r.standard_normal((200, 2)))]
    once = spark.createDataFrame(rows, "a double, b double, label int, models array<int>, weight double")
    repeated = once.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("weight").cast("int"))))
    by_weight = fit_many(once, ["a", "b"], "label", "models", {0: ModelSpec(0.7, [True, True], weighted=True)}, weight_col="weight")[0]
    by_copies = fit_many(repeated, ["a", "b"], "label", "models", {0: ModelSpec(0.7, [True, True])})[0]
    assert np.allclose(by_weight.weights, by_copies.weights) and by_weight.rows == 200 and by_copies.rows == repeated.count()
    with pytest.raises(UnfinishedFit):
        fit_many(once, ["a", "b"], "label", "models", {0: ModelSpec(0.7, [True, True])}, max_iter=2)


@pytest.fixture(scope="module")
def model_rows(spark):
    """Made-up games of six seasons in which the lower seed number mostly wins."""
    r = np.random.default_rng(3)
    rows = []
    for i in range(600):
        x = r.standard_normal(len(FEATURE_NAMES))
        seed = int(r.integers(-8, 9))
        rows.append((2010 + i % 6, int(r.random() < 1 / (1 + np.exp(0.3 * seed))), bool(r.random() < 0.75), int(r.integers(1, 4)), *(float(seed) if n == "Seed" else float(v) for n, v in zip(FEATURE_NAMES, x, strict=True))))
    return spark.createDataFrame(rows, "season int, label int, is_train boolean, fold int, " + ", ".join(f"{n} double" for n in FEATURE_NAMES)).cache()


def test_a_season_has_a_model_of_earlier_seasons_only(spark, model_rows):
    models = {m.season: m for m in V.models_by_season(model_rows, [2011, 2013, 2015]).collect()}
    spoilt = model_rows.withColumn("label", F.when(F.col("season") >= 2013, 1 - F.col("label")).otherwise(F.col("label")))
    again = {m.season: m for m in V.models_by_season(spoilt, [2013, 2015]).collect()}
    assert models.keys() == {2013, 2015}
    assert np.allclose(models[2013].weights, again[2013].weights) and not np.allclose(models[2015].weights, again[2015].weights)


def test_oversampled_upsets_weigh_as_much_as_other_games(model_rows):
    weighted = V.with_upset_weight(model_rows)
    sums = dict(weighted.where("is_train").groupBy("upset").agg(F.sum("weight")).collect())
    assert sums[True] == pytest.approx(sums[False]) and weighted.where("upset and Seed = 0").isEmpty()
    plain, more = sorted(V.upset_oversampling(model_rows).collect(), key=lambda x: x.model != "plain")
    assert (plain.games, plain.upsets) == (more.games, more.upsets) and more.called >= plain.called and more.called_right <= more.upsets
