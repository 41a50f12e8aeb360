"""Bracket scoring and resolution on a made-up eight-team bracket."""

import pytest
from pyspark.sql import functions as F

from courtside.plans import bracket_odds as O
from courtside.plans import brackets as B
from courtside.sources.tables import BRACKET_MATCHUPS, ENTRANTS

TEAMS = "ABCDEFGH"
SEED_ONLY = {"Seed": -0.5}


def _inputs(spark, drop_rating_of=None):
    ent = [("L1", 2020, t, i + 1, i + 1) for i, t in enumerate(TEAMS)]
    first = [(1, "A", "H"), (2, "E", "D"), (3, "C", "F"), (4, "G", "B")]
    rows = [(m, 2020, t, o, "R1", "City", "ST", "Fri", "L1") for m, t, o in first]
    rows += [(m, 2020, None, None, "R2", "City2", "ST", "Sat", "L1") for m in (1, 2)]
    rows += [(1, 2020, None, None, "R3", "City3", "ST", "Sun", "L1")]
    ra = spark.createDataFrame([(t, 2020, i + 1, 0.0, 100.0, 100.0, 70.0, 100.0, 100.0, 0.0) for i, t in enumerate(TEAMS)
                                if t != drop_rating_of],
                               "team string, season int, rank int, luck double, adj_o double, adj_d double, "
                               "adj_t double, opp_o double, opp_d double, ncsos_adj_em double")
    rb = spark.createDataFrame([(t, 2020, 80.0) for t in TEAMS], "team string, season int, predictor double")
    return (spark.createDataFrame(rows, BRACKET_MATCHUPS), spark.createDataFrame(ent, ENTRANTS), ra, rb)


def test_worked_bracket_with_seed_weight(spark):
    results, unresolved = B.resolve(*_inputs(spark), SEED_ONLY, 0.0)
    got = {(r.round_no, r.matchup_id): (r.team, r.opponent, round(r.p, 4), r.winner) for r in results.collect()}
    assert got[(1, 1)] == ("A", "H", 0.9707, "A")
    assert got[(1, 2)] == ("E", "D", 0.3775, "D")
    assert got[(1, 4)] == ("G", "B", 0.0759, "B")
    assert got[(2, 2)] == ("C", "B", 0.3775, "B")
    assert got[(3, 1)] == ("A", "B", 0.6225, "A")
    assert len(got) == 7 and unresolved.count() == 0
    assert {r.location_city for r in results.where(F.col("round_no") == 3).collect()} == {"City3"}


def test_ties_go_to_the_opponent(spark):
    results, _ = B.resolve(*_inputs(spark), {}, 0.0)
    winners = {(r.round_no, r.matchup_id): r.winner for r in results.collect()}
    assert [winners[(1, m)] for m in (1, 2, 3, 4)] == ["H", "D", "F", "B"]
    assert winners[(3, 1)] == "B"


def test_unrateable_side_leaves_bracket_unresolved(spark):
    results, unresolved = B.resolve(*_inputs(spark, drop_rating_of="F"), SEED_ONLY, 0.0)
    assert results.count() == 0
    u = unresolved.collect()
    assert [(r.round_name, r.matchup_id) for r in u] == [("R1", 3)]


def test_champion_and_description(spark):
    results, _ = B.resolve(*_inputs(spark), SEED_ONLY, 0.0)
    champ = B.bracket_champions(results).first()
    assert champ.champion == "A" and champ.games == 3
    assert champ.path_p == pytest.approx(0.9707 * 0.8176 * 0.6225, abs=1e-3)
    lines = {r.matchup_id: r.line for r in B.describe_bracket_results(results).where("round_name = 'R3'").collect()}
    assert lines[1] == "A defeats B in the R3 | 0.62"


def test_round_reach_laws_and_monte_carlo(spark):
    inputs = _inputs(spark)
    reach = O.round_reach_probabilities(*inputs, SEED_ONLY, 0.0).toPandas()
    sums = reach.groupby("round_name").win_prob.sum().to_dict()
    assert sums["R1"] == pytest.approx(4) and sums["R2"] == pytest.approx(2) and sums["R3"] == pytest.approx(1)
    piv = reach.pivot(index="team", columns="round_name", values="win_prob")
    assert ((piv["R2"] <= piv["R1"] + 1e-12) & (piv["R3"] <= piv["R2"] + 1e-12)).all()
    runs = 20000
    mc = O.monte_carlo_bracket_odds(*inputs, SEED_ONLY, 0.0, runs=runs, chunk=5000).toPandas().set_index("team")
    assert mc.title_share.sum() == pytest.approx(1.0)
    for t, c in piv["R3"].items():
        assert abs(mc.title_share[t] - c) <= 4 * (c * (1 - c) / runs) ** 0.5 + 1 / runs


def test_advance_round_fills_second_round(spark):
    adv = B.advance_round(*_inputs(spark), SEED_ONLY, 0.0).orderBy("matchup_id").collect()
    assert [(r.team, r.opponent, r.location_city) for r in adv] == [("A", "D", "City2"), ("C", "B", "City2")]


def test_pick_diff(spark):
    inputs = _inputs(spark)
    assert B.pick_diff(*inputs, SEED_ONLY, 0.0, SEED_ONLY, 0.0).count() == 0
    rows = B.pick_diff(*inputs, SEED_ONLY, 0.0, {"Seed": 0.5}, 0.0).collect()
    assert len(rows) == 4
    assert all((r.p_a > 0.5) != (r.p_b > 0.5) and r.pick_a != r.pick_b for r in rows)


def test_monte_carlo_repeatable_under_repartitioning(spark):
    inputs = _inputs(spark)
    a = O.monte_carlo_bracket_odds(*inputs, SEED_ONLY, 0.0, runs=3000, chunk=700, seed=5)
    m, e, ra, rb = inputs
    b = O.monte_carlo_bracket_odds(m.repartition(3), e.repartition(5), ra.repartition(2), rb, SEED_ONLY, 0.0,
                                   runs=3000, chunk=700, seed=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = O.monte_carlo_bracket_odds(*inputs, SEED_ONLY, 0.0, runs=3000, chunk=700, seed=6)
    assert a.exceptAll(c).count() > 0


def test_no_playable_bracket_gives_typed_empty_results(spark):
    m, e, ra, rb = _inputs(spark)
    bad = m.where("round_name <> 'R3'")  # no final: the shape check fails, nothing is played
    results, unresolved = B.resolve(bad, e, ra, rb, SEED_ONLY, 0.0)
    assert results.count() == 0
    assert [r.problem for r in unresolved.collect()] == ["size"]
