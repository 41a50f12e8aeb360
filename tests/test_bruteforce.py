"""Jobs without reference SQL, checked against plain pandas versions of the same rules."""

import math
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtside.operators.gamelog import current_log
from courtside.plans import crosscheck as X
from courtside.plans import evaluation as E
from courtside.plans import gamelog as G
from courtside.plans import ratings as R
from courtside.plans import training as TR
from courtside.sources.tables import load


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    pages = R.prepared_pages(load(spark, d, "rating_pages"))
    aliases = load(spark, d, "name_aliases")
    ra = R.ingest_ratings_a(pages, aliases).cache()
    rb = R.ingest_ratings_b(pages, aliases).cache()
    return {"d": d, "log": load(spark, d, "game_log"), "entrants": load(spark, d, "entrants"), "ra": ra, "rb": rb,
            "pages": pages}


def test_name_variants(inputs):
    log = inputs["log"].select("team", "opponent").toPandas()
    names = pd.concat([log.team, log.opponent])

    def nf(s):
        s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
        return " ".join(s.casefold().split())

    counts = names.value_counts()
    df = pd.DataFrame({"name": counts.index, "n": counts.values})
    df["nf"] = df.name.map(nf)
    want = {}
    for k, g in df.groupby("nf"):
        if len(g) >= 2:
            top = g[g.n == g.n.max()].name.min()
            want[k] = (sorted(g.name), top, int(g.n.sum()))
    got = {r.normal_form: (list(r.spellings), r.usual, r.occurrences) for r in G.name_variants(inputs["log"]).collect()}
    assert got == want


def test_source_rank_agreement(inputs):
    a, b = inputs["ra"].toPandas(), inputs["rb"].toPandas()
    got = {(r.division, r.season): r for r in X.source_rank_agreement(inputs["ra"], inputs["rb"]).collect()}
    for (div, season), ga in a.groupby(["division", "season"]):
        gb = b[(b.division == div) & (b.season == season)]
        ca, cb = ga.team.value_counts(), gb.team.value_counts()
        one = set(ca[ca == 1].index) & set(cb[cb == 1].index)
        m = ga[ga.team.isin(one)][["team", "rank"]].merge(gb[gb.team.isin(one)][["team", "predictor_rank"]], on="team")
        rho = m["rank"].rank().corr(m["predictor_rank"].rank()) if len(m) >= 3 else None
        r = got[(div, season)]
        assert r.matched == len(m) and r.a_rows == len(ga) and r.b_rows == len(gb)
        assert r.max_gap == (m["rank"] - m["predictor_rank"]).abs().max()
        assert (rho is None and r.rho is None) or r.rho == pytest.approx(rho, abs=1e-12)


def test_rating_drift(inputs):
    a = inputs["ra"].toPandas()
    got = {(r.source, r.field, r.season): r for r in X.rating_drift_by_season(inputs["ra"], inputs["rb"]).collect()}
    for season, g in a.groupby("season"):
        v = g.adj_em.dropna()
        r = got[("A", "adj_em", season)]
        assert r.rows == len(v) and r.mean == pytest.approx(v.mean()) and r.stddev == pytest.approx(v.std(ddof=1))
        assert (r.min, r.max) == (v.min(), v.max())


def test_conference_strength(inputs):
    a, e = inputs["ra"].toPandas(), inputs["entrants"].toPandas()
    keys = set(zip(e.division, e.season, e.team))
    a["ent"] = [(d, s, t) in keys for d, s, t in zip(a.division, a.season, a.team)]
    got = {(r.division, r.season, r.conf): r for r in X.conference_strength(inputs["ra"], inputs["entrants"]).collect()}
    for k, g in a.groupby(["division", "season", "conf"]):
        r = got[k]
        assert (r.teams, r.entrants) == (len(g), int(g.ent.sum()))
        assert r.mean_adj_em == pytest.approx(g.adj_em.mean()) and r.best_adj_em == g.adj_em.max()


def test_record_reconciliation(inputs):
    cur = current_log(inputs["log"]).toPandas()
    got = X.record_reconciliation(inputs["ra"], inputs["log"]).toPandas()
    for r in got.sample(50, random_state=1).itertuples():
        rows = cur[(cur.team == r.team) & (cur.season == r.season) & (cur.division == r.division)]
        assert r.log_wins == (rows.wins == 1).sum() and r.log_losses == (rows.wins == 0).sum()
        assert r.unknown == rows.wins.isna().sum()
        assert r.differs == ((r.page_wins != r.log_wins) or (r.page_losses != r.log_losses))


@pytest.fixture(scope="module")
def fitted(spark, inputs):
    mg = TR.build_model_games(inputs["log"], inputs["ra"], inputs["rb"])
    rows = TR.training_rows(mg, 2025).cache()
    sel = TR.fit_win_model(rows)
    hold = E.scored(rows.where(~F.col("is_train")), sel).toPandas()
    return rows, sel, hold


def test_split_law_and_holdout_scores(fitted):
    rows, sel, hold = fitted
    pdf = rows.select("is_train").toPandas()
    n = len(pdf)
    assert abs(pdf.is_train.mean() - 0.75) <= 4 * math.sqrt(0.1875 / n)
    got = E.probability_scores(E.scored(rows.where(~F.col("is_train")), sel)).first()
    y, p = hold.label.to_numpy(), hold.p.to_numpy()
    assert got.rows == len(hold)
    assert got.accuracy == pytest.approx(((p > 0.5) == (y == 1)).mean())
    assert got.log_loss == pytest.approx(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))
    assert got.brier == pytest.approx(np.mean((p - y) ** 2))
    pos, neg = p[y == 1], p[y == 0]
    auc = np.mean([(1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg])
    assert got.auc == pytest.approx(auc)


def test_calibration_and_weights_optimal(fitted):
    rows, sel, hold = fitted
    cal = E.calibration_table(E.scored(rows.where(~F.col("is_train")), sel)).toPandas()
    assert cal.rows.sum() == len(hold)
    assert ((cal.mean_p >= (cal.bin - 1) / 10 - 1e-12) & (cal.mean_p <= cal.bin / 10 + 1e-12)).all()
    # the refit minimises 0.5|w|^2 + C * sum(log loss) on the training split: gradient ~ 0
    tr = rows.where("is_train").toPandas()
    x = np.hstack([np.ones((len(tr), 1)), tr[list(TR.FEATURE_NAMES)].to_numpy()])
    w = np.concatenate([[sel.model.intercept], sel.model.weights])
    p = 1 / (1 + np.exp(-(x @ w)))
    g = sel.c * x.T @ (p - tr.label.to_numpy())
    g[1:] += w[1:]
    assert np.abs(g).max() < 1e-6 * max(1.0, np.abs(x).max())


def test_duplicate_team_seasons_and_leakage(spark, inputs):
    a = inputs["ra"].toPandas()
    dup = R.duplicate_team_seasons(inputs["pages"], load(spark, inputs["d"], "name_aliases")).toPandas()
    want = a.groupby(["season", "team"]).size()
    assert len(dup[dup.source == "A"]) == int((want >= 2).sum())
    leak = X.rating_leakage_check(R.latest_page_per_source_season(inputs["pages"]), inputs["log"]).toPandas()
    ok = leak.first_bracket_date.notna()
    starts = pd.to_datetime(leak.first_bracket_date[ok])
    assert (leak.leak[ok] == (leak.fetched_at[ok] >= starts)).all()


def test_weight_stability_laws(spark, fitted):
    _, sel, _ = fitted
    st = E.model_weight_stability(spark, sel).toPandas()
    assert list(st.term) == list(TR.FEATURE_NAMES)
    assert np.allclose(st.weight, sel.model.weights)
    assert ((st.fold_min <= st.fold_mean + 1e-12) & (st.fold_mean <= st.fold_max + 1e-12)).all()
    assert len(sel.fold_models) == 3 and all(m.rows > 0 for m in sel.fold_models)


def test_page_revisions_against_pandas(spark, data_dir):
    from courtside.functions.html_nodes import extract_nodes
    d = f"{data_dir}/sf0.1"
    pages = load(spark, d, "rating_pages")
    usable = {r.page_id for r in R.quarantine_malformed_pages(pages).collect()}
    p = pages.where("source = 'A'").toPandas()
    p = p[~p.page_id.isin(usable) & (p.http_status == 200) & p.html.notna()]
    fields = ["rank", "wl", "adj_em", "adj_o", "adj_d", "adj_t", "luck", "opp_adj_em", "opp_o", "opp_d",
              "ncsos_adj_em", "conf"]
    firsts = {}
    for r in p.itertuples():
        n = extract_nodes(r.html)
        recs = {}
        for i in range(len(n["cells"]) // 11):
            label = n["links"][2 * i]
            recs.setdefault(label, n["cells"][11 * i:11 * i + 11] + [n["links"][2 * i + 1]])
        firsts[r.page_id] = recs
    want = set()
    for (div, season), g in p.groupby(["division", "season"]):
        order = list(g.sort_values(["fetched_at", "page_id"]).page_id)
        for old, new in zip(order, order[1:]):
            for label in set(firsts[old]) & set(firsts[new]):
                for f, a, b in zip(fields, firsts[old][label], firsts[new][label]):
                    if a != b:
                        want.add((div, season, old, new, label, f, a, b))
    got = {tuple(r) for r in R.page_revisions(pages).collect()}
    assert got == want and len(want) > 0
