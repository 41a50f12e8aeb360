"""Title odds by day and names matched by record, against plain versions on made-up tables."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import pytest

from courtside.operators.features import A_VALUES, B_VALUES
from courtside.plans import record_match as M
from courtside.plans.title_odds import title_odds_by_day
from courtside.sources.tables import BRACKET_MATCHUPS, ENTRANTS, GAME_LOG

ROUNDS = {8: ["R1", "R2", "R3"], 2: ["Final"]}


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def plain_odds(teams: list[str], rpi: dict[str, int], rounds: list[str], rows: list[dict], day: dt.date | None) -> dict[str, float]:
    """Every way the open games can end, weighed by its chance."""
    said = defaultdict(set)
    for r in rows:
        if day and r["game_date"] <= day and r["wins"] is not None:
            a, b = r["team"].strip().lower(), r["opponent"].strip().lower()
            said[r["round_name"], frozenset((a, b))].add(a if r["wins"] == 1 else b)
    odds = dict.fromkeys(teams, 0.0)

    def play(sides: list[tuple[str, bool]], k: int, chance: float) -> None:
        if len(sides) == 1:
            odds[sides[0][0]] += chance
            return
        games = []
        for (a, sure_a), (b, sure_b) in zip(sides[::2], sides[1::2], strict=True):
            won = said[rounds[k], frozenset((a.lower(), b.lower()))]
            if sure_a and sure_b and len(won) == 1 and a.lower() != b.lower():
                games.append([((a if a.lower() in won else b, True), 1.0)])
            else:
                p = 1 / (1 + math.exp(-(0.2 - 0.3 * (rpi[a] - rpi[b]))))
                games.append([((a, False), p), ((b, False), 1 - p)])
        for ends in itertools.product(*games):
            play([e[0] for e in ends], k + 1, chance * math.prod(e[1] for e in ends))

    play([(t, True) for t in teams], 0, 1.0)
    return odds


def test_title_odds_against_every_outcome(spark):
    """A made-up bracket of 8 with a corrected view, contradictions and two names of one form, one of 2 without results, and one that can't be rated."""
    r = random.Random(5)
    fields = {"L1": ["Ab", "Cd", "Ef", "Gh", "Ij", "Kl", "Mn", "MN"], "L2": ["X", "Y"], "L3": ["P", "Q"]}
    rpi = {t: i + 1 for teams in fields.values() for i, t in enumerate(r.sample(teams, len(teams)))}
    matchups, rated = [], []
    for division, teams in fields.items():
        for k, name in enumerate(ROUNDS[len(teams)]):
            for m in range(len(teams) >> (k + 1)):
                sides = {"team": teams[2 * m], "opponent": teams[2 * m + 1]} if k == 0 else {}
                matchups.append({"division": division, "season": 2020, "round_name": name, "matchup_id": m + 1} | sides)
        rated += [t for t in teams if t != "Q"]
    entrants = [{"division": d, "season": 2020, "team": t, "seed": 1, "rpi": rpi[t]} for d, teams in fields.items() for t in teams]
    games = [(3, "R1", "ab ", "CD", 1), (3, "R1", "Cd", "Ab", 0), (3, "R1", "Ef", "Gh", 0), (4, "R1", "Ij", "Kl", 1), (4, "R1", "Mn", "MN", 1), (5, "R2", "Gh", "Ab", 1),
             (6, "R1", "Gh", "Ef", 0), (7, "R2", "Ij", "Mn", 1), (8, "R3", "Ij", "Gh", None), (9, "R1", "Kl", "Ab", 1)]
    rows = [{"entry_id": i, "season": 2020, "division": "L1", "game_date": dt.date(2020, 3, day), "round_name": k, "team": a, "opponent": b, "wins": w, "recorded_at": dt.datetime(2020, 4, 1)}
            for i, (day, k, a, b, w) in enumerate(games)]
    old = rows[0] | {"wins": 0, "recorded_at": dt.datetime(2020, 3, 4)}  # corrected later
    a = spark.createDataFrame([(2020, t, *[1.0] * len(A_VALUES)) for t in rated], "season int, team string, " + ", ".join(f"{c} double" for c in A_VALUES))
    b = spark.createDataFrame([(2020, t, *[1.0] * len(B_VALUES)) for t in rated], "season int, team string, " + ", ".join(f"{c} double" for c in B_VALUES))
    got = defaultdict(dict)
    for x in title_odds_by_day(table(spark, GAME_LOG, [*rows, old]), table(spark, BRACKET_MATCHUPS, matchups), table(spark, ENTRANTS, entrants), a, b, {"RPI": -0.3}, 0.2).collect():
        got[x.division, x.day_no, x.game_date][x.team] = x.title_p
    days = [None, *sorted({x["game_date"] for x in rows})]
    assert got.keys() == {("L1", i, d) for i, d in enumerate(days)} | {("L2", 0, None)}
    for (division, _, day), odds in got.items():
        teams = fields[division]
        assert odds == pytest.approx(plain_odds(teams, rpi, ROUNDS[len(teams)], rows if division == "L1" else [], day))
    assert got["L1", 3, dt.date(2020, 3, 5)]["Ab"] == 0 < got["L1", 4, dt.date(2020, 3, 6)]["Ab"]


def test_names_matched_by_record_against_all_pairs(spark):
    """Made-up records: names spelt differently in some seasons, equal records, a repeated rating, and a season without ratings."""
    r = random.Random(8)
    names = {f"Long Name {i}": f"L.N. {i}" for i in range(6)} | {"Séame": "SEAME"}
    log, rated, records, repeats = [], [], {}, []
    for division, season in itertools.product(("L1", "L2"), range(2010, 2016)):
        for name, label in names.items():
            won, lost = r.randint(0, 2), r.randint(0, 1)
            records[division, season, name] = (won, lost)
            for i, w in enumerate([1] * won + [0] * lost + [None]):
                spelling = name.upper() if i == 1 else name
                log.append({"entry_id": len(log), "division": division, "season": season, "team": spelling, "opponent": "Z", "wins": w, "recorded_at": dt.datetime(2020, 1, 1)})
            log.append(log[-1] | {"entry_id": len(log), "wins": 1, "round_name": "Final"})
            if season > 2010:
                as_logged = season == 2013 and name.endswith("1")
                rated.append((division, season, name if as_logged else label, won, lost))
                if name.endswith("2"):
                    repeats.append((division, season, label, 9, 9))
    ratings = spark.createDataFrame(rated + repeats, "division string, season int, team string, wins int, losses int")
    want = {}
    for division in ("L1", "L2"):
        for name in list(names)[:-1]:
            pairs = {}
            for label in list(names.values())[:-1]:
                loose = [s for s in range(2011, 2016) if not (s == 2013 and (name.endswith("1") or label.endswith("1")))]
                of = {s: {(w, l) for d, y, t, w, l in rated if (d, y, t) == (division, s, label)} for s in loose}
                pairs[label] = (len(loose), sum(records[division, s, name] in of[s] for s in loose))
            most = max(same for _, same in pairs.values())
            want |= {("A", division, name.lower(), label): x for label, x in pairs.items() if x[1] == most > 0}
    matches = M.match_names_by_record(table(spark, GAME_LOG, log), ratings, ratings.where("false")).cache()
    got = {(x.source, x.division, x.normal_form, x.team): (x.seasons, x.same_record) for x in matches.collect()}
    assert got == want and matches.where("initcap(normal_form) != log_name").isEmpty()

    sure = spark.createDataFrame([("A", "L1", "long name 1", "L.N. 1", "Long Name 1", 4, 4), ("A", "L1", "long name 3", "L.N. 3", "Long Name 3", 4, 4),
                                  ("A", "L1", "long name 3", "L.N. 4", "Long Name 3", 4, 4), ("B", "L1", "long name 5", "L.N. 5", "Long Name 5", 4, 4)], matches.select(
        "source", "division", "normal_form", "team", "log_name", "seasons", "same_record").schema)
    one = ratings.where("division = 'L1'")
    added = M.with_matched_names(one, sure, "A").exceptAll(one).select("season", "team").collect()
    assert sorted(tuple(x) for x in added) == [(s, "Long Name 1") for s in (2011, 2012, 2014, 2015)]
