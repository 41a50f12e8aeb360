"""Classification report and alias audits on made-up rows."""

import pytest

from courtside.operators.aliases import alias_chains, alias_conflicts, apply_aliases
from courtside.plans.evaluation import classification_report
from courtside.sources.tables import NAME_ALIASES


def test_report_hand_case(spark):
    rows = [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 5
    df = spark.createDataFrame(rows, "label int, pred int")
    got = {r.row_label: r for r in classification_report(df).collect()}
    assert got["0"].precision == pytest.approx(0.7143, abs=1e-4) and got["0"].support == 6
    assert got["1"].recall == pytest.approx(0.5) and got["1"].f1 == pytest.approx(0.5714, abs=1e-4)
    assert got["micro avg"].f1 == pytest.approx(0.7) and got["micro avg"].support == 10
    assert got["macro avg"].f1 == pytest.approx(0.6703, abs=1e-4)
    assert got["weighted avg"].precision == pytest.approx(0.6952, abs=1e-4)


def test_never_predicted_class_has_zero_precision(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "label int, pred int")
    got = {r.row_label: r for r in classification_report(df).collect()}
    assert got["1"].precision == 0.0 and got["1"].f1 == 0.0


def _aliases(spark):
    # made-up alias rows covering a chain, a conflict, a repeat, stray space and a byte-order mark
    rows = [("A", "a", "b"), ("A", "b", "c"), ("A", "x", "y"), ("A", "x", "z"), ("A", "r", "s"), ("A", "r", "s"),
            ("A", "t ", "u"), ("A", "﻿m", "n"), ("A", "p", "q"), ("A", "q", "p")]
    return spark.createDataFrame(rows, NAME_ALIASES)


def test_one_hop_exact_lookup(spark):
    names = spark.createDataFrame([("A", "a"), ("A", "x"), ("A", "m"), ("A", "t")], "source string, label string")
    got = {r.label: (r.team, r.status) for r in apply_aliases(names, "label", _aliases(spark), status_col="status").collect()}
    assert got == {"a": ("b", "mapped"), "x": ("x", "conflict"), "m": ("m", "unmapped"), "t": ("t", "unmapped")}


def test_alias_audits(spark):
    probs = {(r.alias, r.problem) for r in alias_conflicts(_aliases(spark)).collect()}
    assert {("x", "conflict"), ("a", "chain"), ("r", "repeat"), ("t ", "whitespace"), ("﻿m", "mark")} <= probs
    chains = {r.alias: (r.next, r.cycle) for r in alias_chains(_aliases(spark)).collect()}
    assert chains["a"] == (["c"], False)
    assert chains["p"] == (["p"], True) and chains["q"] == (["q"], True)


def test_only_the_rows_of_a_circle_are_cycles(spark):
    # made-up aliases: x and y name each other, x also leads out; q names only itself
    rows = [("A", "x", "y"), ("A", "y", "x"), ("A", "x", "z"), ("A", "z", "w"), ("A", "q", "q")]
    got = {(r.alias, r.canonical): r.cycle for r in alias_chains(spark.createDataFrame(rows, NAME_ALIASES)).collect()}
    assert got == {("x", "y"): True, ("y", "x"): True, ("x", "z"): False}


def test_parts_of_names_are_never_broadcast(spark):
    from courtside.plans.name_help import sharing_a_part
    place = "season int, source string, "
    wanted = spark.createDataFrame([(2010, "A", "north hill")], place + "name_form string")
    rated = spark.createDataFrame([(2010, "A", "north hall"), (2010, "A", "quite another"), (2011, "A", "north hill")], place + "form string")
    pairs = sharing_a_part(wanted, rated, 2)
    assert [r.form for r in pairs.collect()] == ["north hall"]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
