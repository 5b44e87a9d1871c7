"""Changes between runs of one made-up series, and the plan that counts them."""

from decimal import Decimal as D

import pandas as pd

from test_plans import plan_text
from test_incremental import inputs
from tickhouse.operators.restatements import count_changes
from tickhouse.plans import rebuild


def test_changes_of_a_series_from_run_to_run():
    for factor in (1, 10**20):  # the larger values leave 64 bits
        states = [(1, D("1.00"), 1), (3, D("3.00"), 1), (4, None, 1), (2, D("2.00"), 2), (3, D("3.01"), 4), (9, D("5.00"), 5)]
        states = pd.DataFrame([(day, v and v * factor, run) for day, v, run in states], columns=["day", "value", "starts"])
        runs = pd.DataFrame([(5, "b"), (1, "a"), (2, "a"), (4, "a")], columns=["run", "key"])
        # Day 2 changes no mean of 2 places at day 4, which has no value itself. The series sits out run 3, so all is new in run 4.
        assert count_changes(states, runs, (2,)).to_numpy().tolist() == [[1, 3, 3, 0, 0], [2, 4, 1, 0, 1], [4, 4, 4, 0, 0], [5, 5, 1, 4, 0]]


def test_bars_are_not_repeated_for_the_runs_that_saw_them(spark):
    src = inputs(spark)
    plan = plan_text(rebuild.fact_change_log(src["stock_history"], src["symbol_extracts"], src["profile_extracts"]))
    joins = [part for part in plan.split("\n\n") if "Join" in part.split("\n")[0] and "known_from" in part]
    assert "FlatMapCoGroupsInPandas" in plan and not joins
