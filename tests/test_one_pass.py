"""Jobs read and spread a post history once, and hold little of it in one task."""

import os
import tempfile

from tagpulse.operators import posts as P
from tagpulse.operators.graph import answerer_memberships
from tagpulse.plans import forecast
from tagpulse.plans.bootstrap import run_bootstrap
from tagpulse.plans.history import accepted_times_of_export
from tagpulse.sources import tables
from tagpulse.sources.store import StateStore


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_passes(monkeypatch) -> list:
    passes, first_copies = [], P.earliest_copy
    monkeypatch.setattr(P, "earliest_copy", lambda *args: passes.append(1) or first_copies(*args))
    return passes


def test_readers_do_not_sort_posts_before_they_are_spread(spark, data_root):
    posts = tables.posts(spark, os.path.join(data_root, "odd"))
    assert "SortAggregate" not in plan_of(P.dedupe_posts(posts))


def test_memberships_scan_the_posts_once(spark, data_root):
    plan = plan_of(answerer_memberships(tables.posts(spark, os.path.join(data_root, "odd"))))
    assert plan.count("FileScan") == 1


def test_bootstrap_picks_first_copies_once(spark, data_root, monkeypatch):
    passes = count_passes(monkeypatch)
    store = StateStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state")
    run_bootstrap(spark, tables.posts(spark, os.path.join(data_root, "odd")), store)
    assert len(passes) == 1


def test_forecast_picks_first_copies_once(spark, data_root, monkeypatch):
    passes = count_passes(monkeypatch)
    assert forecast.forecast_answer_chance(spark, os.path.join(data_root, "odd")).count() > 0
    assert len(passes) == 1


def test_an_export_is_not_parsed_for_each_step(spark, data_root):
    export = tables.forum_export(spark, os.path.join(data_root, "odd"))
    assert not set(accepted_times_of_export(export).inputFiles()) & set(export.inputFiles())
