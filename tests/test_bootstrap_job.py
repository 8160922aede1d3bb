"""The bootstrap job writes statistics, profiles, quarantine and readable pending text."""

import os
import tempfile

from tagpulse.functions.keys import tag_key
from tagpulse.operators import graph as G
from tagpulse.operators import posts as P
from tagpulse.operators import responses as R
from tagpulse.operators import stats as S
from tagpulse.plans.bootstrap import PROFILES_SCHEMA, run_bootstrap
from tagpulse.plans.update import STATS_SCHEMA, read_pending
from tagpulse.sources import tables
from tagpulse.sources.post_log import parse_post_lines, read_post_log_text
from tagpulse.sources.store import VERSION_COLUMN, StateStore

from compare import diff, spark_rows


def test_bootstrap_outputs(spark, data_root):
    posts = tables.posts(spark, os.path.join(data_root, "odd"))
    store = StateStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state")
    v = run_bootstrap(spark, posts, store)

    stats = store.read("stats", v, STATS_SCHEMA).drop(VERSION_COLUMN)
    assert diff(spark_rows(stats), spark_rows(S.tag_stats(R.question_responses(posts)))) is None
    profiles = store.read("profiles", v, PROFILES_SCHEMA).drop(VERSION_COLUMN)
    assert diff(spark_rows(profiles), spark_rows(G.answerer_profiles(G.answerer_memberships(posts)))) is None
    quarantine = store.read("quarantine", v, "post_id bigint, post_type int, batch_end timestamp, reason string")
    assert quarantine.count() == P.invalid_posts(posts).count()

    run_id = store.versions("stats")[v]
    good, _ = parse_post_lines(read_post_log_text(spark, f"{store.run_path('pending_text', run_id)}/v={v}"))
    pending = R.pending_questions(posts, R.question_responses(posts))
    assert diff(spark_rows(good.select("post_id")), spark_rows(pending.select("post_id"))) is None
    expected = pending.select("post_id", tag_key("tags"), "created_at", "user_id", "batch_end")
    assert diff(spark_rows(read_pending(store, v)), spark_rows(expected)) is None
