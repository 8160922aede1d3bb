"""Queries that save rows return the saved ones instead of working them out again."""

import os

from tagpulse.plans.history import pending_questions


def test_pending_questions_are_found_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    files = pending_questions(spark, data_dir).inputFiles()
    assert files and not any(data_dir in name for name in files)
