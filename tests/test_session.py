"""Work folders under the checkpoint root."""

from __future__ import annotations

import os

from cinetab import jobs
from cinetab.session import checkpoint_root, work_removed_after


def test_work_folders_go_once_the_result_was_read(spark, odd_dir):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    with work_removed_after(spark):
        result = jobs.related_titles(spark, odd_dir).collect()
        made = set(os.listdir(root)) - before
    assert result and made
    assert not made & set(os.listdir(root))
