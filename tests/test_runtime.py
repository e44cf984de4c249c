"""Session helpers: the shared work folder."""

from __future__ import annotations

import os

from clicktrail.runtime import checkpoint_root, work_folder


def test_work_folders_are_new_and_below_the_shared_folder(spark):
    root = checkpoint_root(spark)
    first, second = work_folder(spark, "report"), work_folder(spark, "report")
    assert first != second
    assert os.path.commonpath([root, first]) == root
