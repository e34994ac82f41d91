"""Written tables: what they leave on disk."""

from __future__ import annotations

import os
import time

from folio.session import cut, cut_for_now


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = cut(spark.range(1000).repartition(4, "id"))
    for _ in range(50):  # they are removed in the background
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left and table.count() == 1000


def test_a_table_cut_for_now_is_gone_after_its_block(spark):
    with cut_for_now(spark.range(10)) as table:
        folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
        assert table.count() == 10 and os.path.exists(folder)
    assert not os.path.exists(folder)
