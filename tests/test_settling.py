"""How ordered decisions are spread over tasks and rounds."""

import datetime
import logging
from decimal import Decimal

import pytest
from larder.operators.scans import first_block_end


def test_blocks_end_where_a_task_is_full(spark):
    rows = spark.createDataFrame([(i,) for i in (10, 11, 12, 20, 35, 36)], "seq bigint")
    assert [first_block_end(rows, "seq", limit, 10) for limit in (1, 4, 5, 6)] == [20, 30, 30, 40]
    assert first_block_end(rows.where("seq < 0"), "seq", 4, 10) is None
