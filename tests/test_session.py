from __future__ import annotations

from candlekit.session import sizing_conf


def test_sizing_conf_scales_with_input_and_cores():
    big = sizing_conf(100 * 2**40, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    small = sizing_conf(10 * 2**20, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert small["spark.sql.files.maxPartitionBytes"] == str(256 * 2**20)
