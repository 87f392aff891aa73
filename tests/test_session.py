"""Partition sizing for cluster runs."""

from adcredit.session import sizing_conf


def test_sizing_grows_with_input_and_is_capped():
    small = sizing_conf(10**9)
    large = sizing_conf(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == "65536"
    mid = int(sizing_conf(5 * 1024**4)["spark.sql.shuffle.partitions"])
    assert 200 < mid < 65536
    assert large["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == large["spark.sql.shuffle.partitions"]
