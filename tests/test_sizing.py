"""Partition sizing scales scan splits and shuffle partitions with the input and the cluster."""

import pytest

from idlefunds import cli
from idlefunds.session import (
    MAX_SCAN_SPLIT,
    MIB,
    MIN_SCAN_SPLIT,
    SHUFFLE_PARTITION_BYTES,
    partition_sizing,
)

TIB = 1024**4


def _ints(settings):
    return int(settings["spark.sql.files.maxPartitionBytes"]), int(settings["spark.sql.shuffle.partitions"])


def test_small_input_keeps_every_slot_busy():
    split, partitions = _ints(partition_sizing(100 * MIB, 8))
    assert split == MIN_SCAN_SPLIT
    assert partitions == 16


def test_medium_input_splits_for_two_waves():
    split, partitions = _ints(partition_sizing(16 * 1024 * MIB, 64))
    assert split == 128 * MIB
    assert partitions == 128
    split, partitions = _ints(partition_sizing(64 * 1024 * MIB, 64))
    assert split == MAX_SCAN_SPLIT
    assert partitions == 512


def test_hundred_terabytes_on_a_thousand_executors():
    split, partitions = _ints(partition_sizing(100 * TIB, 8000))
    assert split == MAX_SCAN_SPLIT
    assert partitions == 100 * TIB // (128 * MIB)
    # a job that shuffles a thousandth of its input falls back to two partitions per slot
    _, small = _ints(partition_sizing(100 * TIB, 8000, shuffled_fraction=0.001))
    assert small == 2 * 8000


def test_partitions_grow_with_input_until_the_cap():
    sizes = [partition_sizing(n * TIB, 800) for n in (1, 2, 4, 8)]
    counts = [_ints(s)[1] for s in sizes]
    assert counts == sorted(counts)
    assert counts[0] == 1 * TIB // SHUFFLE_PARTITION_BYTES


@pytest.mark.parametrize("args", [(-1, 8), (10, 0), (10, 8, -0.5)])
def test_rejects_impossible_inputs(args):
    with pytest.raises(ValueError):
        partition_sizing(*args)


def test_command_line_applies_sizing(spark, data_root, capsys):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        cli.main(["--input-gib", "1", "--task-slots", "4", "report",
                  "--tables", str(data_root / "sf0.001"), "--day", "2022-05-29"])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(128 * MIB)
        assert "A. Ativos 90 dias" in capsys.readouterr().out
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
