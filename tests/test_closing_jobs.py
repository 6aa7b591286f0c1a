"""Test stateful streaming jobs that emit final results: output timing, state eviction and restarts."""

import random
from datetime import date
from itertools import count

import pytest
from railtide.streaming.norms import MICROS_PER_DAY, detect_anomalies
from tests.helpers import at

READING_IDS = count(1)


def make_reading(station, hour, ridership, received_hour):
    return (
        next(READING_IDS),
        at(hour),
        "L",
        station,
        None,
        ridership,
        None,
        None,
        None,
        None,
        at(received_hour),
    )


def make_watermark_event(received_hour):
    return make_reading(None, 0, None, received_hour)


def collect_state_rows(job):
    checkpoint_dir = f"{job.folder}/progress/results"
    operators = (
        job.spark.read.format("state-metadata")
        .load(checkpoint_dir)
        .select("operatorId")
        .collect()
    )
    stores = [
        job.spark.read.load(checkpoint_dir, "statestore", operatorId=operator_id)
        for (operator_id,) in operators
    ]
    return [row for store in stores for row in store.collect()]


def delete_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash after writing a batch but before committing it."""
    commits_dir = job_dir / "progress" / "results" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_anomaly_threshold_is_exclusive_and_lookback_is_28_days():
    def get_alerts(*counts, gap=0):
        days = [*range(len(counts) - 1), len(counts) - 1 + gap]
        return [
            alert[1:]
            for alert in detect_anomalies(
                (day * MICROS_PER_DAY, n) for day, n in zip(days, counts)
            )
        ]

    baseline = [9] * 7 + [10] + [11] * 7
    assert (
        get_alerts(*baseline, 13)
        == get_alerts(*baseline, 7)
        == get_alerts(*baseline[:13], 99)
        == get_alerts(*baseline, 99, gap=15)
        == []
    )
    assert (
        get_alerts(*baseline, 14)
        == get_alerts(*baseline, 14, gap=13)
        == [(14, 15, 10, 1)]
    )
