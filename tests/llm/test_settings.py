"""Test that the idle timeout fails a stalled Python worker's task so the job does not hang."""

import time

import pytest

from winledger.llm.settings import (
    KILL_ON_IDLE_TIMEOUT_SETTING,
    IDLE_TIMEOUT_SETTING,
    configure_worker_idle_timeout,
)


def test_idle_timeout_kills_stalled_worker(spark):
    def stall(group):
        time.sleep(90)
        return group

    session = spark.newSession()
    configure_worker_idle_timeout(session, idle_seconds=2)
    start_time = time.monotonic()
    # Local mode attempts each task only once, so the job fails here; a cluster would retry the task.
    with pytest.raises(Exception, match="(?i)python worker"):
        session.range(1).groupBy("id").applyInArrow(stall, "id long").collect()
    assert time.monotonic() - start_time < 60


def test_preserves_existing_session_timeout(spark):
    session = spark.newSession()
    session.conf.set(IDLE_TIMEOUT_SETTING, "900s")
    configure_worker_idle_timeout(session)
    assert (
        session.conf.get(IDLE_TIMEOUT_SETTING),
        session.conf.get(KILL_ON_IDLE_TIMEOUT_SETTING),
    ) == ("900s", "false")
