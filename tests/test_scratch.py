"""Tests for scratch and checkpoint locations, and for side effects on the Spark session."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tourledger.plans.catalog import discover_queries
from tourledger.scratch import (
    CHECKPOINT_DIR_KEY,
    checkpoint_and_count,
    materialize,
    new_scratch_path,
)
from tourledger.session import RECOMMENDED_SETTINGS


def make_fake_cluster_session(
    settings: dict[str, str], recorded_dirs: list[str]
) -> SimpleNamespace:
    """Build a fake cluster session that records the directories passed to `setCheckpointDir`."""
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    recorded_dirs = []
    path = new_scratch_path(
        make_fake_cluster_session(
            {CHECKPOINT_DIR_KEY: "hdfs:///shared"}, recorded_dirs
        ),
        "rows",
    )
    assert path.startswith("hdfs:///shared/tourledger/rows-") and recorded_dirs == [
        "hdfs:///shared"
    ]


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(make_fake_cluster_session({}, []), "rows")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert all(
        path.startswith(checkpoint_dir.as_uri())
        for path in materialize(spark.range(3), "rows").inputFiles()
    )
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    _, row_count = checkpoint_and_count(spark.range(3))
    assert (
        row_count == 3
        and len(set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before) == 1
    )


def test_queries_do_not_modify_session_config(spark, folders):
    session = spark.newSession()
    for name in RECOMMENDED_SETTINGS:
        session.conf.unset(name)
    conf_before = session.conf.getAll
    for name in ("search_players", "apply_bio_updates", "data_summary"):
        discover_queries()[name](session, folders["empty"]).collect()
    assert session.conf.getAll == conf_before
