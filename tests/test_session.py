from pathlib import Path
from types import SimpleNamespace

import pytest

from cartilha.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    get_shared_folder,
)
from tests.support import collect_rows


def mock_session_without_checkpoints(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(2))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert collect_rows(materialized_df) == [(0,), (1,)]
    assert new_scratch_path(spark).startswith(f"file:{checkpoint_dir}/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_checkpoints(master, {}))
    configured_session = mock_session_without_checkpoints(
        master, {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def test_local_mode_falls_back_to_temp_dir():
    assert Path(
        get_shared_folder(mock_session_without_checkpoints("local[2]", {}))
    ).is_dir()


def test_concurrent_jobs_all_finish_before_a_failure_is_raised(spark):
    results = []

    def job(divisor: int) -> None:
        results.append(spark.range(1 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [0, 1, 1])
    assert results == [1, 1]
