import pytest

from cartilha.lake import Lake
from cartilha.session import build_session
from tests import awkward
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session, since results must not depend on the session time zone."""
    session = build_session(
        "cartilha-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def materialized_plans(spark, monkeypatch) -> list[str]:
    """Record the physical plan of each DataFrame checkpointed during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return awkward.write_folder(
        tmp_path_factory.mktemp("awkward"), awkward.make_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return awkward.write_folder(tmp_path_factory.mktemp("empty"), {})
