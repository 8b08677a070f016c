import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from poiledger.operators.box_join import BoxIndex
from poiledger.operators.running import SEGMENT_SETTING
from poiledger.session import using_settings
from poiledger.workspace import BROADCAST_SETTING
from tests.support import golden
from tests.support.archives import write_empty_archive, write_edge_case_archive
from tests.support.frames import BOX_SCHEMA, create_df, start_session

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def golden_areas(spark) -> BoxIndex:
    return BoxIndex(create_df(spark, golden.POSTCODE_BOXES, BOX_SCHEMA))


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable broadcasts to exercise the code paths for large tables."""
    with using_settings(
        spark,
        {
            BROADCAST_SETTING: "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def short_segments(spark) -> Iterator[None]:
    """Use small segments to exercise the code paths for hot keys that are too large for one task."""
    with using_settings(spark, {SEGMENT_SETTING: "4"}):
        yield
