import os

import pytest

from cargolens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app="cargolens-tests")
    yield session


def rows_of(df):
    """Collect a DataFrame as a list of plain dicts."""
    return [r.asDict(recursive=True) for r in df.collect()]
