import pytest

from barwise.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="barwise-tests")
    yield session
