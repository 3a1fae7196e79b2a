import pytest


@pytest.fixture(scope="session")
def data_folder(sf001):
    return sf001
