import os

import pytest


@pytest.fixture(scope="session")
def small_dir(sample_dir):
    return os.path.join(os.path.dirname(sample_dir), "sf0.001")


@pytest.fixture(scope="session")
def large_dir(sample_dir):
    return os.path.join(os.path.dirname(sample_dir), "sf0.1")
