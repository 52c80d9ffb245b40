import pytest


@pytest.fixture(scope="session")
def samples(sample_dir):
    return str(sample_dir / "sf0.01")
