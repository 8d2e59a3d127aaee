import pytest


@pytest.fixture
def run_dir(tmp_path):
    return f"file://{tmp_path}"
