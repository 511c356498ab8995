import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parent.parent
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def spark():
    from idlefunds.session import build_session

    session = build_session("local[*]", shuffle_partitions=8, app_name="idlefunds-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the small odd-row copy)."""
    return Path(os.environ["TEST_DATA_DIR"])
