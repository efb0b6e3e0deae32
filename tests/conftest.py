import os
import tempfile

import pytest

from adoptly.session import build_session

TABLES = ["listings", "sentiment_files", "metadata_files", "photo_files", "listing_embeddings",
          "breed_labels", "color_labels", "state_labels"]


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="adoptly-test-")
    session = build_session("local[4]", "adoptly-tests", 4,
                            **{"spark.checkpoint.dir": os.path.join(scratch, "shared")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
