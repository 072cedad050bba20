"""Fixtures for the corpus tests, including a Spark session tuned for very small corpora."""

import os

import pytest


@pytest.fixture(scope="session")
def session(spark):
    """A session with two uncoalesced shuffle partitions, to exercise partition boundaries."""
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", "2")
    test_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return test_session


@pytest.fixture(scope="session")
def corpus_dir():
    """Path to a realistic corpus with labels and a benchmark."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
