"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest

from postlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="postlens-tests-")
    session = build_session("local[4]", "postlens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": scratch,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def norm(value):
    """Comparable form of a result value (rows, structs, floats, timestamps)."""
    if hasattr(value, "asDict"):
        return tuple((k, norm(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, norm(v)) for k, v in value.items())
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def sorted_rows(rows) -> list:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
