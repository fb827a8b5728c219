"""Shared fixtures: one local Spark session, test-data folders and a builder for tiny tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quadcdc.session import build_session
from tests.model import Model

# Timestamps collected from Spark are naive local times; make local time UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quadcdc-test-")
    session = build_session(
        "local[4]", app_name="quadcdc-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch, "spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def load_model(folder: str) -> Model:
    def rows(name):
        return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return Model(rows("topic_messages"), rows("journals"), rows("partition_settings"))


@pytest.fixture(scope="session")
def small_model(small_dir) -> Model:
    return load_model(small_dir)


@pytest.fixture(scope="session")
def odd_model(odd_dir) -> Model:
    return load_model(odd_dir)


MESSAGE_TYPE = pa.schema([
    ("seq", pa.int64()), ("topic", pa.string()), ("key", pa.string()), ("value", pa.string()),
    ("ts", pa.timestamp("us", tz="UTC")),
])
JOURNAL_TYPE = pa.schema([("journal_path", pa.string()), ("resource", pa.string()), ("body", pa.string())])
SETTINGS_TYPE = pa.schema([("partition", pa.string()), ("data_path", pa.string()), ("base_url", pa.string())])

DEFAULT_SETTINGS = [("herbarium", "/data/herbarium", "https://plants.example/")]
T0 = dt.datetime(2026, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture()
def tables(tmp_path):
    """Write tiny input tables to a fresh folder and return it: ``tables(messages, journals, settings)``."""

    def make(messages=(), journals=(), settings=DEFAULT_SETTINGS) -> str:
        folder = tmp_path / f"data-{len(list(tmp_path.iterdir()))}"
        folder.mkdir()
        msgs = [dict(zip(["seq", "topic", "key", "value", "ts"], m)) for m in messages]
        pq.write_table(pa.Table.from_pylist(msgs, schema=MESSAGE_TYPE), folder / "topic_messages.parquet")
        jr = [dict(zip(["journal_path", "resource", "body"], j)) for j in journals]
        pq.write_table(pa.Table.from_pylist(jr, schema=JOURNAL_TYPE), folder / "journals.parquet")
        st = [dict(zip(["partition", "data_path", "base_url"], s)) for s in settings]
        pq.write_table(pa.Table.from_pylist(st, schema=SETTINGS_TYPE), folder / "partition_settings.parquet")
        return str(folder)

    return make


def rows(df, *cols):
    """Collect a DataFrame as a set of tuples (of the given columns, or all)."""
    sel = df.select(*cols) if cols else df
    return {tuple(r) for r in sel.collect()}


def naive(t):
    return t.replace(tzinfo=None) if t is not None and t.tzinfo is not None else t
