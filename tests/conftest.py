"""Shared fixtures: one local session and the folder of delivered test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from clearwing.session import build_session

TABLES = ("clearing_lines", "fee_lines", "dispute_lines", "settlement_lines", "delivery_files", "card_bins",
          "code_labels", "txn_codes", "settle_dims")


@pytest.fixture(scope="session")
def spark():
    session = build_session("clearwing-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="clearwing-test-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_views(base_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def normalized(rows):
    from decimal import Decimal

    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, Decimal):
                v = float(v)
            elif isinstance(v, float):
                v = round(v, 6)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
