import tempfile

import duckdb
import pytest

from marketlens.session import build_session

TABLES = ["players", "clubs", "player_valuations", "appearances", "new_players"]


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ck, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    cache = {}

    def connect(root: str):
        if root not in cache:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
            cache[root] = con
        return cache[root]

    return connect
