import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from textdex.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="*", shuffle_partitions=8, checkpoint=tempfile.mkdtemp(prefix="textdex-test-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_dir):
    """Folder of the smallest scale and of the odd-rows copy."""
    return {"small": os.path.join(data_dir, "sf0.001"), "odd": os.path.join(data_dir, "odd")}


def duck(tables_dir, names=("kb_docs",)):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM '{tables_dir}/{n}.parquet'")
    return con


def rows(df, cols=None, digits=6):
    """Sorted tuples of a DataFrame, floats rounded."""
    out = []
    for r in df.collect():
        vals = [r[c] for c in (cols or df.columns)]
        out.append(tuple(round(v, digits) if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v) for v in vals))
    return sorted(out, key=repr)


def sql_rows(con, sql, digits=6):
    out = []
    for r in con.execute(sql).fetchall():
        out.append(tuple(round(v, digits) if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v) for v in r))
    return sorted(out, key=repr)
