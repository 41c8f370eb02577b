import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["feed_posts", "archived_posts", "landed_lines", "keyword_lists"]


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 (and the odd copy).
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tagpulse-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tagpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def compare_with_sql(spark_df, sql: str, folder: str, allow_empty: bool = False):
    """Assert that a Spark result equals a DuckDB query as a multiset of rows."""
    out = tempfile.mkdtemp(prefix="tagpulse-cmp-")
    spark_df.write.mode("overwrite").parquet(out)
    con = duck_for(folder)
    con.execute(f"CREATE TABLE got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TABLE want AS {sql}")
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    want_cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    extra = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchall()[0][0]
    missing = con.execute("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
    sample = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want) LIMIT 5").fetchall()
    sample_missing = con.execute("SELECT * FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got) LIMIT 5").fetchall()
    assert (extra, missing) == (0, 0), (n_got, n_want, extra, missing, sample, sample_missing)
    if not allow_empty:
        assert n_got > 0
    return n_got
