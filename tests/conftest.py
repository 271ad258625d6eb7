import os
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

import kinmer
from kinmer.operators import tiles
from tests.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local SparkSession in a time zone with daylight saving time, which must not affect any result."""
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.master("local[4]").config(map=spark_conf).getOrCreate()


@pytest.fixture(scope="session")
def tables() -> dict[str, list[tuple]]:
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def data_dir(tables, tmp_path_factory) -> str:
    """Write the small edge-case tables to a temporary directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def left(tables) -> dict[str, str | None]:
    return {protein_id: sequence for protein_id, sequence, _ in tables["left_proteins"]}


@pytest.fixture(scope="session")
def right(tables) -> dict[str, str | None]:
    return {
        protein_id: sequence for protein_id, sequence, _ in tables["right_proteins"]
    }


@pytest.fixture(scope="session")
def submissions(tables) -> dict[int, str | None]:
    return {row[0]: row[3] for row in tables["protein_submissions"]}


@pytest.fixture(scope="session")
def realistic_dir() -> str:
    """Return a data directory with a few hundred proteins per table, with realistic lengths and families."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def tiny_blocks(monkeypatch) -> None:
    """Lower the tiling thresholds so that even small tables are split into many tiles."""
    monkeypatch.setattr(tiles, "ROW_WEIGHT", 32)
    monkeypatch.setattr(tiles, "BLOCK_WEIGHT", 2_500)
    monkeypatch.setattr(tiles, "MIN_BLOCK_WEIGHT", 2_500)
    monkeypatch.setattr(tiles, "SMALL_BUCKET_WEIGHT", 600)
    monkeypatch.setattr(tiles, "MAX_TASKS", 4)


@pytest.fixture(scope="session")
def run_sql() -> Callable:
    """Provide a function that runs a job's reference SQL in DuckDB on a data directory and returns columns and rows."""

    def run(job: str, input_dir: str) -> tuple[list[str], list[tuple]]:
        (sql_path,) = Path(kinmer.__file__).parent.glob(f"*/sql/{job}.sql")
        with duckdb.connect() as connection:
            for path in Path(input_dir).glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            result = connection.sql(
                sql_path.read_text(encoding="utf-8")
            ).to_arrow_table()
        return result.column_names, [tuple(row.values()) for row in result.to_pylist()]

    return run


@pytest.fixture
def no_coalescing(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small tables keep multiple partitions after a shuffle."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
