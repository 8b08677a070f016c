"""Helpers for creating DataFrames and comparing them with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from poiledger.session import build_session
from poiledger.sources.tables import SCHEMAS
from poiledger.workspace import CHECKPOINT_SETTING

BOX_SCHEMA = SCHEMAS["postcode_boxes"]
NODE_SCHEMA = "node_id bigint, lon double, lat double"


def start_session(work_dir: Path) -> SparkSession:
    spark = build_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Results must not depend on the session time zone, so run the tests in an unusual one.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if spark.conf.get(CHECKPOINT_SETTING, None) is None:
        spark.sparkContext.setCheckpointDir(str(work_dir))
    spark.sparkContext.setLogLevel("OFF")
    return spark


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, normalizing timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_to_utc, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows_equal(
    result: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual = sorted(
        collect_tuples(result) if isinstance(result, DataFrame) else result,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    for row, exp_row in zip(actual, expected):
        assert len(row) == len(exp_row) and all(
            map(_values_match, row, exp_row)
        ), f"got {row}, expected {exp_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(sql).to_arrow_table()
    assert expected.num_rows > 0, "the tables hold no case for this result"
    assert (
        df.columns == expected.column_names
    ), f"got {df.columns}, expected {expected.column_names}"
    assert_rows_equal(df, collect_tuples(expected))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        repr(_to_utc(value)) for value in row if not isinstance(value, float)
    ]
    return (
        non_float_keys,
        [value for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
