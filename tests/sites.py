"""Test harness that runs jobs against per-test input and state directories."""

import json
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftwatch import Settings, Workspace
from driftwatch.settings import DEFAULTS
from driftwatch.sources.schemas import INPUT_TABLES


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dict or tuple rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_table(
    data_dir: Path, name: str, rows: list[dict], like: str | None = None
) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, INPUT_TABLES[like or name]), part_file)


class JobHarness:
    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.data_dir = base_dir / "data"
        self.state_dir = base_dir / "state"

    def deliver(self, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            write_table(self.data_dir, name, rows)

    def run(self, job: Callable[..., DataFrame], **settings: object) -> DataFrame:
        return job(self.spark, str(self.data_dir), self._settings(settings))

    def workspace(self, **settings: object) -> Workspace:
        return Workspace(self.spark, str(self.data_dir), self._settings(settings))

    def read(self, table: str) -> DataFrame:
        return self.workspace().read(table)

    def log_batches(self, table: str = "prior_alerts") -> list[list[dict]]:
        """Return an alert table's log entries grouped by file, in write order."""
        files = sorted((self.state_dir / f"{table}_log").glob("*/part-*"))
        return [
            [json.loads(line) for line in file.read_text().splitlines()]
            for file in files
        ]

    def logged(self, table: str = "prior_alerts") -> list[str]:
        """Return the logged sample URIs in write order."""
        entries = (entry for batch in self.log_batches(table) for entry in batch)
        return [entry["labels"]["sample_uri"] for entry in entries]

    def state_files(self) -> set[Path]:
        return set(self.state_dir.rglob("*"))

    def _settings(self, overrides: dict) -> Settings:
        return replace(DEFAULTS, state_dir=str(self.state_dir), **overrides)
