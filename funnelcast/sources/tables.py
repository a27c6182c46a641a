"""Typed reading of the raw feeds.

Each feed is one Parquet dataset (a file or a folder of files) named after the table inside a data
folder. Reading checks the file schema against the declared one and fails on a missing table, a
missing column or a type mismatch, so a malformed feed stops the job instead of silently turning
into NULLs. Only the declared columns are selected; Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import SCHEMAS
from .store import path_exists


class InputSchemaError(ValueError):
    """A feed is missing or does not have its declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of feed ``name`` in ``data_dir``: ``<name>.parquet`` or a ``<name>`` folder."""
    spark = SparkSession.active()
    for candidate in (f"{data_dir.rstrip('/')}/{name}.parquet", f"{data_dir.rstrip('/')}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    raise InputSchemaError(f"input table {name!r} not found in {data_dir}")


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``InputSchemaError`` unless every declared column exists with its declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise InputSchemaError(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``data_dir`` with its declared schema, validated."""
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(name, df.schema, declared)
    return df.select(*declared.fieldNames())


@dataclass
class FunnelTables:
    """The feeds of one data folder, read lazily on first use."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def app_events(self) -> DataFrame:
        return self.table("app_events")

    @property
    def installs(self) -> DataFrame:
        return self.table("installs")

    @property
    def tracker_clicks(self) -> DataFrame:
        return self.table("tracker_clicks")

    @property
    def web_sessions(self) -> DataFrame:
        return self.table("web_sessions")

    @property
    def ad_spend(self) -> DataFrame:
        return self.table("ad_spend")

    @property
    def crm_orders(self) -> DataFrame:
        return self.table("crm_orders")

    @property
    def spheres(self) -> DataFrame:
        return self.table("spheres")

    @property
    def web_hits(self) -> DataFrame:
        return self.table("web_hits")


@dataclass
class FrameTables(FunnelTables):
    """Feeds supplied as DataFrames, for callers that already hold them (tests, notebooks)."""

    frames: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            raise InputSchemaError(f"input table {name!r} was not supplied")
        df = self.frames[name]
        check_schema(name, df.schema, SCHEMAS[name])
        return df.select(*SCHEMAS[name].fieldNames())


def tables_from_frames(spark: SparkSession, **frames: DataFrame) -> FrameTables:
    return FrameTables(spark=spark, data_dir="", frames=frames)
