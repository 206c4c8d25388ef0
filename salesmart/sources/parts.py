"""Stored tables that change part by part.

A part is a folder of Parquet files.  A manifest lists the current parts of all
tables.  New parts are written first; one small file then makes the next
manifest, so readers see all changes of a commit or none, and a commit that
broke off changes nothing.  Replaced folders stay on disk, so that a reader of
an earlier manifest can finish; removing them is left to the operator.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.sources.warehouse import new_version

MANIFEST = "version string, table string, part string, path string, n_rows long, total decimal(38,2)"


@dataclass(frozen=True)
class Part:
    """One part's folder, its number of rows, and the sum of a measure that the table's owner chooses."""

    path: str
    n_rows: int | None = None
    total: Decimal | None = None


class PartStore:
    """The tables stored in parts under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        self.parts: dict[tuple[str, str], Part] = {}
        self.refresh()

    def refresh(self) -> None:
        """Read the latest manifest."""
        try:
            rows = self.spark.read.schema(MANIFEST).parquet(f"{self.location}/_manifest")
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return
        latest = rows.where(F.col("version") == rows.agg(F.max("version")).first()[0])
        self.parts = {(r["table"], r["part"]): Part(r["path"], r["n_rows"], r["total"]) for r in latest.collect() if r["table"]}

    def commit(self, changes: dict[tuple[str, str], Part | None]) -> None:
        """Replace parts by (table, part), all at once; None removes one."""
        parts = {k: p for k, p in (self.parts | changes).items() if p is not None}
        version = new_version()
        rows = [(version, *key, p.path, p.n_rows, p.total) for key, p in parts.items()] or [(version, None, None, None, None, None)]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.location}/_manifest")
        self.parts = parts

    def new_folder(self, table: str) -> str:
        return f"{self.location}/{table}/{new_version()}"

    def of(self, table: str) -> dict[str, Part]:
        return {part: p for (name, part), p in self.parts.items() if name == table}

    def read(self, table: str, schema: T.StructType, parts: set[str] | None = None) -> DataFrame:
        """The rows of the table's current parts, or of those named."""
        paths = [p.path for part, p in self.of(table).items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
