"""Landing feeds whose file layout changes, checked against a versioned contract.

A contract lists the layouts that a feed has had: names and types of the columns
as delivered, and the table columns they fill. Each delivery (one Parquet file,
or a folder of part files with one layout) is compared with all versions by the
schema in its footer, so no row is read to find out. Column order doesn't matter.

A delivery that fits is stored in a folder of its own with the columns it has.
Readers apply the table's full schema, and columns that a version lacks are NULL
in its rows; a new version therefore never rewrites rows that have landed. A
delivery that fits no version is set aside whole, with the reason.

Deliveries are known by name. One that has landed is not read again, so landing
can be repeated after a crash, and deliveries may come in any order. One that was
set aside can be sent again under the same name, or landed again as it was once
the contract has a version for it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.sources.storage import path_exists


@dataclass(frozen=True)
class Version:
    """One layout: ``columns`` maps delivered names to types, ``renamed`` delivered names to table columns."""

    number: int
    columns: Mapping[str, str]
    renamed: Mapping[str, str] = field(default_factory=dict)

    def table_columns(self) -> dict[str, str]:
        return {self.renamed.get(name, name): kind for name, kind in self.columns.items()}

    def faults(self, delivered: StructType) -> list[str]:
        """What keeps a delivery from being of this version."""
        found = {f.name: f.dataType.simpleString() for f in delivered}
        return ([f"lacks {name}" for name in self.columns if name not in found]
                + [f"has unknown {name}" for name in found if name not in self.columns]
                + [f"has {name} as {found[name]}, not {kind}" for name, kind in self.columns.items()
                   if name in found and found[name] != kind])


class ContractedTable:
    """A table under ``root`` that is filled from deliveries of any version in ``versions``."""

    def __init__(self, spark: SparkSession, root: str, columns: Mapping[str, str], versions: Sequence[Version]):
        for version in versions:
            unknown = {n: k for n, k in version.table_columns().items() if columns.get(n) != k}
            if unknown:
                raise ValueError(f"version {version.number} has columns that the table lacks or types otherwise: {unknown}")
        self.spark, self.root, self.versions = spark, root.rstrip("/"), versions
        self.schema = ", ".join(f"`{n}` {k}" for n, k in {**columns, "contract_version": "int", "delivery": "string"}.items())
        self.columns = [*columns, "contract_version"]

    def _landed(self, delivery: str) -> str:
        return f"{self.root}/landed/delivery={delivery}"

    def land(self, path: str, delivery: str) -> int | None:
        """Land the delivery at ``path``; returns its contract version, or None if it was set aside."""
        rows = self.spark.read.parquet(path)
        faults = {v.number: v.faults(rows.schema) for v in self.versions}
        # Of versions that differ only in the order of columns, the first is taken.
        version = next((v for v in self.versions if not faults[v.number]), None)
        if version is None:
            nearest = min(faults, key=lambda number: (len(faults[number]), -number))
            reason = f"fits no version; nearest is {nearest}: {'; '.join(faults[nearest])}"
            rows.write.mode("overwrite").parquet(f"{self.root}/set_aside/rows/{delivery}")
            self.spark.range(1).select(F.lit(path).alias("path"), F.lit(reason).alias("reason")).write.mode(
                "overwrite").parquet(f"{self.root}/set_aside/reasons/delivery={delivery}")
            return None
        if not path_exists(self.spark, f"{self._landed(delivery)}/_SUCCESS"):
            rows.withColumnsRenamed(dict(version.renamed)).withColumn("contract_version", F.lit(version.number)).write.mode(
                "overwrite").parquet(self._landed(delivery))
        return version.number

    def read(self) -> DataFrame:
        """All landed rows with the table's columns and ``contract_version``."""
        if not path_exists(self.spark, f"{self.root}/landed"):
            return self.spark.createDataFrame([], self.schema).select(*self.columns)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/landed").select(*self.columns)

    def set_aside(self) -> DataFrame:
        """Deliveries that fit no version and have not landed since: delivery, path, reason."""
        schema = "path string, reason string, delivery string"
        if not path_exists(self.spark, f"{self.root}/set_aside/reasons"):
            return self.spark.createDataFrame([], schema)
        reasons = self.spark.read.schema(schema).parquet(f"{self.root}/set_aside/reasons").select("delivery", "path", "reason")
        waiting = [r.delivery for r in reasons.select("delivery").distinct().collect()
                   if not path_exists(self.spark, f"{self._landed(r.delivery)}/_SUCCESS")]
        return reasons.where(F.col("delivery").isin(waiting))
