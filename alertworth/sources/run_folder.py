"""Storage for the intermediate tables passed between the stages of a run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from alertworth.sources import files, filesystem
from alertworth.sources.scratch import resolve_output_folder
from alertworth.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class StageTable:
    """A table definition in a run folder: its subfolder name, file format and schema."""

    name: str
    file_format: str
    schema: str
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


class RunFolder:
    """Stage tables and text files under one path, which defaults to a new shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = resolve_output_folder(spark, path)

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, table: StageTable, df: DataFrame) -> None:
        """Conform `df` to the table's schema and overwrite the table."""
        conformed_df = df.to(StructType.fromDDL(table.schema))
        files.write_table(
            conformed_df,
            self.path_of(table.name),
            table.file_format,
            table.partition_by,
        )

    def empty(self, table: StageTable) -> DataFrame:
        return create_local_dataframe(self.spark, [], table.schema)

    def read(self, table: StageTable) -> DataFrame:
        return files.read_table(
            self.spark, self.path_of(table.name), table.file_format, table.schema
        )

    def has(self, table: StageTable) -> bool:
        """Return whether the table was fully written, based on its `_SUCCESS` marker."""
        return filesystem.exists(self.spark, f"{self.path_of(table.name)}/_SUCCESS")

    def write_text(self, name: str, text: str) -> None:
        filesystem.write_text(self.spark, self.path_of(name), text)

    def read_text(self, name: str) -> str | None:
        path = self.path_of(name)
        return (
            filesystem.read_text(self.spark, path)
            if filesystem.exists(self.spark, path)
            else None
        )
