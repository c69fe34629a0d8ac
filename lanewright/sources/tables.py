"""Readers for the input tables, each stored as a ``NAME.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lanewright.sources.schemas import TABLE_SCHEMAS


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast columns to the schema, add missing ones as nulls and keep extra columns at the end."""
    target_schema = StructType.fromDDL(schema)
    actual_types = dict(df.dtypes)
    cast_columns = {
        field.name: (col(field.name) if field.name in actual_types else lit(None)).cast(
            field.dataType
        )
        for field in target_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    }
    extra_columns = [
        quoted(name) for name in df.columns if name not in target_schema.names
    ]
    return df.withColumns(cast_columns).select(*target_schema.names, *extra_columns)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Tables:
    """Read-only access to the input tables, using their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read only the columns declared in the table's schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def read_whole(self, name: str) -> DataFrame:
        """Read all columns, including undeclared ones, for jobs that write full rows back."""
        return conform_to_schema(
            self.spark.read.parquet(self._path(name)), TABLE_SCHEMAS[name]
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def reps(self) -> DataFrame:
        return self.read("reps")

    @property
    def roster_puts(self) -> DataFrame:
        return self.read("roster_puts")

    @property
    def toggles(self) -> DataFrame:
        return self.read("toggles")

    @property
    def movements(self) -> DataFrame:
        return self.read("movements")

    @property
    def movement_updates(self) -> DataFrame:
        return self.read("movement_updates")

    @property
    def callins(self) -> DataFrame:
        return self.read("callins")

    @property
    def payloads(self) -> DataFrame:
        return self.read("payloads")

    @property
    def reassignments(self) -> DataFrame:
        return self.read("reassignments")

    @property
    def mail_log(self) -> DataFrame:
        return self.read("mail_log")

    @property
    def mail_templates(self) -> DataFrame:
        return self.read("mail_templates")
