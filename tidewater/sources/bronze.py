"""A bronze folder that can be changed later: single rows replaced, fields added.

Bronze rows lie in one partition for each UTC day on which their file was last modified, so a change
rewrites only the days that it concerns.  The schema that lines are parsed with is stored beside the
folder, version by version, and later ingests use the latest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.timeutil import utc_date
from tidewater.schemas import EVENT_RECORD
from tidewater.sources.json_schema import load_schema, store_schema
from tidewater.sources.landing import corrupt_column, parse_records, records
from tidewater.sources.replace import finish_partitions, replace_partitions

LANDED_ON = "landed_on"


@dataclass(frozen=True)
class BronzeFolder:
    spark: SparkSession
    path: str

    @property
    def schema_path(self) -> str:
        return f"{self.path.rstrip('/')}__schema"

    def record_schema(self) -> T.StructType:
        """The latest schema that lines are parsed with."""
        return load_schema(self.spark, self.schema_path) or EVENT_RECORD

    def ingest(self, lines: DataFrame, schema: T.StructType | None = None) -> None:
        """Append the records among ``lines`` (file_path, line_no, line, modified_ts); a ``schema`` is stored first."""
        if schema is not None:
            store_schema(self.spark, schema, self.schema_path)
        rows = parse_records(dated(records(lines)), self.record_schema(), carry=(LANDED_ON,))
        rows.hint("rebalance", LANDED_ON).write.mode("append").partitionBy(LANDED_ON).parquet(self.path)

    def read(self, days: list | None = None) -> DataFrame:
        """All rows, or those of some days, with the columns of the latest schema and ``landed_on``."""
        finish_partitions(self.spark, self.path)
        record = self.record_schema()
        fields = [("file_path", T.StringType()), ("line_no", T.LongType()), *[(f.name, f.dataType) for f in record.fields], (corrupt_column(record), T.StringType()), (LANDED_ON, T.DateType())]
        rows = self.spark.read.schema(T.StructType([T.StructField(*f) for f in fields])).parquet(self.path)
        return rows if days is None else rows.where(F.col(LANDED_ON).isin(days))

    def replace(self, rows: DataFrame, days: list) -> None:
        """Let ``rows`` be all that the folder holds of ``days``."""
        replace_partitions(rows, self.path, LANDED_ON, days)


def dated(lines: DataFrame) -> DataFrame:
    """``lines`` with the day that their bronze partition is named for."""
    return lines.withColumn(LANDED_ON, utc_date("modified_ts"))
