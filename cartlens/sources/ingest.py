"""Appending landed activity lines to the event table, skipping files already taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.schemas import ACTIVITY_SCHEMA
from cartlens.sources import landing, raw_files

QUARANTINE_SCHEMA = "source_file string, line_no bigint, line string"


def ingest_activity(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Append parsed landed lines to the event table and bad lines to the quarantine.

    ``lines`` holds whole files. Each output takes the files that it does not
    have yet, so a rerun adds nothing, and a rerun after a stop between the two
    writes adds what is missing. The check reads only the event partitions of
    the incoming landing days. Returns the stored event rows of the given files.
    """
    day = raw_files.landing_date_of(F.col("source_file"))
    days = [r[0] for r in lines.select(day.alias("d")).distinct().collect() if r[0] is not None]

    def not_in(stored: DataFrame) -> DataFrame:
        return lines.join(stored.select("source_file").distinct(), "source_file", "left_anti")

    new = bad = lines
    if exists(spark, table):
        new = not_in(spark.read.schema(ACTIVITY_SCHEMA).parquet(table).where(F.col("landing_date").isin(days)))
    if exists(spark, quarantine):
        bad = not_in(spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine))
    landing.parse_activity_lines(new).write.mode("append").partitionBy("landing_date").parquet(table)
    landing.corrupt_lines(bad).write.mode("append").parquet(quarantine)
    stored = spark.read.schema(ACTIVITY_SCHEMA).parquet(table).where(F.col("landing_date").isin(days))
    return stored.join(lines.select("source_file").distinct(), "source_file", "left_semi").select(*ACTIVITY_SCHEMA.fieldNames())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
