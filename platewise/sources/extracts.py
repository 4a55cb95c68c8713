"""Loading the raw CSV extracts into the raw namespace."""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession, functions as F

from platewise.schemas import EXTRACT_TABLES, RAW_DDL
from platewise.sources.tables import ensure_database, replace_table, table_exists

#: Tables whose names may hold line breaks.
FREE_TEXT = {"org", "outlet", "platform"}
#: Stands for NULL while parsing; no text can hold it.
NO_TEXT = "\uffff"


def write_extract(df: DataFrame, path: str) -> None:
    """Write a table as a CSV extract: a header row, NULL as an empty field, an empty text as two
    quotes, quotes within a text doubled, padding kept."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one extract with its declared schema; a missing extract or a malformed row fails.

    No value is trimmed or re-cased, the text ``NA`` stays text and an empty text is not NULL.
    Tables without free text hold one row per line, so large extracts are read by many tasks.
    """
    try:
        return (spark.read.schema(RAW_DDL[table]).option("header", True).option("enforceSchema", False)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .option("escape", '"').option("nullValue", NO_TEXT).option("mode", "FAILFAST")
                .option("multiLine", table in FREE_TEXT).csv(path))
    except AnalysisException as e:
        raise FileNotFoundError(f"missing extract for {table}: {path}") from e


class BrokenExtract(ValueError):
    """An extract that can't be read whole with its declared types; ``table`` names it."""

    def __init__(self, table: str):
        super().__init__(f"the extract of {table} can't be read whole; its raw table is unchanged")
        self.table = table


def load_raw_extracts(spark: SparkSession, extract_dir: str, database: str, location: str | None = None,
                      tables: list[str] | None = None) -> DataFrame:
    """Replace each raw table of ``database`` with its extract ``<extract_dir>/<table>.csv``.

    Tables are loaded in order of name, each replaced once its new rows are complete. A malformed
    extract raises ``BrokenExtract``: its table and those after it keep their rows. Returns one row
    per table with the number of rows loaded. Running it twice over the same extracts leaves the
    same tables and returns the same counts.
    """
    ensure_database(spark, database, location)
    names = sorted(tables or EXTRACT_TABLES)
    frames = {t: read_extract(spark, f"{extract_dir.rstrip('/')}/{t}.csv", t) for t in names}
    counts = []
    for t, df in frames.items():
        try:
            replace_table(df, database, t)
        except (PySparkException, Py4JJavaError) as e:
            if "MALFORMED_RECORD" in str(e):
                raise BrokenExtract(t) from e
            raise
        # Counting the stored Parquet table reads only file footers.
        counts.append((t, spark.table(f"{database}.{t}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def load_redelivery(spark: SparkSession, extract_dir: str, database: str) -> tuple[DataFrame, BrokenExtract | None]:
    """Load new extracts over the stored raw tables of ``database`` and report what changed in each.

    Returns per table ``table_name``, ``replaced``, ``rows_before``, ``rows_after``, ``added`` and
    ``removed`` (repeated rows count each time, NULL equals NULL), and the broken extract that ended
    the load, if one did. A table that didn't exist before had no rows.
    """
    def now(table: str) -> DataFrame:
        name = f"{database}.{table}"
        if not table_exists(spark, name):
            return spark.createDataFrame([], RAW_DDL[table])
        # By its folder, since the name will stand for the new rows.
        folder = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
        return spark.read.schema(RAW_DDL[table]).parquet(folder)

    before = {t: now(t) for t in sorted(EXTRACT_TABLES)}
    broken = None
    try:
        load_raw_extracts(spark, extract_dir, database)
    except BrokenExtract as e:
        broken = e
    changes = []
    for table, old in before.items():
        replaced = broken is None or table < broken.table
        if replaced:
            both = old.withColumn("side", F.lit(0)).union(now(table).withColumn("side", F.lit(1)))
            rows = both.groupBy(*old.columns).agg(F.count_if(F.col("side") == 0).alias("earlier"), F.count_if(F.col("side") == 1).alias("later"))
        else:
            rows = old.select(F.lit(1).alias("earlier"), F.lit(1).alias("later"))
        gain = F.col("later") - F.col("earlier")
        total = {"rows_before": F.col("earlier"), "rows_after": F.col("later"), "added": F.greatest(gain, F.lit(0)),
                 "removed": F.greatest(-gain, F.lit(0))}
        changes.append(rows.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in total.items()))
                       .select(F.lit(table).alias("table_name"), F.lit(replaced).alias("replaced"), *total))
    return reduce(DataFrame.unionByName, changes), broken
