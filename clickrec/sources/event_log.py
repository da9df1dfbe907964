"""Readers and writers for the raw click log, its lookup tables and the submission file."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import MISSING_TOKEN

# The 13 columns of the exported log, in file order.
EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("eventbody", T.StringType()),
    T.StructField("eventname", T.StringType()),
    T.StructField("eventtime", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lgt", T.DoubleType()),
    T.StructField("nettype", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("uadevice", T.StringType()),
    T.StructField("uaos", T.StringType()),
    T.StructField("userid", T.LongType()),
    T.StructField("date", T.IntegerType()),
])
EVENT_LOG_COLUMNS = [f.name for f in EVENT_LOG_SCHEMA.fields]
STRING_COLUMNS = [f.name for f in EVENT_LOG_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

CITY_ALIAS_SCHEMA = T.StructType([
    T.StructField("alias", T.StringType()), T.StructField("city", T.StringType())])
CITY_TIERS_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("tier", T.IntegerType())])
TITLE_RULES_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("pattern", T.StringType()), T.StructField("position", T.IntegerType())])

# The two log cohorts and the table each is stored in.
COHORT_TABLES = {"train": "train_log", "test": "test_log"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_event_log(spark: SparkSession, paths: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read one cohort of the log with the declared 13-column schema.

    ``fmt="parquet"`` reads the columnar export; ``fmt="text"`` reads the raw headerless shards,
    fields split by ``\\x01`` and missing values written as ``\\N``, which become null. Either way no schema is inferred, so a bad file fails loudly
    instead of silently changing a type.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if fmt == "parquet":
        return spark.read.schema(EVENT_LOG_SCHEMA).parquet(*paths)
    if fmt == "text":
        return (spark.read.schema(EVENT_LOG_SCHEMA)
                .option("sep", "\x01").option("header", "false").option("quote", "")
                .option("escape", "").option("nullValue", MISSING_TOKEN).option("ignoreLeadingWhiteSpace", "false")
                .option("ignoreTrailingWhiteSpace", "false").option("mode", "FAILFAST")
                .csv(paths))
    raise ValueError(f"unknown log format {fmt!r}")


def import_raw_export(spark: SparkSession, shards: str, out_path: str) -> DataFrame:
    """Import delivered text shards as a typed log table, setting damaged lines aside.

    ``shards`` holds one folder ``shard=<name>`` of text files per shard. Fields are split by ``\\x01``
    and have no quoting or escapes; an empty field or ``\\N`` is null. A line is good if it has all 13
    fields, a userid of up to 18 digits, a date of 8 digits, and positions that are missing or plain
    decimals. Writes good lines to ``out_path``/log, which is returned, and all other non-empty lines,
    unchanged, to ``out_path``/rejected.
    """
    lines = (spark.read.schema("line string, shard string").option("lineSep", "\n").text(shards)
             .filter(F.col("line") != "").withColumn("f", F.split("line", "\x01", -1)))
    types = {f.name: f.dataType for f in EVENT_LOG_SCHEMA.fields}
    raw = {name: F.get("f", F.lit(i)) for i, name in enumerate(EVENT_LOG_COLUMNS)}
    known = {name: F.when(~field.isin("", MISSING_TOKEN), field) for name, field in raw.items()}
    checks = [F.size("f") == len(raw), raw["userid"].rlike(r"\A[0-9]{1,18}\z"), raw["date"].rlike(r"\A[0-9]{8}\z"),
              *(known[c].isNull() | known[c].rlike(r"\A-?[0-9]+(\.[0-9]+)?\z") for c in ("lat", "lgt"))]
    good = F.coalesce(reduce(and_, checks), F.lit(False))
    (lines.filter(good).select("shard", *(v.cast(types[c]).alias(c) for c, v in known.items()))
     .write.parquet(f"{out_path}/log"))
    lines.filter(~good).select("shard", "line").write.parquet(f"{out_path}/rejected")
    return spark.read.parquet(f"{out_path}/log")


def read_cohort(spark: SparkSession, data_dir: str, cohort: str) -> DataFrame:
    """One cohort's log from a folder of tables, tagged with its cohort name."""
    return (read_event_log(spark, table_path(data_dir, COHORT_TABLES[cohort]))
            .withColumn("cohort", F.lit(cohort)))


def read_both_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test logs stacked, with a leading ``cohort`` column."""
    train = read_cohort(spark, data_dir, "train")
    test = read_cohort(spark, data_dir, "test")
    both = train.unionByName(test)
    return both.select("cohort", *EVENT_LOG_COLUMNS)


def null_missing_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn the exact text ``\\N`` into null in the given (default: all string) columns."""
    columns = columns if columns is not None else [c for c in STRING_COLUMNS if c in df.columns]
    return df.withColumns({
        c: F.when(F.col(c) == F.lit(MISSING_TOKEN), F.lit(None).cast("string")).otherwise(F.col(c))
        for c in columns
    })


def read_city_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CITY_ALIAS_SCHEMA).parquet(table_path(data_dir, "city_alias"))


def read_city_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CITY_TIERS_SCHEMA).parquet(table_path(data_dir, "city_tiers"))


def read_title_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TITLE_RULES_SCHEMA).parquet(table_path(data_dir, "title_rules"))


def write_recommendations(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``userid,pred1,pred2,pred3`` as comma-separated text with a header and no index.

    Spark writes one part file per partition; ``single_file`` coalesces to one part, which is
    only sensible when the result is known to be small.
    """
    out = df.select("userid", "pred1", "pred2", "pred3")
    if single_file:
        out = out.coalesce(1)
    (out.write.option("header", "true").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    return path


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField("userid", T.LongType())] + [
        T.StructField(f"pred{i}", T.StringType()) for i in (1, 2, 3)])
    return spark.read.schema(schema).option("header", "true").csv(path)
