"""Raw CSV drops: line cleaning, typed parsing with quarantine, and CSV export of readings.

Delivered files arrive as lines (``feed_lines``: file_name, line_no, line,
received_at). Everything is column expressions on those lines, so parsing is
one narrow pass; the only shuffle is the grouped maximum that picks each
file's latest delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gyrescope.sources.tables import READINGS

# Header of a delivered readings file: the twelve column names, in file order.
CSV_COLUMNS = [
    "Date",
    "Latitude",
    "Longitude",
    "Sea_Surface_Temperature",
    "Salinity",
    "Wind_Speed",
    "Ocean_Current_Velocity",
    "Chlorophyll_Concentration",
    "Wave_Height",
    "Distance_from_Coastline",
    "Distance_from_River_Mouth",
    "Microplastic_Concentration",
]

# Typed names of the eleven measurement fields that follow the date, in file order.
MEASURE_NAMES = [
    "lat",
    "lon",
    "sst",
    "salinity",
    "wind_speed",
    "current_velocity",
    "chlorophyll",
    "wave_height",
    "coast_km",
    "river_km",
    "concentration",
]

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_MISSING = ["", "na", "n/a"]
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(line, r"^\uFEFF", "")
    return F.regexp_replace(no_bom, "\r$", "")


def _fields(text: Column) -> Column:
    return F.transform(F.split(text, ",", -1), lambda f: F.trim(f))


def is_header(fields: Column) -> Column:
    expected = F.array(*[F.lit(c.lower()) for c in CSV_COLUMNS])
    return F.transform(fields, lambda f: F.lower(f)) == expected


def parse_obs_date(raw: Column) -> Column:
    """yyyy-MM-dd, alone or followed by a space and a time of day; anything else is NULL."""
    return F.when(raw.rlike(_DATE), F.try_to_date(F.substring(raw, 1, 10), "yyyy-MM-dd"))


def _measure(field: Column) -> Column:
    low = F.lower(field)
    return (
        F.when(low.isin(*_MISSING), F.lit(None).cast("double"))
        .when(low == "nan", F.lit(float("nan")))
        .otherwise(field.try_cast("double"))
    )


def _valid_field(field: Column) -> Column:
    low = F.lower(field)
    return low.isin(*_MISSING) | (low == "nan") | field.rlike(_NUMBER)


def data_lines(feed: DataFrame) -> DataFrame:
    """Lines that carry data: cleaned, with their trimmed ``fields``; blanks, comments and headers dropped."""
    text = clean_line(F.col("line"))
    out = feed.select("file_name", "line_no", "received_at", "line", text.alias("text"))
    out = out.withColumn("fields", _fields(F.col("text")))
    blank = F.trim(F.col("text")) == ""
    comment = F.col("text").startswith("#")
    return out.where(~(F.coalesce(blank, F.lit(True)) | comment | is_header(F.col("fields"))))


def raw_dates(feed: DataFrame) -> DataFrame:
    """(file_name, line_no, received_at, raw_date, obs_date) for every data line of every delivery."""
    lines = data_lines(feed)
    raw = F.trim(F.substring_index(F.col("text"), ",", 1))
    return lines.select(
        "file_name", "line_no", "received_at", raw.alias("raw_date"), parse_obs_date(raw).alias("obs_date")
    )


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Lines of the latest delivery (greatest received_at) of every file_name."""
    latest = feed.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return feed.join(latest, on=["file_name", "received_at"], how="left_semi")


def parse_readings(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantine) from the latest delivery of every file.

    ``parsed`` holds one typed row per valid data line; ``quarantine`` holds
    file_name, line_no, line and reason for every invalid data line.
    """
    lines = data_lines(latest_deliveries(feed))
    fields = F.col("fields")
    rest = F.slice(fields, 2, 11)
    reason = (
        F.when(F.size(fields) != 12, F.concat(F.lit("expected 12 fields, found "), F.size(fields).cast("string")))
        .when(~F.forall(rest, _valid_field), F.lit("non-numeric measurement"))
    )
    checked = lines.withColumn("reason", reason)
    parsed = checked.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        parse_obs_date(fields[0]).alias("obs_date"),
        *[_measure(fields[i + 1]).alias(name) for i, name in enumerate(MEASURE_NAMES)],
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return parsed, quarantine


def ingest_feed(feed: DataFrame, out_dir: str) -> DataFrame:
    """Parse ``feed`` and land it below ``out_dir``; return the parsed table as stored.

    Both tables are partitioned by file_name and written with dynamic
    partition overwrite, so a new delivery replaces exactly the earlier
    output of its own files. Each delivered file also leaves a row without
    line_no in both tables, so that its partition is replaced even where it
    has no rows any more; :func:`landed` leaves those rows out.

    The rows of a partition are brought together before, so that they are stored
    as one file, or as several if they are many.
    """
    parsed, quarantine = parse_readings(feed)
    files = feed.select("file_name").distinct()
    for name, table in [("readings", parsed), ("quarantine", quarantine)]:
        (
            table.unionByName(files, allowMissingColumns=True)
            .hint("rebalance", "file_name")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name")
            .parquet(f"{out_dir}/{name}")
        )
    return landed(feed.sparkSession, out_dir, "readings")


LANDED = {
    "readings": f"file_name string, line_no int, obs_date date, {', '.join(f'{name} double' for name in MEASURE_NAMES)}",
    "quarantine": "file_name string, line_no int, line string, reason string",
}


def landed(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The table ``readings`` or ``quarantine`` as :func:`ingest_feed` left it below ``out_dir``."""
    rows = spark.read.schema(LANDED[name]).parquet(f"{out_dir}/{name}").where("line_no IS NOT NULL")
    return rows.select("file_name", *[c for c in rows.columns if c != "file_name"])


# ---------------------------------------------------------------- export

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_readings_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header line each; NULL as an empty field, NaN as NaN, UTC ISO-8601 timestamps."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("nanValue", "NaN")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .csv(path)
    )


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read readings CSV files with the declared readings schema."""
    return (
        spark.read.schema(READINGS)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("nanValue", "NaN")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .csv(path)
    )
