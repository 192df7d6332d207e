"""Weather: days colder than the all-time mean, and mean temperatures.

The job keeps the days of one month whose mean temperature is strictly below
the mean over the whole table (every month), and overwrites an output table
under a declared schema. The all-time mean is a one-row aggregate used as a
scalar subquery: Spark computes it once and broadcasts the single value.

Report functions take ``(spark, data_dir)`` and read
``<data_dir>/weather_readings.parquet``.

Run the job::

    python -m rillet.plans.weather --input readings_table --output out/cold_days --month_filter 7
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from rillet.operators import aggregates
from rillet.operators.filters import below_global_mean, filter_equals, project_fields, strictly_below
from rillet.sources.files import read_named, read_table
from rillet.sources.tables import overwrite_table

#: Marks a missing temperature in the readings.
MISSING_TEMP = 9999.9
#: Days before and after an anniversary that count as the same time of year.
SEASON_DAYS = 7

COLD_DAY_SCHEMA = StructType(
    [
        StructField("year", LongType()),
        StructField("month", LongType()),
        StructField("day", LongType()),
        StructField("mean_temp", DoubleType()),
    ]
)

COLD_SPELL_SCHEMA = StructType(
    [
        StructField("station_number", LongType()),
        StructField("first_day", DateType()),
        StructField("last_day", DateType()),
        StructField("days", LongType()),
        StructField("lowest_temp", DoubleType()),
    ]
)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "weather_readings")


def cold_days(table: DataFrame, month: int = 7) -> DataFrame:
    """Days of ``month`` colder than the mean of ``mean_temp`` over the whole input.

    The mean is taken over every month, before the month filter.
    """
    days = project_fields(table, "year", "month", "day", "mean_temp")
    return filter_equals(below_global_mean(days, "mean_temp", over=table), "month", int(month))


def run_cold_days(spark: SparkSession, input_table: str, output_table: str, month: int = 7) -> None:
    """Read a readings table and overwrite ``output_table`` with its cold days."""
    overwrite_table(cold_days(read_table(spark, input_table), month), output_table, COLD_DAY_SCHEMA)


def _date() -> Column:
    """The reading's date; null where year, month and day form none (a 30 February)."""
    part = lambda name: F.col(name).try_cast("int")
    return F.try_make_timestamp_ntz(
        part("year"), part("month"), part("day"), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def cold_spells(table: DataFrame) -> DataFrame:
    """Each station's runs of successive days with a reading below the mean of the whole table.

    Days are ordered per station, after they are reduced to one row each.
    """
    marked = aggregates.with_scalar(table, aggregates.mean_value(table, "mean_temp"), "global_mean")
    cold = (
        marked.where(strictly_below(F.col("mean_temp"), F.col("global_mean")))
        .select("station_number", _date().alias("day"), "mean_temp").where(F.col("day").isNotNull())
        .groupBy("station_number", "day").agg(F.min("mean_temp").alias("mean_temp"))
    )
    # Along successive days, the day less its rank stays the same.
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("station_number").orderBy("day")))
    return cold.withColumn("run", run).groupBy("station_number", "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.min("mean_temp").alias("lowest_temp"),
    ).drop("run")


def run_cold_spells(spark: SparkSession, input_table: str, output_table: str) -> None:
    """Read a readings table and overwrite ``output_table`` with its cold spells."""
    overwrite_table(cold_spells(read_table(spark, input_table)), output_table, COLD_SPELL_SCHEMA)


def _season(day: Column) -> Column:
    """The day of the year, as month * 100 + day of the month."""
    return F.month(day) * 100 + F.dayofmonth(day)


def unseasonable_days(table: DataFrame, min_departure: float = 15.0) -> DataFrame:
    """Days on which a station was more than ``min_departure`` degrees off the median of that time of year.

    That is the median of the station's temperatures on all days within a week
    of an anniversary. All shuffles but the first carry different days only, so a
    station's rows are bounded by the calendar, and it stays in one task.
    """
    known = table.select("station_number", _date().alias("day"), "mean_temp").where(
        F.col("day").isNotNull() & ~F.isnan("mean_temp") & (F.col("mean_temp") != MISSING_TEMP)
    )
    daily = known.distinct().repartition("station_number").groupBy("station_number", "day").agg(F.avg("mean_temp").alias("temperature"))
    around = F.transform(F.sequence(F.lit(-SEASON_DAYS), F.lit(SEASON_DAYS)), lambda days: F.date_add("day", days))
    # Years without a 29 February keep its anniversary on the 28th.
    stands_in = F.exists(around, lambda day: (_season(day) == 228) & (F.last_day(day) == day))
    seasons = F.concat(F.transform(around, _season), F.when(stands_in, F.array(F.lit(229))).otherwise(F.array().cast("array<int>")))
    normals = (
        daily.select("station_number", "temperature", F.explode(seasons).alias("season"))
        .groupBy("station_number", "season").agg(F.median("temperature").alias("normal"))
    )
    departure = F.col("temperature") - F.col("normal")
    return (
        daily.withColumn("season", _season(F.col("day"))).join(normals, ["station_number", "season"])
        .select("station_number", "day", "temperature", "normal", departure.alias("departure"))
        .where((F.abs("departure") > min_departure) & ~F.isnan("departure"))
    )


def run_unseasonable_days(spark: SparkSession, input_table: str, output_table: str, min_departure: float = 15.0) -> None:
    """Read a readings table and overwrite ``output_table`` with its unseasonable days."""
    overwrite_table(unseasonable_days(read_table(spark, input_table), min_departure), output_table)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Days of one month colder than the all-time mean.")
    parser.add_argument("--input", required=True, help="readings table (name or Parquet path)")
    parser.add_argument("--output", required=True, help="output table (name or path), overwritten")
    parser.add_argument("--month_filter", type=int, default=7, help="month to keep (1-12)")
    parser.add_argument("--spells_output", help="also overwrite this table with each station's cold spells")
    parser.add_argument("--unseasonable_output", help="also overwrite this table with unusually warm or cold days")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cold_days").getOrCreate()
    run_cold_days(spark, args.input, args.output, args.month_filter)
    if args.spells_output:
        run_cold_spells(spark, args.input, args.spells_output)
    if args.unseasonable_output:
        run_unseasonable_days(spark, args.input, args.unseasonable_output)


def cold_days_job(spark: SparkSession, data_dir: str, month: int = 7) -> DataFrame:
    """Days of one month (default July) colder than the all-time mean."""
    return cold_days(readings(spark, data_dir), month).to(COLD_DAY_SCHEMA)


def global_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a mean temperature, and their mean."""
    return readings(spark, data_dir).agg(
        F.count("mean_temp").alias("readings"), F.avg("mean_temp").alias("mean_temp")
    )


def monthly_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per calendar month over all years and stations."""
    return aggregates.mean_by_key(readings(spark, data_dir), "month", "mean_temp", "mean_temp", "readings")


def station_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and first and last day per station."""
    day = _date()
    return readings(spark, data_dir).groupBy("station_number").agg(
        F.avg("mean_temp").alias("mean_temp"),
        F.count("mean_temp").alias("readings"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def cold_day_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: readings below the all-time mean, readings with a value, and the mean."""
    table = readings(spark, data_dir)
    marked = aggregates.with_scalar(table, aggregates.mean_value(table, "mean_temp"), "global_mean")
    return marked.groupBy("month").agg(
        F.count_if(strictly_below(F.col("mean_temp"), F.col("global_mean"))).alias("cold_days"),
        F.count("mean_temp").alias("readings"),
        F.first("global_mean").alias("global_mean"),
    )



# ---------------------------------------------------------------- SQL statements (DuckDB)
# DuckDB statements of what the reports above return, over the view ``weather_readings``.

GLOBAL_MEAN_TEMPERATURE_SQL = """
SELECT count(mean_temp)::BIGINT AS readings, avg(mean_temp) AS mean_temp FROM weather_readings
"""

MONTHLY_MEAN_TEMPERATURE_SQL = """
SELECT month, avg(mean_temp) AS mean_temp, count(mean_temp)::BIGINT AS readings FROM weather_readings GROUP BY month
"""

STATION_MEAN_TEMPERATURE_SQL = """
SELECT station_number, avg(mean_temp) AS mean_temp, count(mean_temp)::BIGINT AS readings,
       min(make_date(year, month, day)) AS first_day, max(make_date(year, month, day)) AS last_day
FROM weather_readings GROUP BY station_number
"""

COLD_DAYS_JOB_SQL = """
SELECT year, month, day, mean_temp FROM weather_readings
WHERE month = 7 AND mean_temp < (SELECT avg(mean_temp) FROM weather_readings)
"""

COLD_DAY_COUNTS_BY_MONTH_SQL = """
WITH g AS (SELECT avg(mean_temp) AS m FROM weather_readings)
SELECT month, count(*) FILTER (WHERE mean_temp < g.m)::BIGINT AS cold_days,
       count(mean_temp)::BIGINT AS readings, any_value(g.m) AS global_mean
FROM weather_readings, g GROUP BY month
"""

COLD_SPELLS_SQL = """
WITH cold AS (
    SELECT station_number, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d, min(mean_temp) AS t
    FROM weather_readings WHERE mean_temp < (SELECT avg(mean_temp) FROM weather_readings) GROUP BY ALL
), runs AS (
    SELECT *, d - row_number() OVER (PARTITION BY station_number ORDER BY d)::INTEGER AS run FROM cold WHERE d IS NOT NULL
)
SELECT station_number, min(d) AS first_day, max(d) AS last_day, count(*)::BIGINT AS days, min(t) AS lowest_temp
FROM runs GROUP BY station_number, run
"""


if __name__ == "__main__":
    main()
