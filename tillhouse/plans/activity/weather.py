"""Weather analytics for the cities the shop serves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, upper

from tillhouse.functions.dates import iso_date
from tillhouse.functions.text import trim_to_null
from tillhouse.operators.sequences import with_days_until_greater
from tillhouse.sources.landing import weather_files, weather_readings
from tillhouse.sources.tables import read_for_parsing


def days_until_warmer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each city's daily high, the days until a warmer day, and whether it exceeds the previous day's high.

    ``days_until_warmer`` is 0 if no warmer day follows. ``warmer_than_yesterday`` is null if the
    previous day has no reading.
    """
    readings = weather_readings(
        weather_files(read_for_parsing(spark, source_dir, "landing_files"))
    ).select(
        upper(trim_to_null("city")).alias("city"),
        iso_date("reading_date").alias("reading_date"),
        "temp_c",
    )
    daily_highs = (
        readings.dropna()
        .groupBy("city", "reading_date")
        .agg(F.max("temp_c").alias("temp_c"))
    )
    prev_day_window = (
        Window.partitionBy("city")
        .orderBy(unix_date("reading_date"))
        .rangeBetween(-1, -1)
    )
    flagged = daily_highs.withColumn(
        "warmer_than_yesterday", col("temp_c") > F.max("temp_c").over(prev_day_window)
    )
    result = with_days_until_greater(
        flagged, "days_until_warmer", by="city", day="reading_date", value="temp_c"
    )
    return result.select(
        "city", "reading_date", "temp_c", "days_until_warmer", "warmer_than_yesterday"
    )
