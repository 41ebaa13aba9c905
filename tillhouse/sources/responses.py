"""Response body schemas and parsers for recorded HTTP calls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.sources.json_text import with_parsed_json

BODY_SCHEMAS = {
    "weather": """latitude double, longitude double, current struct<
        time: string, temperature_2m: double, relative_humidity_2m: double, wind_speed_10m: double,
        weathercode: int>""",
    "forecast": """daily struct<
        time: array<string>, temperature_2m_max: array<double>, precipitation_sum: array<double>>""",
    "users": "name string, email string, address struct<city: string>, company struct<name: string>",
    "posts": "array<struct<id: bigint, userId: bigint, title: string>>",
    "comments": "results array<struct<id: bigint, body: string>>, next string",
    "countries": """array<struct<
        name: struct<common: string, official: string>, region: string, subregion: string,
        capital: array<string>, population: bigint, area: double, timezones: array<string>>>""",
}


def parse_successful_responses(calls_df: DataFrame, endpoint: str) -> DataFrame:
    """Parse the endpoint's HTTP 200 bodies into ``doc``, dropping any malformed or of the wrong top-level type."""
    successful_df = calls_df.filter(
        (col("endpoint") == endpoint) & (col("status_code") == 200)
    )
    return with_parsed_json(successful_df, "body", BODY_SCHEMAS[endpoint]).filter(
        col("doc").isNotNull()
    )


def live_weather_readings(calls_df: DataFrame) -> DataFrame:
    """Return one flattened, raw row per weather response that contains a current reading."""
    current = col("doc.current")
    return (
        parse_successful_responses(calls_df, "weather")
        .filter(current.isNotNull())
        .select(
            "call_id",
            "logged_at",
            col("resource_key").alias("city"),
            col("doc.latitude").alias("lat"),
            col("doc.longitude").alias("lon"),
            current["temperature_2m"].alias("temp_c"),
            current["relative_humidity_2m"].alias("humidity_pct"),
            current["wind_speed_10m"].alias("wind_kmh"),
            current["weathercode"].alias("weather_code"),
            current["time"].alias("recorded_at"),
        )
    )
