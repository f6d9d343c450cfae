"""Schema definitions for the trips table and its inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()
# Exports use local timestamps without a time zone.
TIME = TimestampNTZType()


def struct(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A single trip record from an export.
RECORD_SCHEMA = struct(
    ride_id=STRING,
    rideable_type=STRING,
    started_at=TIME,
    ended_at=TIME,
    start_station_name=STRING,
    start_station_id=STRING,
    end_station_name=STRING,
    end_station_id=STRING,
    start_lat=DOUBLE,
    start_lng=DOUBLE,
    end_lat=DOUBLE,
    end_lng=DOUBLE,
    member_casual=STRING,
)
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)

# A trip record with its partition month and the operator that published it.
TRIPS_SCHEMA = struct(RECORD_SCHEMA, year=INT, month=INT, feed=STRING)
TRIP_COLUMNS = tuple(TRIPS_SCHEMA.names)

# Load granularity: one operator's export for one month.
FEED_MONTH_KEY = ["feed", "year", "month"]

# Lineage metadata for a CSV record: source file, line number and arrival time.
DELIVERY_METADATA_SCHEMA = struct(source_file=STRING, line_no=LONG, received_at=TIME)
DELIVERED_TRIPS_SCHEMA = struct(TRIPS_SCHEMA, DELIVERY_METADATA_SCHEMA)

MODERN_ROWS_SCHEMA = struct(
    DELIVERY_METADATA_SCHEMA, **dict.fromkeys(RECORD_COLUMNS, STRING)
)
LEGACY_ROWS_SCHEMA = struct(
    DELIVERY_METADATA_SCHEMA,
    duration=STRING,
    start_date=STRING,
    end_date=STRING,
    start_station_number=STRING,
    start_station=STRING,
    end_station_number=STRING,
    end_station=STRING,
    bike_number=STRING,
    member_type=STRING,
)
TRIP_ARCHIVES_SCHEMA = struct(
    object_key=STRING, published_at=TIME, content=BinaryType()
)
BUCKET_LISTINGS_SCHEMA = struct(listing_id=LONG, fetched_at=TIME, body=STRING)
HELD_FILES_SCHEMA = struct(file_name=STRING, downloaded_at=TIME, size_bytes=LONG)
CSV_FILES_SCHEMA = struct(file_name=STRING, body=STRING)
DAILY_WEATHER_SCHEMA = struct(
    weather_date=DATE, temp_c=DOUBLE, precip_mm=DOUBLE, wind_kph=DOUBLE
)
POSTAL_ZONES_SCHEMA = struct(
    zone_id=LONG, zone_name=STRING, boundary=ArrayType(struct(lat=DOUBLE, lng=DOUBLE))
)
