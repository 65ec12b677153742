"""DuckDB SQL equivalents of the exact queries in ``plans.exploration``."""

from fareloom.plans.ingest_sql import INGEST_TRIP_FILES
from fareloom.plans.shared_sql import (
    FEATURES,
    PICKUP_CELL,
    HAS_VALID_PICKUP_COORDINATES,
)

_HISTOGRAM_TEMPLATE = """
    WITH taken AS ({values}),
    bounds AS (SELECT min(v) AS lo, max(v) AS hi FROM taken HAVING count(*) > 0),
    counts AS (
        SELECT CASE WHEN lo = hi THEN 0 ELSE least(floor((v - lo) / (hi - lo) * 30), 29) END AS bin,
            count(*) AS n
        FROM taken, bounds GROUP BY 1
    )
    SELECT CAST(bin AS INT) AS bin, lo + (hi - lo) * bin / 30 AS lower_edge,
        lo + (hi - lo) * (bin + 1) / 30 AS upper_edge, coalesce(n, 0) AS n_trips
    FROM (SELECT *, unnest(range(30)) AS bin FROM bounds) LEFT JOIN counts USING (bin)
"""

TABLE_PROFILE = """
    SELECT
        unnest([
            'trip_id', 'pickup_datetime', 'fare_amount', 'pickup_longitude', 'pickup_latitude',
            'dropoff_longitude', 'dropoff_latitude', 'passenger_count'
        ]) AS column_name,
        unnest(['bigint', 'timestamp_ntz', 'double', 'double', 'double', 'double', 'double', 'int'])
            AS data_type,
        count(*) AS n_rows,
        unnest([
            count(trip_id), count(pickup_datetime), count(*) FILTER (NOT isnan(fare_amount)),
            count(*) FILTER (NOT isnan(pickup_longitude)), count(*) FILTER (NOT isnan(pickup_latitude)),
            count(*) FILTER (NOT isnan(dropoff_longitude)), count(*) FILTER (NOT isnan(dropoff_latitude)),
            count(passenger_count)
        ]) AS non_missing
    FROM trips
"""

FARE_HISTOGRAM = _HISTOGRAM_TEMPLATE.format(
    values="SELECT fare_amount AS v FROM trips WHERE isfinite(fare_amount)"
)

LOG_FARE_HISTOGRAM = _HISTOGRAM_TEMPLATE.format(
    values="SELECT ln(fare_amount) AS v FROM trips WHERE isfinite(fare_amount) AND fare_amount > 0"
)

GEO_CENTROID = """
    SELECT avg(pickup_latitude) FILTER (isfinite(pickup_latitude)) AS latitude,
        avg(pickup_longitude) FILTER (isfinite(pickup_longitude)) AS longitude,
        count(*) FILTER (isfinite(pickup_latitude)) AS n_latitudes,
        count(*) FILTER (isfinite(pickup_longitude)) AS n_longitudes
    FROM trips
"""

GEO_DENSITY = f"""
    SELECT {PICKUP_CELL}, count(*) AS n_trips, count(*) / sum(count(*)) OVER () AS share
    FROM trips WHERE {HAS_VALID_PICKUP_COORDINATES} GROUP BY 1, 2
"""

SCATTER_BINS = f"""
    SELECT CAST(floor(distance) AS INT) AS distance_bin, count(*) AS n_trips,
        min(fare_amount) AS min_fare, avg(fare_amount) AS mean_fare, max(fare_amount) AS max_fare
    FROM {FEATURES} WHERE isfinite(fare_amount) AND distance IS NOT NULL GROUP BY 1
"""

FREQUENT_PICKUP_POINTS = """
    SELECT pickup_latitude, pickup_longitude, count(*) AS n_trips
    FROM trips WHERE isfinite(pickup_latitude) AND isfinite(pickup_longitude)
    GROUP BY 1, 2 QUALIFY count(*) / sum(count(*)) OVER () >= 5e-3
"""

EXPLORE_TRIP_FILES = f"""
    WITH trips AS ({INGEST_TRIP_FILES})
    SELECT 'profile' AS section, column_name AS item, CAST(non_missing AS DOUBLE) AS value
    FROM ({TABLE_PROFILE})
    UNION ALL SELECT 'fare_histogram', CAST(bin AS VARCHAR), n_trips FROM ({FARE_HISTOGRAM})
    UNION ALL SELECT 'log_fare_histogram', CAST(bin AS VARCHAR), n_trips FROM ({LOG_FARE_HISTOGRAM})
    UNION ALL SELECT 'centroid', 'latitude', latitude FROM ({GEO_CENTROID})
    UNION ALL SELECT 'centroid', 'longitude', longitude FROM ({GEO_CENTROID})
    UNION ALL SELECT 'density', lat_cell || ':' || lon_cell, n_trips FROM ({GEO_DENSITY})
    UNION ALL SELECT 'fare_by_distance', CAST(distance_bin AS VARCHAR), mean_fare FROM ({SCATTER_BINS})
"""
