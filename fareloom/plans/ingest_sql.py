"""DuckDB SQL equivalents of the queries in ``plans.ingest``."""

from fareloom.plans.shared_sql import IN_SERVICE_AREA, IS_SCORABLE

_TRIP_COLUMNS = """
    trip_id, pickup_datetime, fare_amount, pickup_longitude, pickup_latitude,
    dropoff_longitude, dropoff_latitude, passenger_count
"""

_HEADER = "".join(_TRIP_COLUMNS.split())

_SPLIT_LINES = """(
    SELECT *, [
        CASE WHEN length(field) >= 2 AND field[1] = '"' AND field[-1] = '"' THEN field[2:-2] ELSE field END
        FOR field IN string_split(line, ',')
    ] AS fields
    FROM trip_lines
)"""

_FIELDS = rf"""(
    SELECT *,
        regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL AS is_int,
        regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(field AS DOUBLE)) AS is_double,
        regexp_full_match(field, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d( UTC)?')
            AND field[1:4] <> '0000' AND try_cast(field[1:10] AS DATE) IS NOT NULL AS is_time
    FROM (
        SELECT file_name, line_no, len(fields) AS width,
            unnest(fields) AS field, generate_subscripts(fields, 1) AS position
        FROM {_SPLIT_LINES}
    )
)"""

_IS_VALID_FIELD = """
    CASE WHEN position = 1 THEN is_bigint WHEN field = '' THEN true
        WHEN position = 2 THEN is_time WHEN position = 8 THEN is_int ELSE is_double END
"""

_TYPED_FIELDS = """
    try_cast(fields[1] AS BIGINT) AS trip_id,
    try_cast(fields[2][1:19] AS TIMESTAMP) AS pickup_datetime,
    try_cast(fields[3] AS DOUBLE) AS fare_amount,
    try_cast(fields[4] AS DOUBLE) AS pickup_longitude,
    try_cast(fields[5] AS DOUBLE) AS pickup_latitude,
    try_cast(fields[6] AS DOUBLE) AS dropoff_longitude,
    try_cast(fields[7] AS DOUBLE) AS dropoff_latitude,
    try_cast(fields[8] AS INT) AS passenger_count
"""

_VALIDATED_LINES = f"""(
    SELECT *, CASE
        WHEN file_name NOT IN (SELECT file_name FROM trip_lines WHERE line_no = 1 AND line = '{_HEADER}')
            THEN 'bad_header'
        WHEN line_no = 1 THEN 'header'
        WHEN len(fields) <> 8 THEN 'field_count'
        WHEN first_misfit IS NOT NULL THEN 'bad_value'
    END AS reason
    FROM {_SPLIT_LINES} LEFT JOIN (
        SELECT file_name, line_no, min(position) AS first_misfit FROM {_FIELDS}
        WHERE NOT {_IS_VALID_FIELD}
        GROUP BY ALL
    ) USING (file_name, line_no)
)"""

_VALID_LINES = f"(SELECT file_name, line_no, {_TYPED_FIELDS} FROM {_VALIDATED_LINES} WHERE reason IS NULL)"

CSV_SCAN = f"SELECT file_name, {_TRIP_COLUMNS} FROM {_VALID_LINES}"

INFER_CSV_SCHEMA = f"""
    WITH fields AS {_FIELDS}
    SELECT header.file_name, CAST(header.position AS INT) AS position, header.field AS column_name,
        count(body.field) AS n_values,
        CASE WHEN bool_and(body.is_int) THEN 'int' WHEN bool_and(body.is_bigint) THEN 'bigint'
            WHEN bool_and(body.is_double) THEN 'double' WHEN bool_and(body.is_time) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
    FROM (SELECT * FROM fields WHERE line_no = 1) header
    LEFT JOIN (SELECT * FROM fields WHERE line_no <> 1 AND field <> '') body
        USING (file_name, width, position)
    GROUP BY 1, 2, 3
"""

QUARANTINE_TRIP_LINES = f"""
    SELECT file_name, line_no, reason,
        CASE WHEN reason = 'bad_value' THEN string_split('{_HEADER}', ',')[first_misfit] END AS bad_column,
        line
    FROM {_VALIDATED_LINES} WHERE reason <> 'header' AND line <> ''
"""

INGEST_TRIP_FILES = f"""
    SELECT {_TRIP_COLUMNS}, file_name, count(*) OVER (PARTITION BY trip_id) AS deliveries
    FROM {_VALID_LINES}
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY file_name DESC, line_no DESC) = 1
"""

INGEST_BY_HEADER = f"""
    WITH cells AS {_FIELDS},
    headers AS (
        SELECT file_name, width, position AS place, field AS name,
            list_position(string_split('{_HEADER}', ','), field) AS known
        FROM cells WHERE line_no = 1
    ),
    accepted AS (SELECT file_name FROM headers GROUP BY 1 HAVING count(known) = 8 AND count(DISTINCT known) = 8),
    named AS (
        SELECT * RENAME (known AS position)
        FROM (SELECT * RENAME (position AS place) FROM cells WHERE line_no <> 1)
        JOIN headers USING (file_name, width, place) SEMI JOIN accepted USING (file_name)
    ),
    good AS (
        SELECT file_name, line_no, list(field ORDER BY position) FILTER (position IS NOT NULL) AS fields,
            coalesce(list(name ORDER BY place) FILTER (position IS NULL), []) AS extra_columns,
            coalesce(list(field ORDER BY place) FILTER (position IS NULL), []) AS extra_values
        FROM named GROUP BY 1, 2 HAVING bool_and(position IS NULL OR {_IS_VALID_FIELD})
    )
    SELECT {_TRIP_COLUMNS}, file_name, extra_columns, extra_values, count(*) OVER (PARTITION BY trip_id) AS deliveries
    FROM (SELECT *, {_TYPED_FIELDS} FROM good)
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY file_name DESC, line_no DESC) = 1
"""

MERGE_TRIP_FILES = f"""
    WITH delivered AS (SELECT {_TRIP_COLUMNS} FROM ({INGEST_TRIP_FILES})),
    changed AS (SELECT * FROM delivered EXCEPT SELECT {_TRIP_COLUMNS} FROM trips)
    SELECT *, CASE WHEN trip_id IN (SELECT trip_id FROM trips) THEN 'updated' ELSE 'inserted' END AS change
    FROM changed
    UNION ALL
    SELECT {_TRIP_COLUMNS}, 'unchanged' FROM trips ANTI JOIN changed USING (trip_id)
"""

VALIDATE_TRIPS = f"""
    SELECT trip_id, problem IS NULL AS usable, problem FROM (
        SELECT trip_id, CASE
            WHEN NOT coalesce({IS_SCORABLE} AND isfinite(fare_amount), false) THEN 'missing_value'
            WHEN NOT ({IN_SERVICE_AREA}) THEN 'outside_area'
        END AS problem
        FROM trips
    )
"""
