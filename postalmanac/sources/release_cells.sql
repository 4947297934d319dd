-- One row per line and declared column, with the field as it stands and as it is read.
SELECT line_id, released_on, file_name, declared.*,
       fields[ordinal] AS raw_value,
       CASE WHEN NOT is_integer THEN raw_value
            WHEN raw_value SIMILAR TO '[+-]?[0-9]+' THEN try_cast(raw_value AS bigint)::varchar
       END AS value
FROM (${release_fields})
JOIN (${declared_columns}) AS declared USING (table_name)
