-- Every line of a table's file as clean fields. A byte is decoded to the character of the same
-- number by reading its hexadecimal escape as a JSON escape.
SELECT line_id, released_on, file_name, table_name,
       list_transform(string_split(line_text, '@'), lambda raw: nullif((raw) ${stripped}, ''))
           AS fields
FROM (
    SELECT *, ('"' || replace(line_bytes::varchar, '\x', '\u00') || '"') ->> '$' AS line_text
    FROM (${release_files})
    WHERE line_bytes IS NOT NULL
)
