SELECT table_name, column_name, declared.ordinal, count(row_no) AS n_rows, count(value) AS n_filled,
       count(DISTINCT value) AS n_distinct, coalesce(sum(length(value)), 0)::bigint AS n_chars
FROM (${loaded_columns}) declared
LEFT JOIN (FROM (${loaded_cells}) WHERE release_no = 1) USING (table_name, column_name)
WHERE EXISTS (FROM (${release_rulings}) WHERE release_no = 1 AND is_all_sound)
GROUP BY ALL
