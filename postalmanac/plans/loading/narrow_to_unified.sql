WITH loaded AS (${loaded_tables}),
whole AS (SELECT table_name, n_rows FROM loaded WHERE release_no = 1 AND is_all_sound),
narrowed AS (
    SELECT table_name, n_rows
    FROM loaded
    WHERE release_no = 2 AND has_sound_sources AND table_name = 'cep_unificado'
)
SELECT 'all' AS phase, * FROM whole
UNION ALL SELECT 'unified-cep-only', * FROM narrowed
UNION ALL SELECT 'unified-cep-only', * FROM whole WHERE NOT EXISTS (FROM narrowed)
