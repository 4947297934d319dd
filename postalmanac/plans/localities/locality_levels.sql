SELECT loc_nu, parent_nu, status, if(status = 'rooted', line[-1], NULL) AS root_nu,
       if(status = 'rooted', len(line) - 1, NULL)::int AS depth
FROM (
    SELECT *, CASE WHEN len(line) > 1 AND line[-1] = loc_nu THEN 'cycle'
                   WHEN list_unique(line) < len(line) THEN 'below_cycle'
                   WHEN line[-1] IN (SELECT loc_nu FROM log_localidade) THEN 'rooted'
                   ELSE 'orphan' END AS status
    FROM (${lines_of_ancestors})
)
