-- The full name of a street row.
(CASE WHEN log_sta_tlo = 'S' THEN tlo_tx || ' ' || log_no ELSE log_no END)
