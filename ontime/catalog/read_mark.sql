SELECT coalesce(max(right_bound_date), DATE '0001-01-01') AS mark,
       max(right_bound_date) IS NULL AS first_run
FROM collecting_date
