SELECT state, county, city, last_visit_date, batch_no
FROM visit_batches
QUALIFY state IS NULL OR county IS NULL OR city IS NULL
    OR batch_no = max(batch_no) OVER (PARTITION BY state, county, city)
