SELECT state, county, city, last_visit_date, batch_no
FROM visit_batches v
WHERE NOT EXISTS (
    SELECT 1 FROM visit_batches later
    WHERE later.state = v.state AND later.county = v.county AND later.city = v.city
      AND later.batch_no > v.batch_no AND later.last_visit_date >= v.last_visit_date
)
