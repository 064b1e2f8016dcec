WITH first_places AS (
    SELECT state, county, city FROM visit_batches QUALIFY batch_no = min(batch_no) OVER ()
),
later_places AS (
    SELECT state, county, city FROM visit_batches QUALIFY batch_no > min(batch_no) OVER ()
)
SELECT *, 'both' AS membership FROM (FROM first_places INTERSECT FROM later_places)
UNION ALL
SELECT *, 'first_only' FROM (FROM first_places EXCEPT FROM later_places)
UNION ALL
SELECT *, 'later_only' FROM (FROM later_places EXCEPT FROM first_places)
