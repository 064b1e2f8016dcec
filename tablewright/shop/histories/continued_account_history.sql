WITH source AS (
    SELECT DISTINCT id, email, tier, updated_at
    FROM profile_extracts
    WHERE extracted_at = (SELECT max(extracted_at) FROM profile_extracts) AND updated_at IS NOT NULL
),
history AS (
    SELECT *, hist_to IS NULL OR hist_to = '2099-12-31' AS is_open FROM profile_history
)
SELECT id, h.email, h.tier, hist_id, hist_updated_at, hist_from,
       if(is_open AND updated_at > hist_from, updated_at, hist_to) AS hist_to
FROM history h LEFT JOIN source USING (id)
UNION ALL
SELECT id, email, tier, md5(id || '|' || updated_at), updated_at, updated_at,
       TIMESTAMP '2099-12-31'
FROM source
WHERE updated_at > (
    SELECT coalesce(min(hist_from), '-infinity') FROM history WHERE id = source.id AND is_open
)
