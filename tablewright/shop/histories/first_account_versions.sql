SELECT DISTINCT id, id || '-' || first_name AS snapshot_key, email,
       md5(concat(snapshot_key, '|', updated_at)) AS scd_id, updated_at AS scd_updated_at,
       updated_at AS valid_from, NULL::TIMESTAMP AS valid_to
FROM profile_extracts
WHERE extracted_at = (SELECT min(extracted_at) FROM profile_extracts) AND first_name IS NOT NULL
