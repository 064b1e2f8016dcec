SELECT id, extracted_at, first_name || ' ' || last_name AS full_name,
       'mailto:' || email AS mail_link, length(first_name)::INT AS name_length,
       strpos(email, '@')::INT AS at_position, replace(ip_address, '.', '-') AS ip_dashed,
       right(email, 4) AS email_tail, md5(email) AS email_hash, md5(id::VARCHAR) AS id_hash
FROM profile_extracts
