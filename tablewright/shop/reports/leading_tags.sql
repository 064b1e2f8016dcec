SELECT id, pieces[1] AS piece_1, pieces[2] AS piece_2, pieces[3] AS piece_3
FROM (
    SELECT id,
           CASE
               WHEN split_on = '' THEN [tag_list]
               WHEN split_on != '' THEN string_split(tag_list, split_on)
           END AS pieces
    FROM subscriptions
)
