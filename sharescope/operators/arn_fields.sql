-- Account and region of every resource, read from its ARN.
SELECT id, uri,
       CASE WHEN uri = '*' THEN '*' ELSE split_part(uri, ':', 5) END AS account_id,
       split_part(uri, ':', 4) AS region
FROM resource
