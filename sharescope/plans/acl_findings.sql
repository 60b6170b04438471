-- Sharing-list findings of one item table. Placeholders: {table}, {column},
-- {kind} ('ec2' object entries or 'rds' string entries), {service}, {provider_type}.
WITH owner AS (
  SELECT split_part(caller_arn, ':', 5) AS account FROM (
    SELECT j.end_date, p.name AS organization,
           json_extract_string(try_cast(j.configuration AS JSON), '$.principal.provider_uri') AS caller_arn
    FROM import_job j JOIN provider_account p ON j.provider_account_id = p.id
    WHERE j.end_date IS NOT NULL
    ORDER BY end_date DESC, organization ASC NULLS LAST, caller_arn ASC NULLS LAST
    LIMIT 1)
),
members AS (SELECT DISTINCT id FROM aws_organizations_account WHERE id IS NOT NULL),
lists AS (
  SELECT uri, try_cast({column} AS JSON) AS j FROM {table}
),
raw_entries AS (
  SELECT l.uri,
         CASE WHEN '{kind}' = 'ec2'
              THEN coalesce(json_extract_string(e.value, '$.Group'), json_extract_string(e.value, '$.UserId'), '')
              ELSE json_extract_string(e.value, '$') END AS v
  FROM lists l, json_each(l.j) e
  WHERE json_type(l.j) = 'ARRAY'
),
entries AS (
  SELECT uri, CASE WHEN lower(v) = 'all' THEN '*' ELSE v END AS account_id FROM raw_entries
)
SELECT e.uri AS arn, '{service}' AS service, '{provider_type}' AS provider_type,
       coalesce(list_sort(list_distinct(list(e.account_id) FILTER (
         WHERE m.id IS NOT NULL AND e.account_id <> o.account))), []::VARCHAR[]) AS inorg_accounts,
       coalesce(list_sort(list_distinct(list(e.account_id) FILTER (
         WHERE NOT (m.id IS NOT NULL AND e.account_id <> o.account)))), []::VARCHAR[]) AS external_accounts,
       coalesce(bool_or(e.account_id = '*'), false) AS is_public
FROM entries e LEFT JOIN members m ON m.id = e.account_id CROSS JOIN owner o
GROUP BY e.uri
