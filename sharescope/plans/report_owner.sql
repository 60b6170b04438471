-- The report owner: account of the caller of the latest finished import.
WITH finished AS (
  SELECT j.end_date, p.name AS organization,
         json_extract_string(try_cast(j.configuration AS JSON), '$.principal.provider_uri') AS caller_arn
  FROM import_job j JOIN provider_account p ON j.provider_account_id = p.id
  WHERE j.end_date IS NOT NULL
)
SELECT split_part(caller_arn, ':', 5) AS account, organization, end_date, caller_arn
FROM finished
ORDER BY end_date DESC, organization ASC NULLS LAST, caller_arn ASC NULLS LAST
LIMIT 1
