-- Per provider account with runs: its latest finished run and how many never finished.
WITH jobs AS (
  SELECT j.provider_account_id, j.end_date,
         json_extract_string(try_cast(j.configuration AS JSON), '$.principal.provider_uri') AS caller_arn
  FROM import_job j
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY provider_account_id
                               ORDER BY end_date DESC NULLS LAST, caller_arn ASC NULLS LAST) AS rn
  FROM jobs
),
counts AS (
  SELECT provider_account_id, count(*) AS jobs, count(*) FILTER (WHERE end_date IS NULL) AS unfinished
  FROM jobs GROUP BY provider_account_id
)
SELECT c.provider_account_id, p.name AS organization, r.end_date AS imported,
       CASE WHEN r.end_date IS NULL THEN NULL ELSE r.caller_arn END AS caller_arn,
       CASE WHEN r.end_date IS NULL THEN NULL ELSE split_part(r.caller_arn, ':', 5) END AS account,
       c.jobs, c.unfinished
FROM counts c
JOIN provider_account p ON p.id = c.provider_account_id
JOIN ranked r ON r.provider_account_id = c.provider_account_id AND r.rn = 1
