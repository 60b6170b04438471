-- Finished import runs with their organisation and the account that ran them.
SELECT j.id AS job_id, j.end_date, p.name AS organization,
       json_extract_string(try_cast(j.configuration AS JSON), '$.principal.provider_uri') AS caller_arn,
       split_part(json_extract_string(try_cast(j.configuration AS JSON), '$.principal.provider_uri'), ':', 5) AS account
FROM import_job j JOIN provider_account p ON j.provider_account_id = p.id
WHERE j.end_date IS NOT NULL
