-- Distinct policy texts per resource, numbered from 1 in bytewise order, NULL last.
SELECT resource_id,
       CAST(row_number() OVER (PARTITION BY resource_id ORDER BY attr_value ASC NULLS LAST) AS INTEGER) AS policy_no,
       attr_value AS policy
FROM (SELECT DISTINCT resource_id, attr_value FROM resource_attribute
      WHERE type = 'Metadata' AND attr_name = 'Policy')
