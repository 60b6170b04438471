-- Sharing-list rows whose list is present but not a readable JSON array.
WITH lists AS (
  SELECT 'image' AS source, uri, launchpermissions AS list FROM aws_ec2_image
  UNION ALL SELECT 'snapshot', uri, createvolumepermissions FROM aws_ec2_snapshot
  UNION ALL SELECT 'dbsnapshot', uri, restore FROM aws_rds_dbsnapshot
  UNION ALL SELECT 'dbclustersnapshot', uri, restore FROM aws_rds_dbclustersnapshot
),
parsed AS (
  SELECT row_number() OVER () AS row_id, source, uri, list, try_cast(list AS JSON) AS j FROM lists
),
repeated_keys AS (
  SELECT DISTINCT p.row_id FROM parsed p, json_tree(p.j) t
  WHERE p.j IS NOT NULL AND json_type(t.value) = 'OBJECT'
    AND len(json_keys(t.value)) <> len(list_distinct(json_keys(t.value)))
)
SELECT source, uri, list AS value FROM parsed
WHERE list IS NOT NULL
  AND (j IS NULL OR json_type(j) <> 'ARRAY' OR row_id IN (SELECT row_id FROM repeated_keys))
