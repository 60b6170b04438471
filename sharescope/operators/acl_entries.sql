-- One row per sharing-list entry of the four item tables: source, uri, account_id.
WITH lists AS (
  SELECT 'image' AS source, 'ec2' AS kind, uri, launchpermissions AS list FROM aws_ec2_image
  UNION ALL SELECT 'snapshot', 'ec2', uri, createvolumepermissions FROM aws_ec2_snapshot
  UNION ALL SELECT 'dbsnapshot', 'rds', uri, restore FROM aws_rds_dbsnapshot
  UNION ALL SELECT 'dbclustersnapshot', 'rds', uri, restore FROM aws_rds_dbclustersnapshot
),
parsed AS (
  SELECT row_number() OVER () AS row_id, source, kind, uri, list, try_cast(list AS JSON) AS j FROM lists
),
repeated_keys AS (
  SELECT DISTINCT p.row_id FROM parsed p, json_tree(p.j) t
  WHERE p.j IS NOT NULL AND json_type(t.value) = 'OBJECT'
    AND len(json_keys(t.value)) <> len(list_distinct(json_keys(t.value)))
),
readable AS (
  SELECT * FROM parsed
  WHERE json_type(j) = 'ARRAY' AND row_id NOT IN (SELECT row_id FROM repeated_keys)
),
raw AS (
  SELECT r.source, r.uri,
         CASE WHEN r.kind = 'ec2'
              THEN coalesce(json_extract_string(e.value, '$.Group'), json_extract_string(e.value, '$.UserId'), '')
              ELSE json_extract_string(e.value, '$') END AS v
  FROM readable r, json_each(r.j) e
)
SELECT source, uri, CASE WHEN lower(v) = 'all' THEN '*' ELSE v END AS account_id FROM raw
