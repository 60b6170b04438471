-- Cross-table consistency counts of a snapshot.
WITH items AS (
  SELECT 'image' AS source, uri FROM aws_ec2_image
  UNION ALL SELECT 'snapshot', uri FROM aws_ec2_snapshot
  UNION ALL SELECT 'dbsnapshot', uri FROM aws_rds_dbsnapshot
  UNION ALL SELECT 'dbclustersnapshot', uri FROM aws_rds_dbclustersnapshot
),
typed AS (
  SELECT uri, CASE
      WHEN service = 'ec2' AND provider_type = 'Image' THEN 'image'
      WHEN service = 'ec2' AND provider_type = 'Snapshot' THEN 'snapshot'
      WHEN service = 'rds' AND provider_type = 'DBSnapshot' THEN 'dbsnapshot'
      WHEN service = 'rds' AND provider_type = 'DBClusterSnapshot' THEN 'dbclustersnapshot' END AS source
  FROM resource
)
SELECT 'attribute_without_resource' AS "check", count(*) AS rows
FROM resource_attribute a WHERE NOT EXISTS (SELECT 1 FROM resource r WHERE r.id = a.resource_id)
UNION ALL
SELECT 'item_without_resource', count(*)
FROM items i WHERE NOT EXISTS (SELECT 1 FROM resource r WHERE r.uri = i.uri)
UNION ALL
SELECT 'resource_without_item', count(*)
FROM typed t WHERE t.source IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM items i WHERE i.source = t.source AND i.uri = t.uri)
