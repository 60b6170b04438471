-- Resources of the service and type pairs the audit covers (types ignore case).
SELECT * FROM resource
WHERE (service = 'acm-pca' AND lower(provider_type) IN ('certificateauthority'))
   OR (service = 'apigateway' AND lower(provider_type) IN ('restapi'))
   OR (service = 'ecr' AND lower(provider_type) IN ('repository'))
   OR (service = 'efs' AND lower(provider_type) IN ('filesystem'))
   OR (service = 'es' AND lower(provider_type) IN ('domain'))
   OR (service = 'glacier' AND lower(provider_type) IN ('vault'))
   OR (service = 'iam' AND lower(provider_type) IN ('role'))
   OR (service = 'kms' AND lower(provider_type) IN ('key'))
   OR (service = 'lambda' AND lower(provider_type) IN ('alias', 'function', 'layerversion'))
   OR (service = 'logs' AND lower(provider_type) IN ('loggroup', 'resourcepolicies', 'resourcepolicy'))
   OR (service = 's3' AND lower(provider_type) IN ('bucket'))
   OR (service = 'secretsmanager' AND lower(provider_type) IN ('secret'))
   OR (service = 'ses' AND lower(provider_type) IN ('identity'))
   OR (service = 'sns' AND lower(provider_type) IN ('topic'))
   OR (service = 'sqs' AND lower(provider_type) IN ('queue'))
   OR (service = 'ec2' AND lower(provider_type) IN ('images', 'image', 'snapshots', 'snapshot'))
   OR (service = 'rds' AND lower(provider_type) IN ('dbsnapshot', 'dbclustersnapshot'))
   OR service = 'organizations'
