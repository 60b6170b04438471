"""The audit scope: which service and resource-type pairs the analysis covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Services and resource types in scope, as the import spells them. An empty
# tuple means every type of the service.
AUDIT_SCOPE: dict[str, tuple[str, ...]] = {
    "acm-pca": ("CertificateAuthority",),
    "apigateway": ("RestApi",),
    "ecr": ("Repository",),
    "efs": ("FileSystem",),
    "es": ("Domain",),
    "glacier": ("Vault",),
    "iam": ("role",),
    "kms": ("Key",),
    "lambda": ("Alias", "Function", "LayerVersion"),
    "logs": ("LogGroup", "ResourcePolicies"),
    "s3": ("Bucket",),
    "secretsmanager": ("Secret",),
    "ses": ("Identity",),
    "sns": ("Topic",),
    "sqs": ("Queue",),
    "ec2": ("Images", "Snapshots"),
    "rds": ("DBSnapshot", "DBClusterSnapshot"),
    "organizations": (),
}

# Plural type names in the scope that also match the singular resource type.
SINGULAR_ALIASES = {"Images": "Image", "Snapshots": "Snapshot", "ResourcePolicies": "ResourcePolicy"}


def in_scope(service: Column, provider_type: Column, scope: dict[str, tuple[str, ...]] = AUDIT_SCOPE) -> Column:
    """True for rows whose service is in scope and whose type is listed, ignoring case."""
    cond = F.lit(False)
    for svc, types in scope.items():
        if not types:
            cond = cond | (service == F.lit(svc))
            continue
        names = {t.lower() for t in types} | {SINGULAR_ALIASES[t].lower() for t in types if t in SINGULAR_ALIASES}
        cond = cond | ((service == F.lit(svc)) & F.lower(provider_type).isin(*sorted(names)))
    return F.coalesce(cond, F.lit(False))


def scope_filter(resource: DataFrame, scope: dict[str, tuple[str, ...]] = AUDIT_SCOPE) -> DataFrame:
    """Resources of in-scope service and type pairs, every column unchanged."""
    return resource.where(in_scope(F.col("service"), F.col("provider_type"), scope))
