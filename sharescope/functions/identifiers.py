"""How text naming a principal, a condition value or a sharing entry becomes an account.

All rules compare exact text: no trimming and no case folding except where a
rule says so (the ``all`` sharing entry).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAR = "*"


def arn_account(arn: Column) -> Column:
    """Account of an ARN: ``*`` stays ``*``; else the fifth ``:`` field, ``''`` if missing.

    NULL stays NULL. ``arn:aws:iam::*:root`` gives ``*``; S3 and API Gateway ARNs,
    which carry no account, give ``''``.
    """
    return F.when(arn == F.lit(STAR), F.lit(STAR)).otherwise(
        F.split_part(arn, F.lit(":"), F.lit(5))
    )


def arn_region(arn: Column) -> Column:
    """Region of an ARN: the fourth ``:`` field, ``''`` when missing."""
    return F.split_part(arn, F.lit(":"), F.lit(4))


def identifier_account(value: Column) -> Column:
    """Account named by a condition value.

    ``*`` stays ``*``; text starting ``arn:`` (exact case) resolves as an ARN;
    any other text, such as a bare account id or an organisation id, is kept.
    """
    return (
        F.when(value == F.lit(STAR), F.lit(STAR))
        .when(value.startswith("arn:"), arn_account(value))
        .otherwise(value)
    )


def all_to_star(value: Column) -> Column:
    """A sharing entry ``all`` (in any case) means everyone, ``*``."""
    return F.when(F.lower(value) == F.lit("all"), F.lit(STAR)).otherwise(value)


def ec2_entry_account(entry: Column) -> Column:
    """Account of one EC2 launch or volume permission object (a variant).

    ``Group`` wins over ``UserId``; an object with neither gives ``''`` so the
    entry still shows, as unresolved.
    """
    return all_to_star(
        F.coalesce(
            F.try_variant_get(entry, "$.Group", "string"),
            F.try_variant_get(entry, "$.UserId", "string"),
            F.lit(""),
        )
    )


def rds_entry_account(entry: Column) -> Column:
    """Account of one RDS restore entry (a variant holding a string)."""
    return all_to_star(F.try_variant_get(entry, "$", "string"))
