"""How findings and the report header are shown to people."""

from __future__ import annotations


from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ACCESS_LEVELS = ("Public", "External Accounts", "In-Org Accounts", "Private")
# Display colour per access rank, from most to least severe.
ACCESS_COLORS = ("red", "orange", "yellow", "green")
# Lists longer than this are shown cut short.
LABEL_MAX_ENTRIES = 8
NONE_LABEL = "<NONE>"
# Placeholder organisations (no real organisation) start with this prefix.
PLACEHOLDER_ORG_PREFIX = "OrgDummy"


def access_rank(is_public: Column, inorg: Column, external: Column) -> Column:
    """0 Public, 1 External Accounts, 2 In-Org Accounts, 3 Private; first match wins."""
    return (
        F.when(F.coalesce(is_public, F.lit(False)), F.lit(0))
        .when(F.size(external) > 0, F.lit(1))
        .when(F.size(inorg) > 0, F.lit(2))
        .otherwise(F.lit(3))
    )


def access_label(rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(a) for a in ACCESS_LEVELS]), rank + 1)


def access_color(rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in ACCESS_COLORS]), rank + 1)


def list_label(accounts: Column) -> Column:
    """``<NONE>``; ``a, b (2)`` up to eight entries; beyond, the first eight then ``...(+k)``."""
    n = F.size(accounts)
    return (
        F.when(n == 0, F.lit(NONE_LABEL))
        .when(
            n <= LABEL_MAX_ENTRIES,
            F.concat(F.array_join(accounts, ", "), F.lit(" ("), n.cast("string"), F.lit(")")),
        )
        .otherwise(
            F.concat(
                F.array_join(F.slice(accounts, 1, LABEL_MAX_ENTRIES), ", "),
                F.lit("...(+"),
                (n - LABEL_MAX_ENTRIES).cast("string"),
                F.lit(")"),
            )
        )
    )


def yes_no(flag: Column) -> Column:
    return F.when(flag, F.lit("yes")).otherwise(F.lit("no"))


def organization_label(name: Column) -> Column:
    """``<NONE>`` for placeholder organisations, else the name."""
    return F.when(name.startswith(PLACEHOLDER_ORG_PREFIX), F.lit(NONE_LABEL)).otherwise(name)


def rfc1123(spark: SparkSession, micros: int | None, zone: str = "UTC") -> str | None:
    """An instant (microseconds since 1970) as RFC 1123 text in ``zone``, e.g. ``Mon, 03 Aug 2026 07:05:09 PDT``.

    Spark names zones by the session's own, so a session set to ``zone`` writes the text.
    """
    there = spark.newSession()
    there.conf.set("spark.sql.session.timeZone", zone)
    instant = F.timestamp_micros(F.lit(micros).cast("long"))
    return there.range(1).select(F.date_format(instant, "EEE, dd MMM yyyy HH:mm:ss zzz")).first()[0]
