"""The policy path: from ``resource_attribute`` rows to per-statement grants.

Two forms share the same column expressions:

* the numbered form (``policy_documents`` onwards) keeps each resource's
  distinct documents numbered by ``policy_no`` and each statement's position,
  for inspecting individual statements;
* :func:`resource_grants`, the form the findings use, skips the numbering and
  de-duplication of documents: every policy row is parsed where it is read and
  only the small ``(resource_id, account_id)`` grants are shuffled, with
  map-side de-duplication, so repeated policy rows of a hot resource never reach
  one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharescope.functions import policy_json as pj
from sharescope.functions.identifiers import STAR, arn_account, identifier_account
from sharescope.operators.numbering import number_within
from sharescope.runtime import written

POLICY_TYPE = "Metadata"
POLICY_NAME = "Policy"


def policy_rows(resource_attribute: DataFrame) -> DataFrame:
    """Attributes that are resource policies: ``type = 'Metadata'`` and ``attr_name = 'Policy'``."""
    return resource_attribute.where(
        (F.col("type") == F.lit(POLICY_TYPE)) & (F.col("attr_name") == F.lit(POLICY_NAME))
    ).select("resource_id", "attr_value")


def policy_documents(resource_attribute: DataFrame) -> DataFrame:
    """Distinct policy texts per resource, numbered from 1 in bytewise order (NULL last).

    Nearly all resources have one policy row, whose number is 1; they are neither
    shuffled nor sorted. Only the texts of resources with several rows are made
    distinct and numbered, over many tasks even within one resource (see
    :func:`number_within`).
    """
    docs = policy_rows(resource_attribute)
    several = docs.groupBy("resource_id").count().where("count > 1").select(F.col("resource_id").alias("_several"))
    several = written(several, "several-policies")
    same = F.col("resource_id").eqNullSafe(F.col("_several"))
    single = docs.join(several, same, "left_anti").withColumn("policy_no", F.lit(1))
    numbered = number_within(
        docs.join(several, same, "left_semi").distinct(), ["resource_id"], [F.col("attr_value").asc_nulls_last()], "policy_no")
    return single.unionByName(numbered).select(
        "resource_id", F.col("policy_no").cast("int").alias("policy_no"), F.col("attr_value").alias("policy"))


def _normalized_statement(stmt):
    """One statement with its principal in normal form, as a variant."""
    fields = stmt.try_cast("map<string,variant>")
    aws = F.try_variant_get(stmt, "$.Principal.AWS", "variant")
    principal = F.try_variant_get(stmt, "$.Principal", "variant")
    principal_fields = principal.try_cast("map<string,variant>")
    aws_entries = pj.rewritten_principals(aws)
    # The AWS branch comes first: only a principal without AWS entries is read
    # as text to test for the bare "*".
    new_principal = (
        F.when(
            aws.isNotNull(),
            F.to_variant_object(F.map_concat(
                F.map_filter(principal_fields, lambda k, v: k != F.lit("AWS")),
                F.create_map(F.lit("AWS"), aws_entries),
            )),
        )
        .when(
            F.try_variant_get(stmt, "$.Principal", "string") == F.lit("*"),
            F.parse_json(F.lit('{"AWS":["*"]}')),
        )
    )
    rewritten = F.to_variant_object(F.map_concat(
        F.map_filter(fields, lambda k, v: k != F.lit("Principal")),
        F.create_map(F.lit("Principal"), new_principal),
    ))
    return F.when(fields.isNotNull() & new_principal.isNotNull(), rewritten).otherwise(stmt)


def normalize_policies(resource_attribute: DataFrame) -> DataFrame:
    """Every policy row in one shape, with the reason it cannot be read if it cannot.

    Columns: resource_id, ok, reason, statements, policy. For readable rows
    ``policy`` is the normalised document (compare it as parsed JSON: key order
    is not kept); for rejected rows it is the text as found.
    """
    return normalize_documents(policy_rows(resource_attribute), ["resource_id"])


def normalize_documents(docs: DataFrame, keys: list[str]) -> DataFrame:
    """As :func:`normalize_policies`, for texts in ``attr_value`` with ``keys`` carried through."""
    parsed = docs.select(*keys, "attr_value", pj.parse(F.col("attr_value")).alias("_doc"))
    doc = F.col("_doc")
    checked = parsed.select(
        *keys, "attr_value", "_doc",
        pj.reject_reason(F.col("attr_value"), doc).alias("reason"),
        pj.statement_list(doc).alias("_stmts"),
    )
    stmts = F.col("_stmts")
    normalized = F.to_json(F.to_variant_object(F.map_concat(
        F.map_filter(doc.try_cast("map<string,variant>"), lambda k, v: k != F.lit("Statement")),
        F.create_map(F.lit("Statement"), F.to_variant_object(F.transform(stmts, _normalized_statement))),
    )))
    ok = F.col("reason").isNull()
    return checked.select(
        *keys,
        ok.alias("ok"),
        "reason",
        F.when(ok, F.size(stmts)).cast("int").alias("statements"),
        F.when(ok, normalized).otherwise(F.col("attr_value")).alias("policy"),
    )


def statement_rows(docs: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """One row per statement of every readable document.

    ``keys`` are carried through (e.g. ``resource_id``, ``policy_no``). Adds
    stmt_pos (0-based), stmt (variant), effect, principals, has_condition and
    the extracted ``_cond`` node. Unreadable documents have no statement array
    and so give no rows. Each document is parsed once, and each path read once:
    the steps are separate projections over already-extracted nodes.
    """
    nodes = docs.select(*keys, pj.statement_node(pj.parse(F.col(text_col))).alias("_st"))
    exploded = nodes.select(
        *keys, F.posexplode(pj.statement_array(F.col("_st"))).alias("stmt_pos", "stmt"))
    parts = exploded.select(
        *keys,
        F.col("stmt_pos").cast("int").alias("stmt_pos"),
        "stmt",
        pj.effect(F.col("stmt")).alias("effect"),
        pj.aws_node(F.col("stmt")).alias("_aws"),
        pj.condition_node(F.col("stmt")).alias("_cond"),
    )
    return parts.select(
        *keys, "stmt_pos", "stmt", "effect",
        pj.aws_principals_of(F.col("_aws"), F.col("stmt")).alias("principals"),
        pj.present(F.col("_cond")).alias("has_condition"),
        "_cond",
    )


NUMBERED_KEYS = ["resource_id", "policy_no"]
STATEMENT_KEYS = ["resource_id", "policy_no", "stmt_pos"]


def numbered_statements(resource_attribute: DataFrame) -> DataFrame:
    return statement_rows(policy_documents(resource_attribute), "policy", NUMBERED_KEYS)


def policy_statements(resource_attribute: DataFrame) -> DataFrame:
    """resource_id, policy_no, stmt_pos, effect, principals, has_condition."""
    return numbered_statements(resource_attribute).select(
        *STATEMENT_KEYS, "effect", "principals", "has_condition")


def only_allow(statements: DataFrame) -> DataFrame:
    """Statements whose ``Effect`` is exactly ``Allow``; a ``Deny`` subtracts nothing."""
    return statements.where(F.col("effect") == F.lit("Allow"))


def allow_statements(resource_attribute: DataFrame) -> DataFrame:
    return only_allow(numbered_statements(resource_attribute)).select(
        *STATEMENT_KEYS, "principals", "has_condition")


def statement_principals(resource_attribute: DataFrame) -> DataFrame:
    """One row per AWS principal entry of an allowing statement, with its account."""
    allowed = only_allow(numbered_statements(resource_attribute))
    return allowed.select(*STATEMENT_KEYS, F.explode("principals").alias("principal")).withColumn(
        "account_id", arn_account(F.col("principal")))


def condition_keys(resource_attribute: DataFrame) -> DataFrame:
    """Account-naming condition entries of allowing statements."""
    allowed = only_allow(numbered_statements(resource_attribute))
    return allowed.select(
        *STATEMENT_KEYS, F.explode(pj.narrowing_entries_of(F.col("_cond"))).alias("e")
    ).select(*STATEMENT_KEYS, "e.operator", "e.cond_key", "e.values")


def condition_union(resource_attribute: DataFrame) -> DataFrame:
    """Distinct (statement, cond_key, value) across both narrowing operators."""
    return (
        condition_keys(resource_attribute)
        .select(*STATEMENT_KEYS, "cond_key", F.explode("values").alias("value"))
        .distinct()
    )


def identifier_accounts(resource_attribute: DataFrame) -> DataFrame:
    """Every distinct condition value with the account it names."""
    allowed = only_allow(statement_rows(policy_rows(resource_attribute), "attr_value", ["resource_id"]))
    entries = allowed.select(F.explode(pj.narrowing_entries_of(F.col("_cond"))).alias("e"))
    values = entries.select(F.explode("e.values").alias("value")).distinct()
    return values.withColumn("account_id", identifier_account(F.col("value")))


def _with_grant_arrays(statements: DataFrame) -> DataFrame:
    """Add ``_p`` (principal accounts) and ``_c`` (condition accounts) to statements."""
    named = statements.withColumn(
        "_named", pj.named_accounts(pj.narrowing_entries_of(F.col("_cond")))
    ).withColumn("_p", pj.principal_accounts(F.col("principals")))
    return named.withColumn("_c", pj.unless_empty(F.col("_named")))


def condition_accounts(resource_attribute: DataFrame) -> DataFrame:
    """Accounts each allowing statement's conditions narrow it to, or ``*``."""
    allowed = _with_grant_arrays(only_allow(numbered_statements(resource_attribute)))
    return allowed.select(*STATEMENT_KEYS, F.explode("_c").alias("account_id")).distinct()


def effective_grants(resource_attribute: DataFrame) -> DataFrame:
    """Accounts each allowing statement grants once principals and conditions combine."""
    allowed = _with_grant_arrays(only_allow(numbered_statements(resource_attribute)))
    return allowed.select(
        *STATEMENT_KEYS, F.explode(pj.combine_grants(F.col("_p"), F.col("_c"))).alias("account_id")
    ).distinct()


def resource_grants(resource_attribute: DataFrame) -> DataFrame:
    """``(resource_id, account_id)`` grants of every policy row, repeats not yet removed.

    This is the single pass the findings are built on: filter, parse, unnest
    statements, combine principals with conditions, unnest grants. Consumers
    aggregate, which removes repeats map-side before any shuffle.
    """
    return document_grants(policy_rows(resource_attribute), "attr_value", ["resource_id"])


def read_policies(resource_attribute: DataFrame) -> DataFrame:
    """Every policy read once: the grants of its allowing statements, or why it can't be read.

    Columns: resource_id, accounts (an array for each allowing statement), reason and
    the text as found (NULL unless there is a reason). The grants are those of
    :func:`resource_grants`, the rows with a reason those that :func:`normalize_policies` rejects.
    """
    parsed = policy_rows(resource_attribute).select("resource_id", "attr_value", pj.parse(F.col("attr_value")).alias("_doc"))
    nodes = parsed.select("resource_id", "attr_value", "_doc", pj.statement_array(pj.statement_node(F.col("_doc"))).alias("_stmts"))
    reason = F.when(F.col("_stmts").isNull(), pj.reject_reason(F.col("attr_value"), F.col("_doc")))
    stmts = nodes.select("resource_id", "attr_value", reason.alias("reason"), F.explode_outer("_stmts").alias("stmt"))
    stmt = F.col("stmt")
    kept = stmts.withColumn("_effect", pj.effect(stmt)).where((F.col("_effect") == F.lit("Allow")) | F.col("reason").isNotNull())
    parts = kept.select("resource_id", "attr_value", "reason", "stmt", pj.aws_node(stmt).alias("_aws"), pj.condition_node(stmt).alias("_cond"))
    parts = parts.withColumn("principals", pj.aws_principals_of(F.col("_aws"), stmt))
    granted = _with_grant_arrays(parts)
    readable = F.col("reason").isNull()
    return granted.select(
        "resource_id", F.when(readable, pj.combine_grants(F.col("_p"), F.col("_c"))).alias("accounts"), "reason",
        F.when(~readable, F.col("attr_value")).alias("text"))


def document_grants(docs: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """``keys`` and account_id for every grant of every text in ``text_col``, repeats not yet removed."""
    allowed = _with_grant_arrays(only_allow(statement_rows(docs, text_col, keys)))
    return allowed.select(*keys, F.explode(pj.combine_grants(F.col("_p"), F.col("_c"))).alias("account_id"))


def document_accounts(docs: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """As :func:`document_grants`, with one row for each allowing statement and its grants in the array ``accounts``."""
    allowed = _with_grant_arrays(only_allow(statement_rows(docs, text_col, keys)))
    return allowed.select(*keys, pj.combine_grants(F.col("_p"), F.col("_c")).alias("accounts"))


def distinct_grants(resource_attribute: DataFrame) -> DataFrame:
    """Each resource's distinct granted accounts, NULL included."""
    return resource_grants(resource_attribute).distinct()


def statement_findings(resource_attribute: DataFrame, resource: DataFrame) -> DataFrame:
    """Per allowing statement, the accounts it grants and those that it alone grants.

    ``sole_accounts`` are what removing the statement would take from the resource:
    no other allowing statement of any of its policies grants them. Statements of
    resources that the inventory lacks are left out; those that grant nothing stay,
    with empty lists.
    """
    allowed = _with_grant_arrays(only_allow(numbered_statements(resource_attribute)))
    granted = written(allowed.select(
        *STATEMENT_KEYS,
        F.try_variant_get(F.col("stmt"), "$.Sid", "string").alias("sid"),
        F.sort_array(F.array_compact(pj.combine_grants(F.col("_p"), F.col("_c")))).alias("accounts"),
    ), "statement-grants")
    each = granted.select(*STATEMENT_KEYS, F.explode("accounts").alias("account_id"))
    sole = each.groupBy("resource_id", "account_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("policy_no").alias("policy_no"), F.min("stmt_pos").alias("stmt_pos")).where("n = 1")
    sole = sole.groupBy(*STATEMENT_KEYS).agg(F.sort_array(F.collect_list("account_id")).alias("sole_accounts"))
    named = resource.select(F.col("id").alias("resource_id"), F.col("uri").alias("arn"))
    return granted.join(named, "resource_id").join(sole, STATEMENT_KEYS, "left").select(
        *STATEMENT_KEYS, "arn", "sid", "accounts", F.coalesce("sole_accounts", F.array().cast("array<string>")).alias("sole_accounts"))


def granted_actions(resource_attribute: DataFrame, resource: DataFrame, members: DataFrame, owner: str) -> DataFrame:
    """What outsiders may do: account_id, action, and the number of resources that allow it.

    Accounts are ``*`` and those that are neither the owner nor a member. Actions are
    in lower case; a statement without a readable ``Action`` counts as ``*``, so that
    no access is hidden.
    """
    allowed = _with_grant_arrays(only_allow(statement_rows(policy_rows(resource_attribute), "attr_value", ["resource_id"])))
    texts = F.filter(pj.as_list(F.try_variant_get("stmt", "$.Action", "variant")), lambda a: F.schema_of_variant(a) == "STRING")
    actions = pj.unless_empty(F.transform(texts, lambda a: F.lower(pj.as_text(a))))
    each = allowed.select("resource_id", actions.alias("actions"), F.explode(pj.combine_grants(F.col("_p"), F.col("_c"))).alias("account_id"))
    outside = each.where(F.col("account_id") != owner).join(
        members.select(F.col("member_id").alias("account_id")).where(F.col("account_id") != STAR), "account_id", "left_anti")
    known = outside.join(resource.select(F.col("id").alias("resource_id")), "resource_id", "left_semi")
    pairs = known.select("resource_id", "account_id", F.explode("actions").alias("action")).distinct()
    return pairs.groupBy("account_id", "action").agg(F.count("*").alias("resources"))


# Principals other than accounts, by their key in a statement's Principal.
OTHER_PRINCIPALS = ("Service", "Federated", "CanonicalUser")


def unreported_principals(resource_attribute: DataFrame, resource: DataFrame) -> DataFrame:
    """Who else allowing statements let in: resource_id, kind, principal, arn, statements, unconditional.

    Entries count as written. A statement with a ``NotPrincipal`` lets in everyone but
    those it names and shows as that kind with ``*``. ``unconditional`` tells whether one
    of the ``statements`` has no condition, or an empty one.
    """
    allowed = only_allow(numbered_statements(resource_attribute))
    at = lambda key: F.try_variant_get("stmt", f"$.{key}", "variant")
    entry = lambda kind: lambda node: F.struct(F.lit(kind).alias("kind"), pj.as_text(node).alias("principal"))
    texts = lambda node: F.filter(pj.as_list(node), lambda e: F.schema_of_variant(e) == "STRING")
    none = F.array().cast("array<struct<kind:string,principal:string>>")
    found = [F.coalesce(F.transform(texts(at(f"Principal.{kind}")), entry(kind)), none) for kind in OTHER_PRINCIPALS]
    found.append(F.when(pj.present(at("NotPrincipal")), F.array(F.struct(F.lit("NotPrincipal").alias("kind"), F.lit(STAR).alias("principal")))).otherwise(none))
    empty = F.coalesce(F.size(F.col("_cond").try_cast("map<string,variant>")) == 0, F.lit(False))
    free = ~F.col("has_condition") | empty
    each = allowed.select("resource_id", free.alias("free"), F.explode(F.array_distinct(F.concat(*found))).alias("p"))
    counted = each.groupBy("resource_id", "p.kind", "p.principal").agg(F.count("*").alias("statements"), F.bool_or("free").alias("unconditional"))
    named = resource.select(F.col("id").alias("resource_id"), F.col("uri").alias("arn"))
    return counted.join(named, "resource_id").select("resource_id", "kind", "principal", "arn", "statements", "unconditional")
