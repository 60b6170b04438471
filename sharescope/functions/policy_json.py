"""Column expressions over policy documents held as JSON text.

Documents are parsed once into Spark's ``VARIANT`` type and read by path. The
provider returns policies in several shapes; these expressions read them as if
they had been normalised first:

* a ``Statement`` object is a one-element array;
* ``Principal: "*"`` is ``{"AWS": ["*"]}``;
* a single ``Principal.AWS`` value is a one-element array;
* an ``AWS`` text of only digits is the root ARN of that account.

Functions taking a ``node`` expect a variant column already extracted by the
caller, so each path is read once per row even where a rule looks at it twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sharescope.functions.identifiers import STAR, arn_account, identifier_account

# Condition operators and keys (compared in lower case) that can narrow a
# statement to named accounts. Operator names match exactly.
NARROWING_KEYS: dict[str, tuple[str, ...]] = {
    "StringEquals": (
        "kms:calleraccount",
        "aws:sourceowner",
        "aws:principalaccount",
        "aws:principalarn",
        "aws:sourceaccount",
        "aws:sourcearn",
    ),
    "ArnEquals": ("aws:principalarn", "aws:sourcearn"),
}

BLANK_TEXT = r"^\s*$"
DIGITS = r"^[0-9]+\z"
ENTRY_TYPE = "array<struct<operator:string,cond_key:string,values:array<string>>>"


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def parse(text: Column) -> Column:
    """Parse JSON text; NULL when malformed or when an object repeats a key."""
    return F.try_parse_json(text)


def as_list(node: Column) -> Column:
    """A JSON array as ``array<variant>``; any other present value as a one-element array."""
    return F.coalesce(node.try_cast("array<variant>"), F.array(node))


def as_text(node: Column) -> Column:
    """A JSON scalar as text (numbers as their text); JSON null gives NULL."""
    return F.try_variant_get(node, "$", "string")


def is_object(node: Column) -> Column:
    return node.try_cast("map<string,variant>").isNotNull()


def statement_node(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.Statement", "variant")


def statement_array(node: Column) -> Column:
    """``Statement`` as ``array<variant>``: an array as is, an object as one element, else NULL."""
    return F.coalesce(node.try_cast("array<variant>"), F.when(is_object(node), F.array(node)))


def statement_list(doc: Column) -> Column:
    """The statements of a parsed policy; NULL when it is not an object with readable statements."""
    return statement_array(statement_node(doc))


def reject_reason(text: Column, doc: Column) -> Column:
    """Why a policy cannot be read: ``missing``, ``malformed``, ``no_statements``; NULL when readable."""
    return (
        F.when(text.isNull() | text.rlike(BLANK_TEXT), F.lit("missing"))
        .when(doc.isNull(), F.lit("malformed"))
        .when(F.is_variant_null(doc), F.lit("missing"))
        .when(statement_list(doc).isNull(), F.lit("no_statements"))
    )


def effect(stmt: Column) -> Column:
    """The ``Effect`` text as written; NULL when absent or not a JSON string."""
    node = F.try_variant_get(stmt, "$.Effect", "variant")
    return F.when(F.schema_of_variant(node) == F.lit("STRING"), as_text(node))


def aws_node(stmt: Column) -> Column:
    return F.try_variant_get(stmt, "$.Principal.AWS", "variant")


def principal_is_star(stmt: Column) -> Column:
    """``Principal`` is the bare string ``*``."""
    return F.try_variant_get(stmt, "$.Principal", "string") == F.lit(STAR)


def normalize_principal_entry(entry: Column) -> Column:
    """An ``AWS`` principal entry as text; bare account ids become root ARNs."""
    return F.when(
        entry.rlike(DIGITS), F.concat(F.lit("arn:aws:iam::"), entry, F.lit(":root"))
    ).otherwise(entry)


def rewritten_principals(aws: Column) -> Column:
    """The ``AWS`` node with its texts in normal form, as a list; anything but text is kept as it is."""
    text = lambda node: F.schema_of_variant(node) == F.lit("STRING")
    entry = lambda e: F.when(text(e), F.to_variant_object(F.array(normalize_principal_entry(as_text(e))))).otherwise(F.to_variant_object(F.array(e)))
    entries = F.transform(aws.try_cast("array<variant>"), lambda e: F.try_variant_get(entry(e), "$[0]", "variant"))
    return F.when(text(aws), entry(aws)).when(entries.isNotNull(), F.to_variant_object(entries)).otherwise(aws)


def aws_principals_of(aws: Column, stmt: Column) -> Column:
    """Normalised ``Principal.AWS`` entries, in document order, from an extracted ``AWS`` node.

    ``Service``, ``Federated`` and ``CanonicalUser`` principals give nothing.
    """
    def entry(node: Column) -> Column:
        text = as_text(node)
        # A bare number isn't text, so it is kept as it is written.
        bare = text.rlike(DIGITS) & (F.schema_of_variant(node) != F.lit("STRING"))
        return F.when(bare, text).otherwise(normalize_principal_entry(text))

    entries = F.transform(as_list(aws), entry)
    return (
        F.when(aws.isNotNull(), entries)
        .when(principal_is_star(stmt), F.array(F.lit(STAR)))
        .otherwise(empty_strings())
    )


def aws_principals(stmt: Column) -> Column:
    """Normalised ``Principal.AWS`` entries of a statement (reads ``AWS`` by path twice)."""
    return aws_principals_of(aws_node(stmt), stmt)


def condition_node(stmt: Column) -> Column:
    return F.try_variant_get(stmt, "$.Condition", "variant")


def present(node: Column) -> Column:
    """A variant that exists and is not JSON null."""
    return node.isNotNull() & ~F.is_variant_null(node)


def has_condition(stmt: Column) -> Column:
    return present(condition_node(stmt))


def condition_values(node: Column) -> Column:
    """A condition value as text: a scalar as one element, arrays elementwise, JSON nulls dropped."""
    return F.array_compact(F.transform(as_list(node), as_text))


def _key_in(keys: tuple[str, ...]):
    return lambda k, v: F.lower(k).isin(*keys)


def _entry_struct(operator: str):
    return lambda kv: F.struct(
        F.lit(operator).alias("operator"),
        kv["key"].alias("cond_key"),
        condition_values(kv["value"]).alias("values"),
    )


def narrowing_entries_of(cond: Column) -> Column:
    """``array<struct<operator, cond_key, values>>`` of the account-naming entries of a ``Condition`` node."""
    parts = []
    for operator, keys in NARROWING_KEYS.items():
        block = F.try_variant_get(cond, f"$.{operator}", "variant").try_cast("map<string,variant>")
        entries = F.transform(F.map_entries(F.map_filter(block, _key_in(keys))), _entry_struct(operator))
        parts.append(F.coalesce(entries, F.array().cast(ENTRY_TYPE)))
    return F.concat(*parts)


def named_accounts(entries: Column) -> Column:
    """Distinct accounts named by the values of narrowing entries (may be empty)."""
    values = F.flatten(F.transform(entries, lambda e: e["values"]))
    return F.array_distinct(F.transform(values, identifier_account))


def unless_empty(accounts: Column) -> Column:
    """``accounts``, or ``['*']`` when it is empty: conditions that name nobody narrow nothing."""
    return F.when(F.size(accounts) > 0, accounts).otherwise(F.array(F.lit(STAR)))


def condition_accounts(entries: Column) -> Column:
    """Accounts the narrowing entries allow, distinct; ``['*']`` when they narrow nothing."""
    return unless_empty(named_accounts(entries))


def principal_accounts(principals: Column) -> Column:
    """Account of each principal entry (``*`` stays, NULL stays NULL)."""
    return F.transform(principals, arn_account)


def combine_grants(p: Column, c: Column) -> Column:
    """Distinct accounts granted by principal accounts ``p`` under condition accounts ``c``.

    Pairwise: both ``*`` grant ``*``; ``p = *`` grants ``c``; ``c = *`` or
    ``p = c`` grants ``p``; any other pair grants nothing. As sets this is
    ``(c if * in p) | (p if * in c) | (p & c)``; a NULL principal under an
    unrestricted condition grants NULL.
    """
    p_star = F.coalesce(F.array_contains(p, F.lit(STAR)), F.lit(False))
    c_star = F.coalesce(F.array_contains(c, F.lit(STAR)), F.lit(False))
    from_p_star = F.when(p_star, c).otherwise(empty_strings())
    from_c_star = F.when(c_star, p).otherwise(empty_strings())
    return F.array_distinct(F.concat(from_p_star, from_c_star, F.array_intersect(p, c)))
