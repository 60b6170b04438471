"""The account-resolution rules as Spark SQL functions, for analysts' own queries.

:func:`register` creates temporary SQL functions in a session. Each takes JSON or
text as the exports hold it and reads it as the findings do:

* ``named_account(value)``: the account that a condition value names; ``*`` for anyone.
* ``sharing_account(entry)``: the account of one entry of a sharing list, an object of
  an image or volume snapshot or a text of a database snapshot.
* ``principal_accounts(statement)``: the accounts of a statement's AWS principals.
* ``condition_accounts(statement)``: the accounts that its conditions narrow it to, or ``*``.
* ``granted_accounts(statement)``: the accounts that it lets in, none unless it allows.

The last three return arrays, to be exploded from a subquery, so that they run where
the rows are, without a join. NULL gives NULL.

The bodies are put together from the tables of rules that the column expressions use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from sharescope.functions.policy_json import DIGITS, NARROWING_KEYS

_NONE = "CAST(array() AS array<string>)"


def _with(name: str, value: str, body: str) -> str:
    """``body``, in which ``name`` stands for ``value``, so that this is worked out once however often it is used."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _at(path: str, kind: str = "variant") -> str:
    return f"try_variant_get(doc, '$.{path}', '{kind}')"


def _account(value: str) -> str:
    return f"CASE WHEN startswith({value}, 'arn:') THEN split_part({value}, ':', 5) ELSE {value} END"


def _each(node: str) -> str:
    """A JSON value as an array: a list as it is, anything else as its only entry."""
    return f"coalesce(try_cast({node} AS array<variant>), array({node}))"


def _principal(entry: str) -> str:
    text = f"try_variant_get({entry}, '$', 'string')"
    digits = f"regexp_like({text}, r'{DIGITS}') AND schema_of_variant({entry}) = 'STRING'"
    return f"CASE WHEN {text} = '*' OR ({digits}) THEN {text} ELSE split_part({text}, ':', 5) END"


def _named(operator: str, keys: tuple[str, ...]) -> str:
    """The texts under an operator's keys that can name accounts."""
    listed = ", ".join(f"'{k}'" for k in keys)
    block = f"try_cast({_at(f'Condition.{operator}')} AS map<string, variant>)"
    values = f"map_values(map_filter({block}, (k, v) -> lower(k) IN ({listed})))"
    texts = f"transform({_each('node')}, e -> try_variant_get(e, '$', 'string'))"
    return f"coalesce(flatten(transform({values}, node -> {texts})), {_NONE})"


def _bodies() -> dict[str, tuple[str, str, str]]:
    """Name, argument, type and body of each function; later ones call earlier ones."""
    # Only a text stands for itself; an object names its account in a field.
    own = "if(schema_of_variant(doc) = 'STRING', try_variant_get(doc, '$', 'string'), NULL)"
    shared = f"coalesce({_at('Group', 'string')}, {_at('UserId', 'string')}, {own}, '')"
    shared = f"CASE WHEN doc IS NOT NULL THEN {_with('account', shared, "if(lower(account) = 'all', '*', account)")} END"
    principals = f"""CASE WHEN statement IS NULL THEN NULL
        WHEN aws IS NOT NULL THEN transform({_each('aws')}, e -> {_principal('e')})
        WHEN {_at('Principal', 'string')} = '*' THEN array('*') ELSE {_NONE} END"""
    named = f"array_compact(concat({', '.join(_named(*rule) for rule in NARROWING_KEYS.items())}))"
    narrowed = f"if(size(named) = 0, array('*'), array_distinct(transform(named, v -> {_account('v')})))"
    parsed = "try_parse_json(statement)"
    both = "named_struct('p', principal_accounts(statement), 'c', condition_accounts(statement))"
    combined = f"""array_distinct(concat(
        if(array_contains(g.p, '*'), g.c, {_NONE}), if(array_contains(g.c, '*'), g.p, {_NONE}), array_intersect(g.p, g.c)))"""
    effect = _with("doc", parsed, f"schema_of_variant({_at('Effect')}) = 'STRING' AND {_at('Effect', 'string')} = 'Allow'")
    granted = f"CASE WHEN statement IS NULL THEN NULL WHEN {effect} THEN {_with('g', both, combined)} ELSE {_NONE} END"
    return {
        "named_account": ("value", "STRING", _account("value")),
        "sharing_account": ("entry", "STRING", _with("doc", "try_parse_json(entry)", shared)),
        "principal_accounts": ("statement", "ARRAY<STRING>", _with("doc", parsed, _with("aws", _at("Principal.AWS"), principals))),
        "condition_accounts": ("statement", "ARRAY<STRING>", f"CASE WHEN statement IS NOT NULL THEN {_with('doc', parsed, _with('named', named, narrowed))} END"),
        "granted_accounts": ("statement", "ARRAY<STRING>", granted),
    }


def register(spark: SparkSession) -> tuple[str, ...]:
    """Create the temporary SQL functions in ``spark``; returns their names."""
    bodies = _bodies()
    for name, (argument, kind, body) in bodies.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({argument} STRING) RETURNS {kind} RETURN {body}")
    return tuple(bodies)
