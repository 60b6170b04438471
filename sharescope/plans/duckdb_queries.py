"""DuckDB SQL stating what the main analyses return, used to check them.

The SQL reads the nine inventory tables registered as views under their own
names and is written independently of the Spark code: JSON is read with
DuckDB's JSON functions, grouping and ordering with plain SQL. Lists are
returned sorted and empty (never NULL) so results compare row for row.
"""

from __future__ import annotations

from importlib import resources

from sharescope.operators.acls import ACL_SOURCES

ACL_REPORT_ORDER = ("snapshot", "image", "dbsnapshot", "dbclustersnapshot")

ACCESS_LABEL_SQL = """CASE WHEN is_public THEN 'Public'
            WHEN len(external_accounts) > 0 THEN 'External Accounts'
            WHEN len(inorg_accounts) > 0 THEN 'In-Org Accounts'
            ELSE 'Private' END"""

ACCESS_RANK_SQL = """CASE WHEN is_public THEN 0
            WHEN len(external_accounts) > 0 THEN 1
            WHEN len(inorg_accounts) > 0 THEN 2
            ELSE 3 END"""

# Owner account of the latest finished import, as a one-row subquery.
OWNER_ACCOUNT_SQL = """SELECT split_part(caller_arn, ':', 5) AS account FROM (
    SELECT j.end_date, p.name AS organization,
           json_extract_string(try_cast(j.configuration AS JSON), '$.principal.provider_uri') AS caller_arn
    FROM import_job j JOIN provider_account p ON j.provider_account_id = p.id
    WHERE j.end_date IS NOT NULL
    ORDER BY end_date DESC, organization ASC NULLS LAST, caller_arn ASC NULLS LAST
    LIMIT 1)"""

# Queries over the finished report (a CTE named report).
EXPOSURE_SUMMARY_SQL = """
SELECT f.service, f.provider_type, f.access, f.findings, coalesce(a.accounts, 0) AS accounts
FROM (SELECT service, provider_type, access, count(*) AS findings FROM report GROUP BY ALL) f
LEFT JOIN (
  SELECT service, provider_type, access, count(DISTINCT acct) AS accounts
  FROM (SELECT service, provider_type, access, unnest(list_concat(inorg_accounts, external_accounts)) AS acct
        FROM report)
  WHERE acct NOT IN ('*', '') GROUP BY ALL
) a USING (service, provider_type, access)"""

EXTERNAL_ACCOUNT_REACH_SQL = """
SELECT account_id, count(*) AS findings,
       count(*) FILTER (WHERE source = 0) AS policy_findings,
       count(*) FILTER (WHERE source <> 0) AS acl_findings,
       list_sort(list_distinct(list(service))) AS services
FROM (SELECT source, service, unnest(external_accounts) AS account_id FROM report)
WHERE account_id NOT IN ('*', '') AND account_id <> (SELECT account FROM owner)
GROUP BY account_id"""

TOP_EXTERNAL_ACCOUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY findings DESC, account_id ASC) AS INTEGER) AS rank, account_id, findings
FROM (""" + EXTERNAL_ACCOUNT_REACH_SQL + """)
ORDER BY findings DESC, account_id ASC LIMIT 20"""

INORG_ACCOUNT_REACH_SQL = """
SELECT l.account_id, o.name AS account_name, o.status, l.findings
FROM (SELECT account_id, count(*) AS findings
      FROM (SELECT unnest(inorg_accounts) AS account_id FROM report) GROUP BY account_id) l
LEFT JOIN (SELECT DISTINCT id, name, status FROM aws_organizations_account) o ON o.id = l.account_id"""

WIDE_FINDINGS_SQL = """
SELECT position, source, arn, access, CAST(len(inorg_accounts) AS INTEGER) AS inorg_count,
       CAST(len(external_accounts) AS INTEGER) AS external_count
FROM report WHERE len(inorg_accounts) > 8 OR len(external_accounts) > 8"""

UNRESOLVED_GRANTS_SQL = """
SELECT arn, source, access, external_accounts FROM report WHERE list_contains(external_accounts, '')"""

PUBLIC_RESOURCES_SQL = """
SELECT source, arn, service, provider_type, external_accounts FROM report WHERE access = 'Public'"""

EXPOSURE_BY_MEMBER_ACCOUNT_SQL = """
SELECT split_part(arn, ':', 5) AS account_id, access, count(*) AS findings FROM report GROUP BY ALL"""

EXPOSURE_BY_REGION_SQL = """
SELECT split_part(arn, ':', 4) AS region, access, count(*) AS findings FROM report GROUP BY ALL"""

ITEMS_SQL = """
SELECT source, uri, min(created) AS created, max(size_gib) AS size_gib FROM (
  SELECT 'image' AS source, uri, creationdate AS created, CAST(NULL AS BIGINT) AS size_gib FROM aws_ec2_image
  UNION ALL SELECT 'snapshot', uri, starttime, volumesize FROM aws_ec2_snapshot
  UNION ALL SELECT 'dbsnapshot', uri, snapshotcreatetime, allocatedstorage FROM aws_rds_dbsnapshot
  UNION ALL SELECT 'dbclustersnapshot', uri, snapshotcreatetime, allocatedstorage FROM aws_rds_dbclustersnapshot
) GROUP BY source, uri"""

REPORT_QUERIES = {
    "exposure_summary": EXPOSURE_SUMMARY_SQL,
    "external_account_reach": EXTERNAL_ACCOUNT_REACH_SQL,
    "top_external_accounts": TOP_EXTERNAL_ACCOUNTS_SQL,
    "inorg_account_reach": INORG_ACCOUNT_REACH_SQL,
    "wide_findings": WIDE_FINDINGS_SQL,
    "unresolved_grants": UNRESOLVED_GRANTS_SQL,
    "public_resources": PUBLIC_RESOURCES_SQL,
    "exposure_by_member_account": EXPOSURE_BY_MEMBER_ACCOUNT_SQL,
}


def load(package: str, name: str, **params: str) -> str:
    """A SQL file of the library, with ``{placeholders}`` filled in."""
    text = resources.files(package).joinpath(name).read_text()
    return text.format(**params) if params else text


def policy_findings_sql() -> str:
    return load("sharescope.plans", "policy_findings.sql")


def acl_findings_sql(name: str) -> str:
    s = ACL_SOURCES[name]
    return load("sharescope.plans", "acl_findings.sql", table=s.table, column=s.column, kind=s.kind,
                service=s.service, provider_type=s.provider_type)


def acl_exposure_sql() -> str:
    parts = [f"SELECT * FROM ({acl_findings_sql(n)})" for n in ACL_REPORT_ORDER]
    return f"SELECT *, {ACCESS_LABEL_SQL} AS access FROM ({' UNION ALL '.join(parts)})"


def report_rows_sql(policy_sql: str | None = None) -> str:
    policy = policy_findings_sql() if policy_sql is None else policy_sql
    parts = [f"SELECT arn, service, provider_type, inorg_accounts, external_accounts, is_public, 0 AS source "
             f"FROM ({policy})"]
    for n in ACL_REPORT_ORDER:
        parts.append(f"SELECT *, {ACL_SOURCES[n].report_source} AS source FROM ({acl_findings_sql(n)})")
    union = " UNION ALL ".join(parts)
    return (f"SELECT *, {ACCESS_LABEL_SQL} AS access, CAST({ACCESS_RANK_SQL} AS INTEGER) AS access_rank "
            f"FROM ({union})")


def exposure_report_sql(policy_sql: str | None = None) -> str:
    rows = report_rows_sql() if policy_sql is None else report_rows_sql(policy_sql)
    return (
        "SELECT row_number() OVER (ORDER BY access_rank, arn, source) AS position, arn, service, provider_type, "
        "inorg_accounts, external_accounts, is_public, access, access_rank, CAST(source AS INTEGER) AS source "
        f"FROM ({rows})"
    )


def in_scope_policy_findings_sql() -> str:
    """Policy findings of resources kept by the audit scope only."""
    scope = operator_sql("scope_filter")
    return f"SELECT * FROM ({policy_findings_sql()}) f WHERE f.resource_id IN (SELECT id FROM ({scope}))"


REPORT_DISPLAY_SQL = """
SELECT position AS row_no, arn, service, provider_type, access,
       ['red', 'orange', 'yellow', 'green'][access_rank + 1] AS color,
       CASE WHEN len(inorg_accounts) = 0 THEN '<NONE>'
            WHEN len(inorg_accounts) <= 8 THEN array_to_string(inorg_accounts, ', ') || ' (' || len(inorg_accounts) || ')'
            ELSE array_to_string(inorg_accounts[1:8], ', ') || '...(+' || (len(inorg_accounts) - 8) || ')' END AS inorg_label,
       CASE WHEN len(external_accounts) = 0 THEN '<NONE>'
            WHEN len(external_accounts) <= 8 THEN array_to_string(external_accounts, ', ') || ' (' || len(external_accounts) || ')'
            ELSE array_to_string(external_accounts[1:8], ', ') || '...(+' || (len(external_accounts) - 8) || ')' END
         AS external_label,
       CASE WHEN is_public THEN 'yes' ELSE 'no' END AS public_label
FROM report"""

LATEST_IMPORT_SQL = """
SELECT end_date AS imported, split_part(caller_arn, ':', 5) AS account,
       CASE WHEN organization LIKE 'OrgDummy%' THEN '<NONE>' ELSE organization END AS organization
FROM (""" + load("sharescope.plans", "report_owner.sql") + ")"


def over_report(query: str) -> str:
    """A query over the finished report (``report``) and the owner (``owner``)."""
    return f"WITH owner AS ({OWNER_ACCOUNT_SQL}), report AS ({exposure_report_sql()}) {query}"


def operator_sql(name: str) -> str:
    return load("sharescope.operators", f"{name}.sql")


def acl_entries_sql() -> str:
    return operator_sql("acl_entries")


def acl_grants_sql(sources: tuple[str, ...]) -> str:
    names = ", ".join(f"'{s}'" for s in sources)
    return f"SELECT * FROM ({acl_entries_sql()}) WHERE source IN ({names})"


def acl_entry_accounts_sql() -> str:
    return f"SELECT source, account_id, count(*) AS entries FROM ({acl_entries_sql()}) GROUP BY ALL"


def acl_membership_sql() -> str:
    return (
        f"WITH owner AS ({OWNER_ACCOUNT_SQL}), "
        "members AS (SELECT DISTINCT id FROM aws_organizations_account WHERE id IS NOT NULL) "
        "SELECT DISTINCT e.source, e.uri, e.account_id, "
        "(m.id IS NOT NULL AND e.account_id <> (SELECT account FROM owner)) AS is_inorg "
        f"FROM ({acl_entries_sql()}) e LEFT JOIN members m ON m.id = e.account_id"
    )


# Final selects over the statement-level common table expressions.
STATEMENT_QUERIES = {
    "policy_statements": """
SELECT st.resource_id, st.policy_no, st.stmt_pos, st.effect, p.principals, st.has_condition
FROM stmts st JOIN principals p USING (resource_id, policy_no, stmt_pos)""",
    "allow_statements": """
SELECT st.resource_id, st.policy_no, st.stmt_pos, p.principals, st.has_condition
FROM allowed st JOIN principals p USING (resource_id, policy_no, stmt_pos)""",
    "statement_principals": """
SELECT resource_id, policy_no, stmt_pos, principal, account_id FROM principal_accounts""",
    "condition_keys": """
SELECT resource_id, policy_no, stmt_pos, operator, cond_key, "values" FROM cond_keys""",
    "condition_union": """
SELECT resource_id, policy_no, stmt_pos, cond_key, value FROM cond_union""",
    "identifier_accounts": """
SELECT DISTINCT value,
       CASE WHEN value = '*' THEN '*' WHEN value LIKE 'arn:%' THEN split_part(value, ':', 5) ELSE value END AS account_id
FROM cond_union""",
    "condition_accounts": """
SELECT resource_id, policy_no, stmt_pos, account_id FROM cond_accounts""",
    "effective_grants": """
SELECT resource_id, policy_no, stmt_pos, account_id FROM grants""",
    "distinct_grants": """
SELECT DISTINCT resource_id, account_id FROM grants""",
    "granted_resources": """
SELECT DISTINCT resource_id FROM grants""",
    "public_flag": """
SELECT resource_id, coalesce(bool_or(account_id = '*'), false) AS is_public FROM grants GROUP BY resource_id""",
    "inorg_grants": """
SELECT DISTINCT g.resource_id, g.account_id FROM grants g JOIN members m ON m.id = g.account_id
WHERE g.account_id <> (SELECT account FROM owner) AND g.account_id <> '*'""",
    "external_grants": """
SELECT DISTINCT g.resource_id, g.account_id FROM grants g
WHERE g.account_id IS NOT NULL AND g.account_id <> (SELECT account FROM owner) AND g.account_id <> '*'
  AND NOT EXISTS (SELECT 1 FROM members m WHERE m.id = g.account_id)""",
    "account_lists": """
SELECT g.resource_id,
       coalesce(list_sort(list_distinct(list(g.account_id) FILTER (
         WHERE m.id IS NOT NULL AND g.account_id <> o.account AND g.account_id <> '*'))), []::VARCHAR[]) AS inorg_accounts,
       coalesce(list_sort(list_distinct(list(g.account_id) FILTER (
         WHERE m.id IS NULL AND g.account_id IS NOT NULL AND g.account_id <> o.account AND g.account_id <> '*'))),
                []::VARCHAR[]) AS external_accounts
FROM grants g LEFT JOIN members m ON m.id = g.account_id CROSS JOIN owner o
GROUP BY g.resource_id""",
    "policy_exposure_by_owner": """
SELECT r.id AS resource_id, r.uri AS arn, r.service, r.provider_type,
       coalesce(list_sort(list_distinct(list(g.account_id) FILTER (
         WHERE m.id IS NOT NULL AND g.account_id <> h.holder AND g.account_id <> '*'))), []::VARCHAR[]) AS inorg_accounts,
       coalesce(list_sort(list_distinct(list(g.account_id) FILTER (
         WHERE m.id IS NULL AND g.account_id IS NOT NULL AND g.account_id <> h.holder AND g.account_id <> '*'))),
                []::VARCHAR[]) AS external_accounts,
       coalesce(bool_or(g.account_id = '*'), false) AS is_public
FROM grants g JOIN resource r ON r.id = g.resource_id
JOIN (SELECT r2.id, CASE WHEN a.acct = '' THEN (SELECT account FROM owner) ELSE a.acct END AS holder
      FROM resource r2, LATERAL (SELECT CASE WHEN r2.uri = '*' THEN '*' ELSE split_part(r2.uri, ':', 5) END AS acct) a
     ) h ON h.id = r.id
LEFT JOIN members m ON m.id = g.account_id
GROUP BY r.id, r.uri, r.service, r.provider_type""",
    "public_statements": """
SELECT g.resource_id, r.uri AS arn, g.policy_no, g.stmt_pos, json_extract_string(st.stmt, '$.Sid') AS sid,
       EXISTS (SELECT 1 FROM cond_keys c WHERE c.resource_id = g.resource_id AND c.policy_no = g.policy_no
               AND c.stmt_pos = g.stmt_pos) AS restricted
FROM grants g JOIN resource r ON r.id = g.resource_id
JOIN stmts st ON st.resource_id = g.resource_id AND st.policy_no = g.policy_no AND st.stmt_pos = g.stmt_pos
WHERE g.account_id = '*'""",
    "ignored_conditions": """
SELECT a.resource_id, r.uri AS arn, a.policy_no, a.stmt_pos,
       CASE WHEN json_type(a.stmt, '$.Condition') = 'OBJECT'
            THEN list_sort(json_keys(json_extract(a.stmt, '$.Condition'))) ELSE []::VARCHAR[] END AS operators
FROM allowed a JOIN principals p USING (resource_id, policy_no, stmt_pos)
JOIN resource r ON r.id = a.resource_id
WHERE list_contains(p.principals, '*') AND a.has_condition
  AND NOT EXISTS (SELECT 1 FROM cond_keys c WHERE c.resource_id = a.resource_id AND c.policy_no = a.policy_no
                  AND c.stmt_pos = a.stmt_pos)""",
    "policy_statement_profile": """
SELECT d.resource_id, CAST(count(*) AS INTEGER) AS policies,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM readable rd WHERE rd.resource_id = d.resource_id
                                               AND rd.policy_no = d.policy_no)) AS INTEGER) AS unreadable,
       CAST(coalesce(sum(s.n), 0) AS INTEGER) AS statements,
       CAST(coalesce(sum(s.allows), 0) AS INTEGER) AS allows,
       CAST(coalesce(sum(s.denies), 0) AS INTEGER) AS denies,
       CAST(coalesce(max(s.maxp), 0) AS INTEGER) AS max_principals,
       EXISTS (SELECT 1 FROM resource r WHERE r.id = d.resource_id) AS in_inventory
FROM docs d LEFT JOIN (
  SELECT st.resource_id, st.policy_no, count(*) AS n,
         count(*) FILTER (WHERE st.effect = 'Allow') AS allows,
         count(*) FILTER (WHERE st.effect = 'Deny') AS denies,
         max(len(p.principals)) AS maxp
  FROM stmts st JOIN principals p USING (resource_id, policy_no, stmt_pos)
  GROUP BY st.resource_id, st.policy_no
) s ON s.resource_id = d.resource_id AND s.policy_no = d.policy_no
GROUP BY d.resource_id""",
}


def statement_sql(name: str) -> str:
    """A statement-level query: the shared common table expressions and its final select."""
    return operator_sql("policy_statements") + STATEMENT_QUERIES[name]


EDGE_CLASS_SQL = """CASE WHEN e.account_id = '*' THEN 'public'
            WHEN e.account_id = '' THEN 'unresolved'
            WHEN e.account_id = (SELECT account FROM owner) THEN 'owner'
            WHEN EXISTS (SELECT 1 FROM members m WHERE m.id = e.account_id) THEN 'inorg'
            ELSE 'external' END"""


def access_edges_sql() -> str:
    sources = " ".join(
        f"WHEN '{name}' THEN {src.report_source}" for name, src in ACL_SOURCES.items())
    return operator_sql("policy_statements") + f""",
acl AS ({acl_entries_sql()}),
edges AS (
  SELECT DISTINCT 0 AS source, r.uri AS arn, g.account_id
  FROM grants g JOIN resource r ON r.id = g.resource_id WHERE g.account_id IS NOT NULL
  UNION
  SELECT DISTINCT CASE source {sources} END, uri, account_id FROM acl
)
SELECT CAST(e.source AS INTEGER) AS source, e.arn, e.account_id, {EDGE_CLASS_SQL} AS class FROM edges e"""


def account_trust_matrix_sql() -> str:
    return (f"SELECT split_part(arn, ':', 5) AS holder, account_id, class, count(*) AS resources "
            f"FROM ({access_edges_sql()}) GROUP BY ALL")


def _repeated_key_rows(table: str, column: str) -> str:
    return (f"(SELECT count(*) FROM (SELECT row_number() OVER () AS rid, try_cast({column} AS JSON) AS j "
            f"FROM {table}) x WHERE j IS NOT NULL AND EXISTS (SELECT 1 FROM json_tree(x.j) t "
            f"WHERE json_type(t.value) = 'OBJECT' "
            f"AND len(json_keys(t.value)) <> len(list_distinct(json_keys(t.value)))))")


def snapshot_quality_sql() -> str:
    from sharescope.schemas import INVENTORY_SCHEMAS, JSON_COLUMNS

    parts = []
    for table, schema in INVENTORY_SCHEMAS.items():
        first = schema.fields[0].name
        rows = f"(SELECT count(*) FROM {table})"
        parts.append(f"SELECT '{table}' AS table_name, 'rows' AS \"check\", {rows} AS count")
        parts.append(f"SELECT '{table}', 'repeated_rows', {rows} - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))")
        parts.append(f"SELECT '{table}', 'repeated_keys', {rows} - (SELECT count(DISTINCT {first}) FROM {table})")
        cols = JSON_COLUMNS.get(table, ())
        if cols:
            nulls = " + ".join(f"(SELECT count(*) FROM {table} WHERE {c} IS NULL)" for c in cols)
            bad = " + ".join(
                f"(SELECT count(*) FROM {table} WHERE {c} IS NOT NULL AND try_cast({c} AS JSON) IS NULL)"
                f" + {_repeated_key_rows(table, c)}" for c in cols)
            parts.append(f"SELECT '{table}', 'null_json', {nulls}")
            parts.append(f"SELECT '{table}', 'bad_json', {bad}")
    return " UNION ALL ".join(parts)


def _label_sql(col: str) -> str:
    return (f"CASE WHEN len({col}) = 0 THEN '<NONE>' "
            f"WHEN len({col}) <= 8 THEN array_to_string({col}, ', ') || ' (' || len({col}) || ')' "
            f"ELSE array_to_string({col}[1:8], ', ') || '...(+' || (len({col}) - 8) || ')' END")


def snapshot_load_sql() -> str:
    from sharescope.schemas import TABLE_NAMES

    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows, []::VARCHAR[] AS missing_columns, "
        f"CAST(0 AS BIGINT) AS bad_values FROM {t}" for t in TABLE_NAMES)


def acl_findings_by_source_sql() -> str:
    parts = [f"SELECT '{n}' AS source, * FROM ({acl_findings_sql(n)})" for n in ACL_REPORT_ORDER]
    return f"SELECT *, {ACCESS_LABEL_SQL} AS access FROM ({' UNION ALL '.join(parts)})"


def public_item_age_sql() -> str:
    return (
        f"WITH latest AS ({load('sharescope.plans', 'report_owner.sql')}), items AS ({ITEMS_SQL}), "
        f"acl AS ({acl_findings_by_source_sql()}) "
        "SELECT a.source, a.arn, i.created, "
        "CAST(floor((epoch(l.end_date) - epoch(i.created)) / 86400) AS BIGINT) AS age_days "
        "FROM acl a LEFT JOIN items i ON i.source = a.source AND i.uri = a.arn CROSS JOIN latest l "
        "WHERE a.access = 'Public'"
    )


def exposed_storage_sql() -> str:
    return (
        f"WITH items AS ({ITEMS_SQL}), acl AS ({acl_findings_by_source_sql()}) "
        "SELECT a.access, count(*) AS items, CAST(coalesce(sum(i.size_gib), 0) AS BIGINT) AS total_gib, "
        "CAST(max(i.size_gib) AS BIGINT) AS largest_gib "
        "FROM acl a LEFT JOIN items i ON i.source = a.source AND i.uri = a.arn "
        "WHERE a.source <> 'image' GROUP BY a.access"
    )


def all_duckdb_queries() -> dict[str, str]:
    """DuckDB SQL keyed by analysis name."""
    out = {
        "policy_exposure": policy_findings_sql(),
        "ec2_snapshot_exposure": acl_findings_sql("snapshot"),
        "ec2_image_exposure": acl_findings_sql("image"),
        "rds_snapshot_exposure": acl_findings_sql("dbsnapshot"),
        "rds_cluster_snapshot_exposure": acl_findings_sql("dbclustersnapshot"),
        "acl_exposure": acl_exposure_sql(),
        "exposure_report": exposure_report_sql(),
        "ec2_acl_grants": acl_grants_sql(("image", "snapshot")),
        "rds_acl_grants": acl_grants_sql(("dbsnapshot", "dbclustersnapshot")),
        "acl_entry_accounts": acl_entry_accounts_sql(),
        "acl_membership": acl_membership_sql(),
        "acl_rejects": operator_sql("acl_rejects"),
        "arn_fields": operator_sql("arn_fields"),
        "scope_filter": operator_sql("scope_filter"),
        "import_accounts": operator_sql("import_accounts"),
        "latest_import_per_provider": operator_sql("latest_import_per_provider"),
        "policy_documents": operator_sql("policy_documents"),
        "inventory_orphans": load("sharescope.sources", "inventory_orphans.sql"),
    }
    for name, query in REPORT_QUERIES.items():
        out[name] = over_report(query)
    out["report_display"] = over_report(REPORT_DISPLAY_SQL)
    out["checkup_full_run"] = exposure_report_sql(in_scope_policy_findings_sql())
    out["report_rerun"] = out["checkup_full_run"]
    out["policy_exposure_stream"] = out["policy_exposure"]
    out["acl_exposure_stream"] = out["acl_exposure"]
    out["latest_import_stream"] = LATEST_IMPORT_SQL
    rows = report_rows_sql()
    out["access_level"] = f"SELECT arn, service, provider_type, inorg_accounts, external_accounts, is_public, " \
        f"CAST(source AS INTEGER) AS source, access_rank, access FROM ({rows})"
    out["findings_union"] = f"SELECT arn, service, provider_type, inorg_accounts, external_accounts, is_public, " \
        f"CAST(source AS INTEGER) AS source FROM ({rows})"
    out["report_sorted"] = out["exposure_report"]
    out["report_row_number"] = f"SELECT position AS row_no, arn, source, access_rank FROM ({exposure_report_sql()})"
    out["account_list_labels"] = (
        f"SELECT CAST(source AS INTEGER) AS source, arn, {_label_sql('inorg_accounts')} AS inorg_label, "
        f"{_label_sql('external_accounts')} AS external_label, "
        f"CASE WHEN is_public THEN 'yes' ELSE 'no' END AS public_label FROM ({rows})")
    out["resource_attach"] = out["policy_exposure"]
    out["acl_rollup"] = acl_exposure_sql().replace(f"SELECT *, {ACCESS_LABEL_SQL} AS access FROM", "SELECT * FROM", 1)
    out["latest_import"] = (
        f"SELECT * FROM ({operator_sql('import_accounts')}) "
        "ORDER BY end_date DESC, organization ASC NULLS LAST, caller_arn ASC NULLS LAST LIMIT 1")
    out["snapshot_load"] = snapshot_load_sql()
    out["exposure_by_region"] = over_report(EXPOSURE_BY_REGION_SQL)
    out["public_item_age"] = public_item_age_sql()
    out["exposed_storage"] = exposed_storage_sql()
    out["access_edges"] = access_edges_sql()
    out["account_trust_matrix"] = account_trust_matrix_sql()
    out["snapshot_quality"] = snapshot_quality_sql()
    for name in STATEMENT_QUERIES:
        out[name] = statement_sql(name)
    return out
