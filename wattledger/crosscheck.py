"""DuckDB SQL reference implementations for cross-checking the Spark queries on data that fits on one machine.

Each query's SQL is in a .sql file named after the query, next to its module. It reads the input tables,
registered as views with the same names, and the shared CTEs below, which hard-code the default rules.
"""

import inspect
import unicodedata
from collections.abc import Callable
from pathlib import Path

from wattledger.layout import CONTENT_FIELDS, FIELDS, HEADER_FIELDS, NAME_FIELDS

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x{85}]"
# DuckDB strips accents but has no NFKD normalisation, so compatibility characters common in French are listed here.
_COMPATIBILITY_FORMS = (
    "\N{NO-BREAK SPACE}\N{THIN SPACE}\N{NARROW NO-BREAK SPACE}¹²³º…™ﬁﬂ"
)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _trimmed(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _key(text: str) -> str:
    text = f"coalesce({text}, '')"
    for char in _COMPATIBILITY_FORMS:
        text = f"replace({text}, '{char}', '{unicodedata.normalize('NFKD', char)}')"
    ascii_only = rf"regexp_replace(strip_accents({text}), '[^\x00-\x7f]', '', 'g')"
    return (
        f"trim(regexp_replace(upper({ascii_only}), '{_WHITESPACE_PATTERN}+', ' ', 'g'))"
    )


def _parse_number_sql(text: str) -> str:
    value = f"try_cast(replace({text}, ',', '.') AS DOUBLE)"
    pattern = r"[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def _parse_lenient_number_sql(text: str) -> str:
    cleaned = f"regexp_replace({text}, '{_WHITESPACE_PATTERN}|€', '', 'g')"
    dot_pos = f"strpos({cleaned}, '.')"
    comma_pos = f"strpos({cleaned}, ',')"
    return _parse_number_sql(
        f"if({dot_pos} * {comma_pos} = 0, {cleaned}, replace({cleaned}, if({dot_pos} < {comma_pos}, '.', ','), ''))"
    )


def _parse_date_sql(text: str) -> str:
    date_text = rf"regexp_replace({text}, ' ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?$', '')"
    year_last_pattern = r"\d\d?(/\d\d?/|-\d\d?-|\.\d\d?\.)\d{4}"
    date_formats = [
        (year_last_pattern, r"\3-\2-\1"),
        (r"\d{4}-\d\d-\d\d", r"\1-\2-\3"),
        (year_last_pattern, r"\3-\1-\2"),
        (r"\d\d?/\d\d?/\d\d", r"20\3-\2-\1"),
    ]
    candidates = ", ".join(
        rf"if(regexp_full_match({date_text}, '{pattern}'), "
        rf"try_cast(regexp_replace({date_text}, '(\d+)\D(\d+)\D(\d+)', '{replacement}') AS DATE), NULL)"
        for pattern, replacement in date_formats
    )
    return f"[day FOR day IN [{candidates}] IF year(day) BETWEEN 1678 AND 2261][1]"


def _select_fields_sql(build_expr: Callable[[str], str]) -> str:
    return ", ".join(f"{build_expr(field)} AS {field}" for field in FIELDS)


_KNOWN_HEADERS_SQL = ", ".join(
    f"({_sql_literal(header)}, '{field}')" for header, field in HEADER_FIELDS.items()
)
_BOUND_FIELDS_SQL = _select_fields_sql(
    lambda field: f"max(cells[column_no]) FILTER (field = '{field}')"
)
_SHARE_SQL = _parse_number_sql(_trimmed("replace(share, '%', '')"))
_ACCOUNT_ID_SQL = _trimmed("coalesce(account_id, 'nan')")

GRID_CTES = f"""
known_headers AS (SELECT *, {_key("header")} AS header_key FROM (VALUES {_KNOWN_HEADERS_SQL}) AS known(header, field)),
header_cells AS (
    SELECT source_id, column_no::INTEGER AS column_no, header, {_key("header")} AS header_key, field
    FROM (SELECT source_id, unnest(cells) AS header, generate_subscripts(cells, 1) AS column_no
          FROM sheet_rows WHERE row_no = 16)
    LEFT JOIN known_headers USING (header)
    WHERE header IS NOT NULL),
field_columns AS (
    SELECT source_id, field, count(column_no) AS column_count
    FROM (SELECT DISTINCT source_id, unnest({list(FIELDS)}) AS field FROM sheet_rows)
    LEFT JOIN header_cells USING (source_id, field)
    GROUP BY ALL),
header_verdicts AS (
    SELECT source_id,
           CASE WHEN NOT has_header THEN 'no_header'
                WHEN missing IS NOT NULL THEN 'missing_columns'
                WHEN doubled IS NOT NULL THEN 'duplicate_columns'
                ELSE 'ok' END AS status,
           if(status = 'no_header', '', coalesce(missing, doubled, '')) AS bad_fields
    FROM (SELECT source_id, source_id IN (SELECT source_id FROM header_cells) AS has_header,
                 string_agg(field, ',' ORDER BY field)
                     FILTER (column_count = 0 AND field IN ('product', 'deal_type', 'introducer')) AS missing,
                 string_agg(field, ',' ORDER BY field) FILTER (column_count > 1) AS doubled
          FROM field_columns GROUP BY source_id)),
bound_rows AS (
    SELECT source_id, row_no, {_BOUND_FIELDS_SQL}
    FROM sheet_rows JOIN header_cells USING (source_id) JOIN header_verdicts USING (source_id)
    WHERE row_no > 16 AND status = 'ok'
    GROUP BY source_id, row_no)"""

CHART_CTES = f"""
chart_rows AS (
    SELECT row_no, {_key("plan")} AS plan_key, {_key("label")} AS label_key, {_ACCOUNT_ID_SQL} AS account_id
    FROM chart_accounts),
chart AS (
    SELECT * FROM chart_rows QUALIFY row_number() OVER (PARTITION BY plan_key, label_key ORDER BY row_no DESC) = 1),
edits AS (
    SELECT DISTINCT edit_id, edited_at, removed,
           {_key("plan")} AS plan_key, {_key("label")} AS label_key, {_ACCOUNT_ID_SQL} AS account_id
    FROM chart_edits),
chart_states AS (
    SELECT * FROM edits UNION ALL BY NAME SELECT plan_key, label_key, account_id, false AS removed FROM chart),
edited_chart AS (
    SELECT plan_key, label_key, account_id, edit_id FROM chart_states
    QUALIFY row_number() OVER (PARTITION BY plan_key, label_key ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
        AND NOT removed),
aliases AS (
    SELECT plan, alias, {_key("plan")} AS plan_key, {_key("alias")} AS alias_key, {_key("target")} AS target_key,
           plan IN ('02 - Niveau', '03 - Niveau', '04 - Niveau') AS in_use
    FROM label_aliases),
field_plans(field, plan_key) AS (
    VALUES ('deal_type', '02 - NIVEAU'), ('product', '03 - NIVEAU'),
           ('introducer', '04 - NIVEAU'), ('seller', '04 - NIVEAU'))"""

CONTRACT_CTES = rf"""
exports AS (
    SELECT DISTINCT source_id, file_path, {_trimmed("agency")} AS agency, exported_at, received_at,
           coalesce(exported_at, received_at) AS export_time
    FROM export_log),
spellings AS (
    SELECT field, raw_text, {_key("raw_text")} AS label_key, count(*) AS row_count
    FROM input_rows UNPIVOT INCLUDE NULLS (raw_text FOR field IN ({", ".join(NAME_FIELDS)}))
    GROUP BY field, raw_text),
read_rows AS (
    SELECT *,
           concat({", ".join(CONTENT_FIELDS)}) = '' AS is_blank,
           {_key("client")} AS client_key, nullif({_key("account_name")}, '') AS customer,
           {_key("product")} AS product_key, {_key("deal_type")} AS type_key,
           {_key("introducer")} AS introducer_key, {_key("seller")} AS seller_key,
           if(regexp_full_match(meter_id, '\d{{14}}') AND meter_id <> repeat('0', 14), meter_id, NULL) AS meter,
           {_parse_number_sql("unit_price")} AS price, coalesce(price, 0) AS amount,
           {_parse_lenient_number_sql("unit_price")} AS likely_price,
           {_parse_number_sql("duration_months")} AS months,
           {_parse_number_sql("annual_mwh")} AS mwh,
           coalesce(replace(regexp_replace(printf('%.3f', mwh), '\.?0+$', ''), '.', ','), '') AS mwh_text,
           {_SHARE_SQL} AS share_number,
           if(share_number BETWEEN 0 AND 1, share_number * 100, share_number) AS exact_pct,
           coalesce(try_cast(printf('%.0f', exact_pct) AS BIGINT), 0) AS first_pct,
           if(first_pct = 1, 100, first_pct) AS final_pct,
           {_parse_date_sql("signed_on")} AS signed_date, coalesce(strftime(signed_date, '%d/%m/%Y'), signed_on) AS signed_text,
           {_parse_date_sql("starts_on")} AS start_date, coalesce(strftime(start_date, '%d/%m/%Y'), starts_on) AS start_text,
           {_parse_date_sql("ends_on")} AS end_date, coalesce(strftime(end_date, '%d/%m/%Y'), ends_on) AS end_text
    FROM (SELECT source_id, row_no, {_select_fields_sql(_trimmed)} FROM input_rows)),
filled_rows AS (
    SELECT *,
           row_number() OVER sheet AS contract_no,
           count(*) OVER (PARTITION BY source_id) >= 4
               AND row_number() OVER (PARTITION BY source_id ORDER BY row_no DESC) <= 4 AS is_footer,
           if(client = lag(nullif(client, '') IGNORE NULLS) OVER sheet, '', client) AS shown_client,
           coalesce(last_value(if(client = '', NULL, client_key) IGNORE NULLS) OVER sheet, '') AS supplier
    FROM read_rows WHERE NOT is_blank
    WINDOW sheet AS (PARTITION BY source_id ORDER BY row_no)),
contracts AS (SELECT * FROM filled_rows WHERE NOT is_footer),
deal_contracts AS (SELECT * FROM contracts WHERE meter IS NOT NULL AND start_date IS NOT NULL)"""

# Each contract is posted twice: once against the base chart of accounts and once against the edited chart.
POSTING_CTES = """
label_cells AS (
    SELECT source_id, row_no, amount, unnest([
        {field: 'deal_type', plan_key: '02 - NIVEAU', spelling: deal_type, label_key: type_key},
        {field: 'product', plan_key: '03 - NIVEAU', spelling: product, label_key: product_key},
        {field: 'introducer', plan_key: '04 - NIVEAU', spelling: introducer, label_key: introducer_key},
        {field: 'seller', plan_key: '04 - NIVEAU', spelling: seller, label_key: seller_key},
        {field: 'residual', plan_key: '04 - NIVEAU', spelling: NULL, label_key: 'MAISON ENERGIE AA'},
        {field: 'unit', plan_key: '01 - BU', spelling: NULL,
         label_key: if(upper(introducer) = 'MAISON ENERGIE', '02 - COURTAGE INTERNES', '01- COURTAGE EXTERNE')}
    ], recursive := true)
    FROM contracts),
lookups AS (
    SELECT cell.*, chart.row_no AS chart_row, chart.account_id, edited.account_id AS edited_id
    FROM label_cells AS cell
    LEFT JOIN aliases ON in_use AND aliases.plan_key = cell.plan_key AND alias = cell.label_key
    LEFT JOIN chart ON chart.plan_key = cell.plan_key AND chart.label_key = coalesce(target_key, cell.label_key)
    LEFT JOIN edited_chart AS edited
        ON edited.plan_key = cell.plan_key AND edited.label_key = coalesce(target_key, cell.label_key)),
misses AS (SELECT * FROM lookups WHERE account_id IS NULL AND label_key <> '' AND spelling IS NOT NULL),
found AS (
    SELECT source_id, row_no, is_edited, map(list(field), list(found_id)) AS ids
    FROM (SELECT *, unnest([false, true]) AS is_edited, unnest([account_id, edited_id]) AS found_id FROM lookups)
    GROUP BY ALL),
postings AS (
    SELECT *,
           upper(introducer) = 'MAISON ENERGIE' AS is_internal,
           coalesce(ids['unit'], if(is_internal, '48', '49')) AS bu_id,
           coalesce(ids['deal_type'], '') AS type_id,
           coalesce(ids['product'], '') AS product_id,
           coalesce(ids['introducer'], ids['seller'], '0') AS partner_id,
           CASE WHEN ids['introducer'] IS NOT NULL THEN 'introducer'
                WHEN ids['seller'] IS NOT NULL THEN 'seller' ELSE 'none' END AS partner_from,
           if(bu_id LIKE '49%', coalesce(ids['residual'], '76'), '') AS residual_id,
           concat_ws(',', bu_id, type_id, product_id) || ',' AS key_start,
           greatest(100 - final_pct, 0) AS rest_pct,
           CASE WHEN residual_id = '' THEN [{account_id: partner_id, pct: final_pct}]
                WHEN residual_id = partner_id THEN [{account_id: partner_id, pct: rest_pct}]
                ELSE [{account_id: partner_id, pct: final_pct}, {account_id: residual_id, pct: rest_pct}]
           END AS split
    FROM contracts JOIN found USING (source_id, row_no)),
allocations AS (
    SELECT *, '{' || array_to_string([
        '"' || array_to_string([
            if(letter < ' ', lower(to_json(letter)), to_json(letter)::VARCHAR)[2:-2]
            FOR letter IN string_split(key_start || entry.account_id, '')
        ], '') || '": ' || entry.pct
        FOR entry IN split
    ], ', ') || '}' AS allocation
    FROM postings),
coded AS (SELECT * FROM allocations WHERE NOT is_edited),
entries AS (
    SELECT *, amount * pct / 100 AS allocated
    FROM (SELECT *, (generate_subscripts(split, 1) - 1)::INTEGER AS entry_no, unnest(split, recursive := true)
          FROM coded)),
notes AS (
    SELECT source_id, row_no, contract_no, 'NOTE' AS display_type,
           'RAISON SOCIALE : ' || account_name AS title,
           'PDL : ' || meter_id AS meter_note,
           'Date de signature : ' || signed_text AS signed_note,
           'Date de début contrat : ' || start_text AS start_note,
           'Date de fin de contrat : ' || end_text AS end_note,
           'Durée du contrat (en mois) : ' || duration_months AS duration_note,
           'Consommation annuelle de référence (CAR) : ' || if(mwh_text = '', '0', mwh_text) || '  MWh/an'
               AS consumption_note
    FROM contracts),
order_lines AS (
    SELECT source_id, row_no, 0 AS line_no, 2 * contract_no - 1 AS line_pos, shown_client AS client, product,
           '' AS display_type, if(product = '', 'Contrat Energie', 'Contrat Energie ' || product) AS title,
           '' AS meter_note, '' AS signed_note, '' AS start_note, '' AS end_note, '' AS duration_note,
           '' AS consumption_note, '1' AS quantity, amount AS unit_price, allocation
    FROM coded
    UNION ALL
    SELECT source_id, row_no, 1, 2 * contract_no, '', '', display_type, title,
           meter_note, signed_note, start_note, end_note, duration_note, consumption_note, '', NULL, ''
    FROM notes)"""


def get_sql_path(query: Callable) -> Path:
    """Return the path of a query's .sql file, which may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def prepend_ctes(statement: str, rows: str = "contract_rows") -> str:
    """Prepend the shared CTEs to a statement. With `rows='bound_rows'`, contracts are read from the raw sheet rows."""
    input_rows_cte = f"\ninput_rows AS (SELECT * FROM {rows})"
    ctes = ",".join(
        [GRID_CTES, CHART_CTES, input_rows_cte, CONTRACT_CTES, POSTING_CTES]
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def build_query_sql(query: Callable, rows: str = "contract_rows") -> str:
    """Return a query's full SQL statement, including the shared CTEs."""
    return prepend_ctes(get_sql_path(query).read_text(encoding="utf-8"), rows)
