"""DuckDB SQL equivalents of the column-level transformations."""

from haulbook.plans import sql_fragments as sql


def _select_per_shipment(select_list: str) -> str:
    return f"SELECT id AS processo_id, {select_list} FROM processo"


DATES_IN_FILE_NAMES = f"""
SELECT *, {sql.day_first("typed")} AS day
FROM (
    SELECT pasta, nome, unnest(regexp_extract_all(nome, '[0-9]+[-/][0-9]+[-/][0-9]+')) AS typed
    FROM pasta_arquivo
)
"""

SHIPMENT_DAYS = _select_per_shipment(f"dt_processo, {sql.DAY} AS day")

PRINTED_DAYS = _select_per_shipment(
    "strftime(dt_processo, '%d-%m-%Y') AS day_first, strftime(dt_processo, '%d/%m') AS day_month"
)

FULL_CUSTOMER_LABELS = """
SELECT id AS pessoa_cliente_id, nm_fantasia || ' ' || nr_cnpj_cpf AS label FROM pessoa
"""

CUT_CUSTOMER_LABELS = f"""
SELECT pessoa_cliente_id, label[:100] AS nm_cliente, length(label) > 100 AS was_cut
FROM ({FULL_CUSTOMER_LABELS})
"""

FREIGHT_SHARES = f"""
SELECT processo_id, vl_comp, vr_total, vr_receber,
       {sql.share("vl_comp", "vr_total", "vr_receber", 9)} AS share
FROM {sql.LEGS} JOIN processo_comp_valor_c USING (processo_id) JOIN processo ON id = processo_id
WHERE comp_valor_id = 1
"""

PRINTED_RECEIVABLES = _select_per_shipment(
    f"{sql.format_money('vr_receber')} AS printed"
)

NOTE_TRIPS = _select_per_shipment(f"{sql.TRIP} AS viagem")

NOTE_SERVICE_DAYS = _select_per_shipment(f"{sql.SERVICE_DAY} AS data_processo")

NORMALIZED_NOTES = _select_per_shipment(f"{sql.NORMALIZED_NOTE} AS note")

PLAIN_TRIP_OPENINGS = _select_per_shipment(
    f"regexp_matches({sql.NORMALIZED_NOTE}, '^(VG|ISENÇÃO)') AS plain_trip"
)

KEYWORD_MENTIONS = _select_per_shipment("dc_observacao LIKE '%VG%' AS mentions_trip")

NOTE_WORDS = f"""
SELECT processo_id, CAST(generate_subscripts(words, 1) - 1 AS INT) AS position,
       unnest(words) AS word
FROM ({_select_per_shipment(sql.words("dc_observacao") + " AS words")})
"""

NOTE_SERVICE_WORDS = _select_per_shipment(f"{sql.SERVICE_WORD} AS word")

CLEAN_LEG_PLATES = f"SELECT processo_id, equipamento_tracao, plate FROM {sql.LEGS}"

CLEAN_TRACKER_IDS = f"""
SELECT linha, id, translate(coalesce({sql.strip_whitespace("id")}, ''), ' .-', '') AS unpunctuated,
       {sql.trip_key("id")} AS trip_key
FROM grid_viagem
"""

NUMERIC_TRACKER_IDS = f"""
SELECT linha, id,
       if({sql.is_plain_decimal("id")}, TRY_CAST({sql.strip_whitespace("id")} AS DECIMAL(38, 6)), NULL)
           AS number
FROM grid_viagem
"""
