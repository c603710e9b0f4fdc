"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These define each query's expected result as directly as possible, without optimizing for scale,
so that the tests have a reference implementation that is independent of the Spark code.
"""

WHITESPACE_CHARS = r"\s\v\x{85}\p{Z}"
IS_BILLABLE = "tp_situacao IN ('01', '02')"
DAY = "CAST(dt_processo AS DATE)"
MONTH = "CAST(date_trunc('month', dt_processo) AS DATE)"
DEFAULT_PERIOD_FILTER = f"{DAY} BETWEEN DATE '2024-02-01' AND DATE '2025-11-30'"
DEFAULT_CUSTOMER_FILTER = "contains(lower(nm_fantasia), 'quinzaro')"
RAW_PLATE_COLUMN = "equipamento_tracao_nr_equipamento"

CHARGE_CODES = {
    "vr_frete": 1,
    "vr_pedagio": 2,
    "vr_imposto": 3,
    "vr_outros": 4,
    "vr_descarga": 7,
    "vr_pernoite": 22,
}
IS_REPORTED_CHARGE = f"comp_valor_id IN {tuple(CHARGE_CODES.values())}"

TRIP_PATTERN = f"'VG[{WHITESPACE_CHARS}]*[-–][{WHITESPACE_CHARS}]*([0-9]+)'"
TRIP = f"TRY_CAST(regexp_extract(dc_observacao, {TRIP_PATTERN}, 1) AS BIGINT)"
DATE_MARKER = r"nullif(regexp_extract(dc_observacao, '\*([0-9]{2}/[0-9]{2})', 1), '')"
SERVICE_DAY = f"coalesce({DATE_MARKER}, strftime(dt_processo, '%d/%m'))"
CUSTOMER_LABEL = "left(nm_fantasia || ' ' || nr_cnpj_cpf, 100)"

IS_WORKBOOK = "(ends_with(nome, '.xlsx') OR ends_with(nome, '.xls'))"
IS_REPORT_FILE = f"(starts_with(nome, 'CONSULTA') AND {IS_WORKBOOK})"
IS_TRACKER_FILE = f"(starts_with(nome, 'Grid') AND {IS_WORKBOOK})"


def render_per_charge(template: str, separator: str = ", ") -> str:
    """Render the template for each reported charge, substituting ``{name}`` and ``{code}``."""
    return separator.join(
        template.format(name=name, code=code) for name, code in CHARGE_CODES.items()
    )


def lookup_table(name: str) -> str:
    """Select one of the lookup tables stored in ``cadastro``."""
    return f"(SELECT * FROM cadastro WHERE tabela = '{name}')"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalize_text(text: str) -> str:
    """Strip and uppercase text, treating null as empty. DuckDB's ``upper`` does not map ß to SS."""
    return f"upper(replace(coalesce({strip_whitespace(text)}, ''), 'ß', 'SS'))"


def words(text: str) -> str:
    """Split text on whitespace into a list of words."""
    return f"list_filter(regexp_split_to_array({text}, '[{WHITESPACE_CHARS}]+'), lambda w: w <> '')"


def clean_plate(plate: str) -> str:
    """Normalize a license plate for comparison."""
    return f"translate({normalize_text(plate)}, ' -', '')"


def hamming_distance(left: str, right: str) -> str:
    """Count the positions at which two equal-length strings differ."""
    return f"len(list_filter(range(1, length({left}) + 1), lambda i: {left}[i] <> {right}[i]))"


def is_plain_decimal(text: str) -> str:
    """Check whether text consists of digits with an optional sign and decimal point."""
    return rf"regexp_full_match({strip_whitespace(text)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')"


def trip_key(text: str) -> str:
    """Normalize a tracker ID into a join key."""
    integer_part = f"ltrim(split_part({strip_whitespace(text)}, '.', 1), '+-0')"
    fractional_part = f"rtrim(split_part({strip_whitespace(text)}, '.', 2), '0')"
    return f"if({is_plain_decimal(text)}, coalesce(nullif({integer_part}, ''), '0') || {fractional_part}, NULL)"


def day_first(text: str) -> str:
    """Parse a day-first date, returning null if it is invalid."""
    matches_format = (
        f"regexp_full_match({text}, '[0-9]{{1,2}}[-/][0-9]{{1,2}}[-/][0-9]{{4}}')"
    )
    parsed_date = f"CAST(try_strptime(replace({text}, '/', '-'), '%d-%m-%Y') AS DATE)"
    return (
        f"if({matches_format} AND NOT ends_with({text}, '0000'), {parsed_date}, NULL)"
    )


def total(amount: str, condition: str = "true") -> str:
    """Sum ``amount`` as an exact decimal, returning 0 when no rows match."""
    return f"CAST(coalesce(sum({amount}) FILTER ({condition}), 0) AS DECIMAL(25, 2))"


def share(amount: str, numerator: str, denominator: str, scale: int) -> str:
    """Compute ``amount * numerator / denominator`` using integer arithmetic.

    Rounds half away from zero. The result is 0 if an input is null or the denominator is zero.
    """
    amount, numerator, denominator = (
        f"CAST({value} * 100 AS HUGEINT)" for value in (amount, numerator, denominator)
    )
    scaled_product = f"abs({amount} * {numerator}) * {10 ** (scale - 2)}"
    abs_quotient = f"(2 * {scaled_product} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    signed_quotient = f"coalesce(sign({amount}) * sign({numerator}) * sign({denominator}) * ({abs_quotient}), 0)"
    scale_factor = f"{10**-scale:.{scale}f}"
    return f"CAST(CAST({signed_quotient} AS DECIMAL(38, 0)) * {scale_factor} AS DECIMAL(38, {scale}))"


def format_money(amount: str) -> str:
    """Format an amount for the report. Casting through VARCHAR yields the nearest double."""
    as_double = f"CAST(CAST(coalesce({amount}, 0) AS VARCHAR) AS DOUBLE)"
    return f"translate(format('{{:,.2f}}', {as_double}), ',.', '.,')"


NORMALIZED_NOTE = normalize_text("dc_observacao")
SERVICE_WORD = (
    f"{words(NORMALIZED_NOTE)}[list_position({words(NORMALIZED_NOTE)}[2:], 'VG')]"
)
LEG_PLATE = clean_plate(RAW_PLATE_COLUMN)

TRACKER_TRIP_RECORDS = f"""(
    SELECT linha, dt_registro, {trip_key("id")} AS trip_key, {clean_plate("placa")} AS seen
    FROM grid_viagem WHERE trip_key IS NOT NULL
)"""

FIRST_TRACKER_RECORDS = f"""(
    SELECT * FROM {TRACKER_TRIP_RECORDS} QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY linha) = 1
)"""

INVOICE_RECEIVABLE_LINKS = """(
    SELECT DISTINCT faturareceber_id AS fatura_id, finreceber_id
    FROM finreceber_parcela i, fatura_receber_parcela
    WHERE i.id = finreceber_parcela_id AND fatura_id IS NOT NULL AND finreceber_id IS NOT NULL
)"""

LATEST_INVOICE = f"(SELECT max(fatura_id) FROM {INVOICE_RECEIVABLE_LINKS} t WHERE t.finreceber_id = p.finreceber_id)"

# All shipments, enriched with their lookup attributes.
SHIPMENTS = f"""(
    SELECT p.*, p.id AS processo_id, {DAY} AS day, {MONTH} AS month, {TRIP} AS viagem,
           w.nr_cte, b.nr_cnpj AS nr_cnpj_filial, {CUSTOMER_LABEL} AS nm_cliente, nm_fantasia,
           n.nm_negocio AS nm_local_op, {LATEST_INVOICE} AS fatura_id
    FROM processo p
    LEFT JOIN pessoa c ON c.id = p.pessoa_cliente_id
    LEFT JOIN cte w ON w.id = p.cte_id
    LEFT JOIN {lookup_table("filial")} b ON b.id = w.filial_id
    LEFT JOIN {lookup_table("tipo_negocio")} n ON n.id = p.tipo_negocio_id
)"""

LEGS = f"""(
    SELECT processo_id, {RAW_PLATE_COLUMN} AS equipamento_tracao, {LEG_PLATE} AS plate, vr_total
    FROM processo_rodoviario
)"""

SHIPMENT_LEGS = f"(SELECT * FROM {SHIPMENTS} LEFT JOIN {LEGS} USING (processo_id))"

ASSIGNMENT_COVERS_DAY = "a.dt_inicio <= day AND day <= coalesce(a.dt_final, day)"

LEG_LINES = f"""(
    SELECT l.*, v.id AS equipamento_id, a.tipo_negocio_id AS vehicle_line_id, a.dt_inicio,
           a.dt_final, n.nm_negocio
    FROM {SHIPMENT_LEGS} l
    LEFT JOIN view_equipamento v ON v.nr_equipamento = l.equipamento_tracao
    LEFT JOIN equipamento_negocio a ON a.equipamento_id = v.id AND {ASSIGNMENT_COVERS_DAY}
    LEFT JOIN {lookup_table("tipo_negocio")} n ON n.id = a.tipo_negocio_id
)"""

OUTCOME_COUNTS = ", ".join(
    f"count(*) FILTER (status = '{status}') AS {status}"
    for status in ("ok", "trip_not_tracked", "no_trip", "no_plate", "mismatch")
)


def classify_rows(relation: str) -> str:
    """Add ``operacao`` and ``apontamento`` by applying the classification rules."""
    has_rule_prefix = f"len(list_filter(r.prefixos, lambda prefix: starts_with({NORMALIZED_NOTE}, prefix))) > 0"
    return f"""(
        SELECT x.*, coalesce(r.operacao, 'NÃO DEFINIDO') AS operacao,
               coalesce(if({has_rule_prefix}, 'VIAGEM', {SERVICE_WORD}) || ' ' || r.sufixo, 'NÃO DEFINIDO')
                   AS apontamento
        FROM {relation} x
        LEFT JOIN (
            SELECT DISTINCT ON (nr_cnpj, nm_cliente) * FROM {lookup_table("regra")} ORDER BY id
        ) r ON r.nr_cnpj = x.nr_cnpj_filial AND r.nm_cliente = x.nm_cliente
    )"""


def checked(relation: str) -> str:
    """Add the plate check columns ``status``, ``tracker_plate`` and ``validar_placa``."""
    plate = clean_plate("equipamento_tracao")
    return f"""(
        SELECT x.*,
               CASE WHEN viagem IS NULL THEN 'no_trip'
                    WHEN {plate} IN ('', 'NAN') THEN 'no_plate'
                    WHEN trip_key IS NULL THEN 'trip_not_tracked'
                    WHEN {plate} = seen THEN 'ok'
                    ELSE 'mismatch' END AS status,
               if(status IN ('ok', 'mismatch'), seen, NULL) AS tracker_plate,
               CASE status WHEN 'no_trip' THEN 'Viagem não encontrada na observação'
                           WHEN 'no_plate' THEN 'Placa não informada no TMS'
                           WHEN 'trip_not_tracked' THEN 'Viagem não encontrada no rastreador'
                           WHEN 'ok' THEN 'Placa ok no rastreador'
                           ELSE 'Placa ' || seen || ' encontrada no rastreador' END AS validar_placa
        FROM {relation} x LEFT JOIN {FIRST_TRACKER_RECORDS} ON trip_key = CAST(viagem AS VARCHAR)
    )"""


CHECKED_LEGS = checked(SHIPMENT_LEGS)


def reachability_cte(edges: str) -> str:
    """Build a recursive CTE pairing each ``node`` with every ``other`` in its connected component."""
    return f"""
        arcs AS (SELECT a, b FROM {edges} UNION SELECT b, a FROM {edges}),
        reachable(node, other) AS (
            SELECT a, a FROM arcs UNION SELECT node, b FROM reachable JOIN arcs ON a = other
        )"""
