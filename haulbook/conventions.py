"""Billing constants shared by all jobs: codes, column names, file names and messages."""

# Billable shipment statuses. Matching is exact: "1" and "01 " are not billable.
BILLABLE_STATUSES = ("01", "02")

# Charge codes included in the report, mapped to their columns:
# freight, toll, tax, other, unloading and overnight.
CHARGE_CODES = {
    1: "vr_frete",
    2: "vr_pedagio",
    3: "vr_imposto",
    4: "vr_outros",
    7: "vr_descarga",
    22: "vr_pernoite",
}
FREIGHT_CODE = 1
CHARGE_COLUMNS = tuple(CHARGE_CODES.values())
MONEY_COLUMNS = ("vr_total", *CHARGE_COLUMNS)

# Customer labels (trade name and tax id) are truncated to this many characters.
CUSTOMER_LABEL_LENGTH = 100

# The report workbook header, and the columns that the audit requires and adds.
REPORT_HEADER = (
    "dt_processo",
    "nr_cte",
    "nm_negocio",
    "nm_local_op",
    "nm_cliente",
    "equipamento_tracao",
    *MONEY_COLUMNS,
    "fatura_id",
    "nr_cnpj_filial",
    "dc_observacao",
    "Viagem",
    "Data_Processo",
)
AUDIT_REQUIRED_HEADER = ("dc_observacao", "nm_cliente", "nr_cnpj_filial")
AUDIT_HEADER = {
    "operacao": "Operacao",
    "apontamento": "Apontamento",
    "validar_placa": "Validar Placa",
}
TRACKER_REQUIRED_HEADER = ("Id", "Placa")

# File naming conventions in the billing folders (case-sensitive).
REPORT_FILE_PREFIX = "CONSULTA"
TRACKER_FILE_PREFIX = "Grid"
WORKBOOK_SUFFIXES = (".xlsx", ".xls")
EXPORT_FILE_PREFIX = "CONSULTA_EMISSAO_"

# The keyword that precedes a trip number in a note, the label word for a plain trip, and the
# fallback operation or label for rows that match no rule.
TRIP_KEYWORD = "VG"
PLAIN_TRIP_WORD = "VIAGEM"
UNDEFINED = "NÃO DEFINIDO"

# Note prefixes that indicate a plain trip unless a rule overrides them.
PLAIN_TRIP_PREFIXES = ("VG", "ISENÇÃO")

# Audit message template for each plate check outcome.
PLATE_MESSAGES = {
    "not_checked": "Validação não realizada",
    "no_trip": "Viagem não encontrada na observação",
    "no_plate": "Placa não informada no {source}",
    "trip_not_tracked": "Viagem não encontrada no {tracker}",
    "ok": "Placa ok no {tracker}",
    "mismatch": "Placa {plate} encontrada no {tracker}",
}
