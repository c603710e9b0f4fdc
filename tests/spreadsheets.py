"""Reference workbook writer, reader and row-by-row audit that share no code with the library."""

import io
import re
import zipfile
from datetime import datetime
from decimal import Decimal
from xml.etree import ElementTree
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
REQUIRED_COLUMNS = ("dc_observacao", "nm_cliente", "nr_cnpj_filial")
UNDEFINED = "NÃO DEFINIDO"


def build_xlsx_package(sheet_data, shared_strings="", styles=""):
    """Build xlsx bytes from raw row XML. The first tab is deliberately not the first sheet part."""

    def build_relationships_xml(*targets):
        relationships = "".join(
            f'<Relationship Id="r{i}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return (
            f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships}</Relationships>'
        )

    sheet_template = f'<worksheet xmlns="{SPREADSHEET_NS}"><cols/><sheetData>%s</sheetData><pageMargins/></worksheet>'
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>'
            '<sheet name="data" r:id="r1"/><sheet name="draft" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": sheet_template
        % '<row r="1"><c r="A1"><v>0</v></c></row>',
        "xl/worksheets/sheet2.xml": sheet_template % sheet_data,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def workbook(*rows):
    """Build a workbook of up to 26 columns with text, numeric and blank (None) cells."""

    def build_cell_xml(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def build_row_xml(row_number, values):
        cells = "".join(
            build_cell_xml(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    return build_xlsx_package(
        "".join(
            build_row_xml(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
    )


def file(folder, name, content, day=1):
    """Build a row of the files table."""
    modified_at = datetime(2023, 1, day)
    return {
        "pasta": folder,
        "nome": name,
        "modificado_em": modified_at,
        "conteudo": content,
    }


def read_sheet(content):
    """Return the first sheet's header and row dicts keyed by row number, or None if unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    rel_id = (
        parts["xl/workbook.xml"].find(".//{*}sheet").get(f"{{{DOCUMENT_RELS_NS}}}id")
    )
    target = (
        parts["xl/_rels/workbook.xml.rels"].find(f"*[@Id='{rel_id}']").get("Target")
    )
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    cells_by_row = {}
    for cell in parts["xl/" + target.removeprefix("/xl/")].findall(".//{*}c"):
        column, row_number = re.fullmatch(r"([A-Z]+)([0-9]+)", cell.get("r")).groups()
        text = "".join(cell.itertext())
        parsers = {"s": lambda: shared_strings[int(text)], None: lambda: Decimal(text)}
        value = parsers.get(cell.get("t"), lambda: text)()
        if value != "":
            cells_by_row.setdefault(int(row_number), {})[column] = value
    header = cells_by_row.pop(1, {})
    rows = {
        n: {header.get(column, column): v for column, v in row.items()}
        for n, row in cells_by_row.items()
    }
    return list(header.values()), rows


def has_workbook_prefix(file_row, prefix):
    """Check whether the file name has the given prefix and an Excel extension."""
    return file_row["nome"].startswith(prefix) and file_row["nome"].endswith(
        (".xlsx", ".xls")
    )


def reports(files):
    """Return each report file paired with its parsed sheet."""
    return [
        (file_row, read_sheet(file_row["conteudo"]))
        for file_row in files
        if has_workbook_prefix(file_row, "CONSULTA")
    ]


def normalize_trip_key(value):
    """Normalize a trip ID to its join key, or return None if it is not numeric."""
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", str(value).strip()):
        return None
    return format(abs(Decimal(str(value).strip())).normalize(), "f").replace(".", "")


def normalize_plate(value):
    """Uppercase a license plate and remove spaces and hyphens for comparison."""
    return re.sub("[ -]", "", "" if value is None else str(value).strip().upper())


def load_tracker(files, folder):
    """Return a folder's tracker file name, load state, rows and first plate per trip."""
    candidates = [
        file_row
        for file_row in files
        if file_row["pasta"] == folder and has_workbook_prefix(file_row, "Grid")
    ]
    if not candidates:
        return None, "absent", [], {}
    tracker_file = min(candidates, key=lambda file_row: file_row["nome"])
    sheet = read_sheet(tracker_file["conteudo"])
    if sheet is None or not {"Id", "Placa"} <= set(sheet[0]):
        return (
            tracker_file["nome"],
            "missing_columns" if sheet else "unreadable",
            [],
            {},
        )
    rows = [
        (normalize_trip_key(row.get("Id")), normalize_plate(row.get("Placa")))
        for row in sheet[1].values()
    ]
    return (
        tracker_file["nome"],
        "loaded",
        rows,
        {key: plate for key, plate in reversed(rows) if key},
    )


def compute_label(row, rules):
    """Return the operation and billing label for a row."""
    rule_key = row.get("nr_cnpj_filial"), row.get("nm_cliente")
    matching_rules = [
        rule
        for rule in rules
        if (rule["nr_cnpj"], rule["nm_cliente"]) == rule_key and all(rule_key)
    ]
    if not matching_rules:
        return UNDEFINED, UNDEFINED
    rule = min(matching_rules, key=lambda rule: rule["id"])
    words = str(row.get("dc_observacao", "")).upper().split()
    label_prefixes = [
        word for word, next_word in zip(words, words[1:]) if next_word == "VG"
    ]
    if " ".join(words).startswith(tuple(rule["prefixos"])):
        label_prefixes = ["VIAGEM"]
    return rule["operacao"], (
        f"{label_prefixes[0]} {rule['sufixo']}"
        if label_prefixes and rule["sufixo"]
        else UNDEFINED
    )


def compute_plate_verdict(row, plates_by_trip):
    """Return a row's plate check outcome and message; ``plates_by_trip=None`` skips the check."""
    trip_key = normalize_trip_key(row.get("Viagem"))
    plate = normalize_plate(row.get("equipamento_tracao"))
    tracker_plate = (plates_by_trip or {}).get(trip_key)
    verdicts = [
        (plates_by_trip is None, "not_checked", "Validação não realizada"),
        (trip_key is None, "no_trip", "Viagem não encontrada na observação"),
        (plate in ("", "NAN"), "no_plate", "Placa não informada no TMS"),
        (
            tracker_plate is None,
            "trip_not_tracked",
            "Viagem não encontrada no rastreador",
        ),
        (tracker_plate == plate, "ok", "Placa ok no rastreador"),
        (True, "mismatch", f"Placa {tracker_plate} encontrada no rastreador"),
    ]
    return next(verdict for condition, *verdict in verdicts if condition)


def audit(files, rules):
    """Map each valid report's (folder, name) to its header and audited rows.

    Rows are keyed by row number and hold (row, operation, label, outcome, message).
    """
    audited = {}
    for file_row, sheet in reports(files):
        if sheet and set(REQUIRED_COLUMNS) <= set(sheet[0]):
            _, state, _, plates_by_trip = load_tracker(files, file_row["pasta"])
            plates_by_trip = (
                plates_by_trip
                if state == "loaded" and "equipamento_tracao" in sheet[0]
                else None
            )
            rows = {
                n: (
                    row,
                    *compute_label(row, rules),
                    *compute_plate_verdict(row, plates_by_trip),
                )
                for n, row in sheet[1].items()
            }
            audited[file_row["pasta"], file_row["nome"]] = sheet[0], rows
    return audited


def audit_rows(files, rules):
    """Return audit results as (folder, name, row number, operation, label, message) tuples."""
    return [
        (*file_key, row_number, operation, label, message)
        for file_key, (_, rows) in audit(files, rules).items()
        for row_number, (_, operation, label, _, message) in rows.items()
    ]


def whole(value):
    """Parse a cell value as an integer, or return None if it is not one."""
    text = str(value).strip()
    return int(Decimal(text)) if re.fullmatch(r"[+-]?[0-9]+(\.0*)?", text) else None


def history(files):
    """Return each waybill's rows from its latest file, with the count of files containing it."""
    rows_by_waybill = {}
    reports_by_path = sorted(
        reports(files), key=lambda report: (report[0]["pasta"], report[0]["nome"])
    )
    for file_row, sheet in sorted(
        reports_by_path, key=lambda report: report[0]["modificado_em"], reverse=True
    ):
        for row_number, row in (sheet[1] if sheet else {}).items():
            file_key = (file_row["pasta"], file_row["nome"])
            waybill_key = (
                row.get("nr_cnpj_filial"),
                whole(row.get("nr_cte")),
            )
            record = (
                *file_key,
                row_number,
                *waybill_key,
                row.get("equipamento_tracao"),
                whole(row.get("fatura_id")),
            )
            if None not in waybill_key:
                rows_by_waybill.setdefault(waybill_key, {}).setdefault(
                    file_key, []
                ).append(record)
    return [
        (*row, len(rows_by_file))
        for rows_by_file in rows_by_waybill.values()
        for row in next(iter(rows_by_file.values()))
    ]
