"""Synthetic billing folders covering manual-edit edge cases. Some files are deliberately corrupt."""

from tests.scenario import CUSTOMER
from tests.spreadsheets import file, workbook

HEADER = [
    "nr_cnpj_filial",
    "nm_cliente",
    "dc_observacao",
    "equipamento_tracao",
    "Viagem",
]

REPORT = workbook(
    HEADER,
    ["B-0", CUSTOMER, "VG - 123", "abc-1234", 123],
    ["B-0", CUSTOMER, "VG - 123", "abc-1234", 123],
    [],
    ["B-0", CUSTOMER, "diária\tvg 5", "XYZ9876", " 005.0 "],
    ["B-0", CUSTOMER.lower(), "VG - 7", "nan", 7],
    ["B-0", None, None, "ABC1234", "n/d"],
    [None, None, 12, "ABC1234", 1230],
)

EDITED_REPORT = workbook(
    [
        "Validar Placa",
        "own",
        None,
        *HEADER[::-1],
        "dt_processo",
        "vr_total",
        "vr_frete",
        "nr_cte",
    ],
    [
        "old",
        1.5,
        "unnamed",
        123,
        "XYZ9876",
        "ISENÇÃO",
        CUSTOMER,
        "B-0",
        "05-01-2023",
        2.675,
        "1.234,56",
    ],
    ["old", "007", *[None] * 6, "31-02-2023", "R$ 5,00", "12.5", "12.0", "beyond"],
)

TRACKER = workbook(
    ["Placa", "Id"],
    ["ABC 1234", "123.0"],
    ["XYZ9876", 123],
    [None, 5],
    ["XYZ9876", 5],
    ["A", "12-3"],
)

EDGE_CASE_FILES = [
    file("good", "CONSULTA a.xlsx", REPORT),
    file("good", "CONSULTA edited.xls", EDITED_REPORT),
    file("good", "CONSULTA header only.xlsx", workbook(HEADER)),
    file(
        "good",
        "CONSULTA no plates.xlsx",
        workbook(HEADER[:3], ["B-0", CUSTOMER, "VG - 123"]),
    ),
    file(
        "good",
        "CONSULTA no trips.xlsx",
        workbook(HEADER[:4], ["B-0", CUSTOMER, "VG - 123", "A"]),
    ),
    file(
        "good",
        "CONSULTA renamed.xlsx",
        workbook(["NM_CLIENTE", "dc_observacao "], ["a", "b"]),
    ),
    file("good", "CONSULTA blank.xlsx", workbook()),
    file("good", "CONSULTA cut.xlsx", REPORT[:200]),
    file("good", "CONSULTA empty.xlsx", b""),
    file("good", "consulta ignored.xlsx", REPORT),
    file("good", "Grid_1.xlsx", TRACKER),
    file("good", "Grid_2.xlsx", workbook(["Id", "Placa"], [123, "SPARE"])),
    file("good/old", "CONSULTA a.xlsx", REPORT),
    file("broken tracker", "CONSULTA a.xlsx", REPORT),
    file("broken tracker", "Grid_1.xlsx", b"not a workbook"),
    file("broken tracker", "Grid_2.xlsx", TRACKER),
    file("renamed tracker", "CONSULTA a.xlsx", REPORT),
    file("renamed tracker", "Grid.xls", workbook(["ID", "Placa"], [123, "ABC1234"])),
    file("empty tracker", "CONSULTA a.xlsx", REPORT),
    file("empty tracker", "Grid.xlsx", workbook(["Id", "Placa"])),
]
