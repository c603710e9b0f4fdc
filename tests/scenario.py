"""A synthetic dataset of four shipments, small enough to verify billing and audits by hand."""

from datetime import datetime
from decimal import Decimal

from haulbook.plans.report import ReportRequest

REQUEST = ReportRequest.parse("build", "01/01/2025", "01/02/2025")
CUSTOMER = "BUILDING Ltda C-0"

RULE = {
    "id": 1,
    "nr_cnpj": "B-0",
    "nm_cliente": CUSTOMER,
    "operacao": "A HQ",
    "prefixos": ["VG", "ISENÇÃO"],
    "sufixo": "HQ - A",
}


def shipment(
    shipment_id, iso_timestamp, receivable=100, note=None, status="01", waybill=None
):
    """Build a shipment row for the test customer and branch, reusing its ID as the receivable ID."""
    timestamp = datetime.fromisoformat(iso_timestamp)
    return (
        shipment_id,
        timestamp,
        status,
        1,
        1,
        None,
        1,
        waybill,
        shipment_id,
        Decimal(receivable),
        note,
    )


TABLES = {
    "processo": [
        shipment(1, "2025-01-15 10:30", 1000, "VG - 101 *14/01", waybill=1),
        shipment(2, "2025-02-01 23:59", 500, status="02"),
        shipment(3, "2025-01-20 08:00", 6000, "Diaria VG - 102", waybill=2),
        shipment(4, "2025-01-20 09:00", 100, "VG - 103", status="03", waybill=3),
    ],
    "processo_rodoviario": [
        (1, "ABC-1234", Decimal(600)),
        (1, "XYZ-9876", Decimal(400)),
        (3, "ABC-1234", Decimal(2000)),
        (4, "ABC-1234", Decimal(100)),
    ],
    "processo_comp_valor_c": [
        (1, 1, Decimal(800)),
        (1, 2, Decimal(200)),
        (2, 1, Decimal(500)),
        (3, 1, Decimal("3703.70")),
        (3, 99, Decimal(10)),
        (4, 1, Decimal(100)),
    ],
    "cte": [(1, 5001, 1), (2, 5002, 1), (3, 5003, 1)],
    "pessoa": [(1, "BUILDING Ltda", "C-0")],
    "finreceber_parcela": [(10, 1), (11, 1)],
    "fatura_receber_parcela": [(9, 10), (7, 11)],
    "cadastro": [
        (1, "filial", "B-0"),
        (1, "config_processo"),
        {**RULE, "tabela": "regra"},
    ],
    "grid_viagem": [(1, "101", "abc 1234"), (2, "101", "XYZ9876")],
}
