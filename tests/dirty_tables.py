"""Synthetic source tables, sampled from small sets of edge-case values to force collisions."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

SHIPMENT_COUNT = 400
NBSP = "\N{NO-BREAK SPACE}"

# Choices are pipe-delimited. A value listed twice is sampled twice as often.
PLATES = (
    "ABC-1234|abc1234| ABC 1234\t|ABC1C34|ABC-1235|ABC.1234|ABD-1235|ABC-123"
    f"|XYZ-9876|XYZ9876{NBSP}|XYZ9I76|QRS-0001||nan|-"
).split("|")
REGISTERED_PLATES = "ABC-1234|ABC-1234|abc1234|abc1234|ABC-123|XYZ-9876|".split("|")
NOTE_PREFIXES = "||DIARIA |Diária\t| pernoite\n|ISENÇÃO |isenção ICMS |A|Weiß ".split(
    "|"
)
TRIP_REFERENCES = f"VG - #|VG - #|VG–#|VG{NBSP}-{NBSP}00#|vg - #|VG #".split("|")
NOTE_SUFFIXES = "|| *05/03| *31/02 *01/01| *29/02| *31/12| *5/3| ORIGEM VG - #".split(
    "|"
)
EDGE_CASE_NOTES = (
    f"| \t|VG|VG VG|VG - {'9' * 21} VG - 3 VG - 70|{'x' * 3000} VG-4".split("|")
)
TRACKER_IDS = "#|#|#.0| # |00#|-#|#.50|1.#|#-1|1.2.#|n/d|0".split("|")
STATUSES = "01|01|01|01|01|01|02|02|03|1|01 ".split("|")
AMOUNTS = list(
    map(Decimal, "0|0.01|1|3|2.67|-50|100|100|333.33|1000|99999.99|100000".split("|"))
)

# Boundary dates of the standing period, calendar months and aging buckets.
DAYS = [
    date.fromisoformat(day)
    for day in (
        "2024-01-31|2024-02-01|2024-02-08|2024-02-29|2024-09-03|2025-01-02"
        "|2025-10-02|2025-11-01|2025-11-30|2025-12-01|2025-12-31|2026-01-01"
    ).split("|")
]
OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(days=1, microseconds=-1),
    timedelta(days=-3),
]

CUSTOMERS = [
    (1, "QUINZARO A", "C-1"),
    (2, "quinzaro b Trelvano", "C-2"),
    (3, "Quinzáro", "C-3"),
    (4, "50%_off ", "C-4"),
    (5, "Moinho Quinzaro " + "x" * 100, "C-5"),
    (6, "Other", "C-6"),
    (7, "Quinzaro", None),
    (8, None, "1."),
]

LOOKUP_ROWS = [
    (1, "filial", "B-1"),
    (2, "filial", "B-2"),
    (3, "filial", None),
    (1, "config_processo"),
    (2, "config_processo"),
    (1, "tipo_negocio", None, "DRY"),
    (2, "tipo_negocio", None, "BULK"),
    (3, "tipo_negocio", None, "DRY"),
    (4, "tipo_negocio", None, None),
]

FILE_NAMES = [
    "CONSULTA_1-2-2023_a_28/02/2023.xlsx",
    "CONSULTA_5-2-2023_a_6-2-2023.xlsx",
    "CONSULTA_4-3-2023_a_4-3-2023.xlsx",
    "CONSULTA_02-03-2023_a_01-03-2023 (2).xls",
    "CONSULTA_31-02-2023_a_01-03-23.xlsx",
    "CONSULTA_2023-02-01_a_01-01-0000.xlsx",
    "CONSULTA.xlsx",
    "consulta.xlsx",
    "CONSULTA.XLSX",
    "Grid_b.xls",
    "Grid_B.xlsx",
    "Grid.csv",
]


class NullableSampler(random.Random):
    """Sample random values and rows, with a null rate of about 8%."""

    def pick(self, values):
        return None if self.random() < 0.08 else self.choice(values)

    def key(self, max_key):
        return self.pick(range(1, max_key + 1))

    def moment(self):
        day = self.pick(DAYS)
        return day and datetime(day.year, day.month, day.day) + self.choice(OFFSETS)

    def numbered(self, templates, min_value, max_value):
        return self.choice(templates).replace(
            "#", str(self.randint(min_value, max_value))
        )

    def note(self):
        text = "".join(
            self.numbered(templates, 0, 59)
            for templates in (NOTE_PREFIXES, TRIP_REFERENCES, NOTE_SUFFIXES)
        )
        return self.pick([text] * 40 + EDGE_CASE_NOTES)

    def shipment(self, shipment_id):
        return {
            "id": shipment_id,
            "dt_processo": self.moment(),
            "tp_situacao": self.pick(STATUSES),
            "filial_id": self.pick([1, 1, 1, 2, 3, 9]),
            "config_id": self.pick([1, 1, 2, 2, 9]),
            "tipo_negocio_id": self.key(5),
            "pessoa_cliente_id": self.choice([1, self.key(9)]),
            "cte_id": self.key(70),
            "finreceber_id": self.key(120),
            "vr_receber": self.pick(AMOUNTS),
            "dc_observacao": self.note(),
        }

    def leg(self, _):
        shipment_id = self.key(2 if self.random() < 0.15 else SHIPMENT_COUNT + 20)
        return shipment_id, self.pick(PLATES), self.pick(AMOUNTS)

    def charge(self, _):
        code = self.pick([1, 1, 1, 2, 2, 3, 4, 7, 22, 99])
        return self.key(SHIPMENT_COUNT + 20), code, self.pick(AMOUNTS)

    def assignment(self, _):
        return self.key(14), self.key(5), self.pick(DAYS), self.pick([*DAYS, None])

    def rule(self, rule_id):
        return {
            "id": rule_id,
            "tabela": "regra",
            "nr_cnpj": self.pick(["B-1", "B-2"]),
            "nm_cliente": self.pick(
                [f"{name} {tax_id}"[:100] for _, name, tax_id in CUSTOMERS[:5]]
            ),
            "operacao": self.pick([f"OPERATION {rule_id}"]),
            "prefixos": self.pick([["VG", "ISENÇÃO"], ["ISENÇÃO"], [], [None]]),
            "sufixo": self.pick([f"ENDING {rule_id}"]),
        }

    def sighting(self, row_number):
        shuffled_position = row_number * 37 % 161
        exported_id = self.pick([self.numbered(TRACKER_IDS, 5, 75)])
        return shuffled_position, exported_id, self.pick(PLATES), self.moment()


def generate_dirty_tables(seed):
    """Generate rows for every source table, keyed by table name."""
    sampler = NullableSampler(seed)

    def generate_rows(count, row_factory):
        return [row_factory(row_number) for row_number in range(1, count + 1)]

    return {
        "processo": generate_rows(SHIPMENT_COUNT, sampler.shipment),
        "processo_rodoviario": generate_rows(700, sampler.leg),
        "processo_comp_valor_c": generate_rows(1300, sampler.charge),
        "cte": generate_rows(
            60, lambda n: (n, sampler.key(40), sampler.pick([1, 1, 2, 3, 9]))
        ),
        "pessoa": CUSTOMERS,
        "view_equipamento": generate_rows(
            12, lambda n: (n, sampler.pick(REGISTERED_PLATES))
        ),
        "equipamento_negocio": generate_rows(30, sampler.assignment),
        "finreceber_parcela": generate_rows(150, lambda n: (n, sampler.key(100))),
        "fatura_receber_parcela": generate_rows(
            130, lambda _: (sampler.key(90), sampler.key(160))
        ),
        "cadastro": LOOKUP_ROWS + generate_rows(14, sampler.rule),
        "grid_viagem": generate_rows(160, sampler.sighting),
        "pasta_arquivo": [
            (folder, name, datetime(2023, 5, 1), b"x" * sampler.randrange(4))
            for folder, count in (("a", 12), ("a/old", 9), ("b", 10))
            for name in FILE_NAMES[:count]
        ],
    }
