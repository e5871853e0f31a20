"""A small synthetic bank dataset with many nulls, duplicates, ties, orphans and boundary values.

Keys are skewed: one account, one customer and one transaction ID each cover a large share of rows.
"""

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from random import Random

from sportello import codes
from sportello.clock import add_months

CUSTOMER_IDS = range(1, 61)
ACCOUNT_IDS = range(100, 190)
HOT_CUSTOMER = 1
HOT_ACCOUNT = 100
HOT_TRANSACTION = 7

# Start and end dates of the jobs' time windows, plus one day on either side.
BOUNDARY_DATES = [
    date.fromisoformat(day) + timedelta(days=offset)
    for day in (
        "2022-01-01 2022-08-30 2023-02-28 2023-06-30 2023-07-30 2023-08-01 2023-08-30 2023-12-30 "
        "2024-01-31 2024-02-29 2024-06-01 2024-06-30 2024-07-15 2024-07-31 2024-08-24 2024-08-30"
    ).split()
    for offset in (-1, 0, 1)
]
# Each ID is shared by a customer and their account, which has one transaction on a boundary date.
SINGLE_PAYMENT_ACCOUNT_IDS = range(500, 500 + len(BOUNDARY_DATES))

AMOUNTS = [
    "-10",
    "10",
    "-10",
    "-25.5",
    "-0.01",
    "0",
    "1500",
    "-3000",
    "-9999999999999999.99",
    None,
]
ASSETS = [
    "500000",
    "499999.99",
    "100000",
    "100000",
    "99999.99",
    "10000",
    "12.5",
    "0",
    "-1",
    None,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every raw table, keyed by table name."""
    rng = Random(seed)
    return {
        "clienti": [
            _generate_customer(rng, customer_id)
            for customer_id in (*CUSTOMER_IDS, *SINGLE_PAYMENT_ACCOUNT_IDS)
        ],
        "conti": [_generate_account(rng, account_id) for account_id in ACCOUNT_IDS]
        + [
            {"conto_id": account_id, "cliente_id": account_id}
            for account_id in SINGLE_PAYMENT_ACCOUNT_IDS
        ],
        "movimenti": _with_duplicates(rng, _generate_transactions(rng)),
        "reclami": _with_duplicates(
            rng, [_generate_complaint(rng) for _ in range(220)]
        ),
        "pacchetti": [_generate_package(rng, package_id) for package_id in range(1, 8)],
        "clienti_variazioni": _with_duplicates(
            rng, [_random_change_record(rng, n) for n in range(400)]
        ),
        "movimenti_tracciato": [
            _random_transaction_line(rng, line_id) for line_id in range(400)
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_code(rng: Random, *values: str) -> str | None:
    """Pick one of `values`, occasionally returning a null, empty or malformed variant."""
    value = rng.choice(values)
    return rng.choice([value] * 16 + [None, "", value.lower(), f"{value} "])


def _random_date(rng: Random) -> date:
    uniform_date = date(2022, 1, 1) + timedelta(rng.randrange(1000))
    return rng.choice([rng.choice(BOUNDARY_DATES), uniform_date])


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.06 else value


def _random_timestamp(rng: Random, day: date) -> datetime:
    seconds = rng.choice(
        [-1201, -600, -300, -1, 0, 0, 300, 600, 1200, 1801, 9000, 21600, 50000]
    )
    return datetime(day.year, day.month, day.day) + timedelta(seconds=seconds)


def _random_customer_id(rng: Random) -> int:
    return rng.choice([HOT_CUSTOMER, *rng.choices([*CUSTOMER_IDS, 98, 99], k=2)])


def _generate_customer(rng: Random, customer_id: int) -> dict:
    email = _random_code(rng, f"C{rng.randrange(25)}@example.com")
    return {
        "cliente_id": customer_id,
        "nome": rng.choice(["Èva", " èVA", "Eva", "Ugo", "", None]),
        "cognome": rng.choice(["Prova", "PROVA ", "D'Esempio", None]),
        "data_nascita": _maybe_null(
            rng, date(rng.choice([1900, 1960, 1985, 2001, 2070]), 12, 31)
        ),
        "regione": _random_code(rng, "Nord", "Sud"),
        "email": rng.choice(["none@example.com", email]),
        "stato": _random_code(rng, "ATTIVO", "ATTIVO", "SOSPESO", "CHIUSO"),
        "segmento": _random_code(rng, "RETAIL", "RETAIL", "PRIVATE"),
        "pacchetto_id": rng.choice([1, 1, 1, 1, 2, 3, 4, 99, None]),
        "data_apertura": _maybe_null(rng, _random_date(rng)),
        "aum": rng.choice(ASSETS),
        "reddito_annuo": rng.choice(["0", "18000", "30000.5", "95000", None]),
        "score_credito": _maybe_null(rng, rng.randrange(300, 851)),
    }


def _generate_account(rng: Random, account_id: int) -> dict:
    owner_id = _maybe_null(rng, _random_customer_id(rng))
    return {
        "conto_id": account_id,
        "cliente_id": HOT_CUSTOMER if account_id == HOT_ACCOUNT else owner_id,
        "stato": _random_code(rng, "ATTIVO", "BLOCCATO", "CHIUSO"),
        "saldo": _maybe_null(
            rng, rng.choice(["0", "-500", "-500.01", "10", "10000", "25000"])
        ),
        "fido_accordato": rng.choice(["0", "500", "3000", None]),
        "data_apertura": _maybe_null(rng, _random_date(rng)),
    }


def _generate_transactions(rng: Random) -> list[dict]:
    patterns = [
        *_generate_recurring_payments(rng),
        *_generate_internal_transfers(rng),
        *_generate_single_payments(),
    ]
    return [_generate_transaction(rng) for _ in range(1800)] + [
        {
            "movimento_id": 1000 + index,
            "conto_id": account_id,
            "data_operazione": day,
            "tipo_operazione": transaction_type,
            "importo": amount,
            "stato": "COMPLETATO",
            "registrato_il": _random_timestamp(rng, day),
        }
        for index, (account_id, day, transaction_type, amount) in enumerate(patterns)
    ]


def _generate_transaction(rng: Random) -> dict:
    day = _random_date(rng)
    delay = timedelta(rng.choice([0] * 6 + [3, 8, 31]))
    skewed_account_id = ACCOUNT_IDS[int(len(ACCOUNT_IDS) * rng.random() ** 3)]
    return {
        "movimento_id": rng.choice([HOT_TRANSACTION, *rng.choices(range(900), k=3)]),
        "conto_id": rng.choice(
            [HOT_ACCOUNT] * 6 + [skewed_account_id] * 11 + [999, None]
        ),
        "data_operazione": _maybe_null(rng, day),
        "tipo_operazione": _random_code(rng, *codes.TYPES[:5], codes.CARD_PAYMENT),
        "categoria": _random_code(
            rng, "FOOD", "HOME", "Zoo", "Èlite", "HOME", "INVESTMENT"
        ),
        "canale": _random_code(rng, *codes.CHANNELS, "SISTEMA"),
        "importo": rng.choices(AMOUNTS, [20, 20, 20, 20, 5, 3, 10, 3, 0.3, 6])[0],
        "stato": _random_code(rng, *["COMPLETATO"] * 5, "RIFIUTATO", "IN_ATTESA"),
        "registrato_il": _random_timestamp(rng, day + delay),
    }


def _generate_recurring_payments(rng: Random) -> Iterator[tuple]:
    """Yield monthly salary and subscription payments with occasional gaps."""
    for account_id in rng.sample(ACCOUNT_IDS, 24):
        start_date = _random_date(rng)
        payment = rng.choice([(codes.SALARY, "1500"), (None, "-9.99")])
        for month in range(12):
            if rng.random() < 0.8:
                yield account_id, add_months(start_date, month), *payment


def _generate_internal_transfers(rng: Random) -> Iterator[tuple]:
    for _ in range(150):
        account_id = rng.choice([HOT_ACCOUNT, rng.choice(ACCOUNT_IDS[:30])])
        leg = rng.choice([(codes.TRANSFER_IN, "40"), (codes.TRANSFER_OUT, "-40")])
        yield account_id, rng.choice(BOUNDARY_DATES[-6:]), *leg


def _generate_single_payments() -> Iterator[tuple]:
    for account_id, day in zip(SINGLE_PAYMENT_ACCOUNT_IDS, BOUNDARY_DATES):
        yield account_id, day, codes.WITHDRAWAL, "-10"


def _generate_complaint(rng: Random) -> dict:
    return {
        "reclamo_id": rng.randrange(300),
        "cliente_id": _maybe_null(rng, _random_customer_id(rng)),
        "stato": _random_code(rng, "APERTO", "IN_LAVORAZIONE", "CHIUSO"),
        "priorita": _random_code(rng, "BASSA", "MEDIA", "MEDIA", "ALTA", "URGENTE"),
        "esito": _random_code(rng, "ACCETTATO", "RIFIUTATO", "PARZIALE"),
        "rimborso_importo": rng.choice([None, None, "12.34", "0"]),
        "soddisfazione": rng.choice([None, 0, 1, 3, 4, 5, 5, 6]),
        "data_apertura": _maybe_null(
            rng, _random_date(rng) + timedelta(rng.choice([0, 0, 7, 30, 90]))
        ),
    }


def _generate_package(rng: Random, package_id: int) -> dict:
    return {
        "pacchetto_id": package_id,
        "nome": _maybe_null(rng, f"Conto {package_id % 5}"),
        "segmento": rng.choice(["RETAIL", "PRIVATE", None]),
        "canone_mensile": rng.choice(["0", "4.99", "60", None]),
        "cashback_pct": rng.choice(["0.5", "0.3333", "1.25", None]),
        "data_lancio": rng.choice(
            [None, date(2020, 1, 31), BOUNDARY_DATES[-2], date(2024, 11, 1)]
        ),
    }


def _random_change_record(rng: Random, change_id: int) -> dict:
    customer_id = _random_customer_id(rng)
    operation = rng.choice(["I", "U", "U", "U", "U", "D", "d"])
    return {
        "variazione_id": change_id,
        "variato_il": _random_timestamp(
            rng, rng.choice([_random_date(rng)] * 3 + [date(2024, 8, 31)])
        ),
        "operazione": operation,
        **(
            {"cliente_id": customer_id}
            if operation == "D"
            else _generate_customer(rng, customer_id)
        ),
    }


def _random_transaction_line(rng: Random, line_id: int) -> dict:
    """Generate a transaction file line with randomly corrupted fields."""
    field_variants = [
        (" 0042 ", "movimento_id", "", "-1", "1" * 18, "1" * 19, "٤٢", "42\n", "\t42"),
        ("100", "", "+1", "1.0", '"100"'),
        (
            "2024-02-29",
            "",
            "2023-02-29",
            "1899-12-31",
            "1900-01-01",
            "9999-12-31",
            "2024-2-9",
        ),
        ("PRELIEVO", " prelievo", ""),
        ("FOOD", "", '"a;b"', " FOOD"),
        ("ATM", "  "),
        (
            "-12.5",
            "",
            "12,5",
            "1.",
            ".5",
            "1.234",
            "-0",
            "9" * 16 + ".99",
            "9" * 17,
            "1e3",
        ),
        ("COMPLETATO", "", "COMPLETATO;;", "COMPLETATO\r"),
    ]
    line = ";".join(
        valid if rng.random() < 0.7 else rng.choice(edge_cases)
        for valid, *edge_cases in field_variants
    )
    line = rng.choice([line] * 12 + [None, "", "   ", "\t", line[:15], ";" * 7])
    return {"riga_id": line_id, "nome_file": f"{rng.choice('aab')}.txt", "riga": line}
