"""Synthetic inputs covering both sides of each report's boundaries, with hand-calculated results.

Expected results have one row per line, with space-separated values and ``-`` for null.
"""

from typing import NamedTuple

MONEY, AMOUNT = "decimal(28,2)", "decimal(18,2)"
SALARY = "ACCREDITO_STIPENDIO"
CARD = "PAGAMENTO_CARTA"


class Example(NamedTuple):
    """Input tables and expected output for one report.

    `types` lists the expected column types; `rows` holds the rows expected to match `where`.
    """

    bank: dict[str, list[dict]]
    types: str
    rows: str
    where: str = "true"


def paid(account_id: int | None, day: str | None, amount=-1, **overrides) -> dict:
    row = dict(movimento_id=1, conto_id=account_id, data_operazione=day, importo=amount)
    return row | dict(stato="COMPLETATO", registrato_il="2024-08-30") | overrides


def make_complaint(
    customer_id: int | None, day: str | None = None, complaint_id: int = 1, **fields
) -> dict:
    return dict(
        reclamo_id=complaint_id, cliente_id=customer_id, data_apertura=day, **fields
    )


def logged(*changes: tuple) -> list[dict]:
    """Build change log rows with sequential IDs from (customer, timestamp, operation, profile)."""
    return [
        dict(
            variazione_id=change_id,
            cliente_id=customer,
            variato_il=ts,
            operazione=op,
            **profile,
        )
        for change_id, (customer, ts, op, profile) in enumerate(changes, 1)
    ]


def bank(*profiles: dict, **tables: list[dict]) -> dict[str, list[dict]]:
    """Build input tables with one customer and one account per profile, sharing IDs 1, 2, ..."""
    customers = [dict(cliente_id=n, **profile) for n, profile in enumerate(profiles, 1)]
    accounts = [dict(conto_id=n, cliente_id=n) for n in range(1, len(profiles) + 1)]
    return dict(clienti=customers, conti=accounts) | tables


EXAMPLES = {
    "account_monthly_balances": Example(
        bank(
            conti=[dict(conto_id=1, saldo=100), dict(conto_id=2)],
            movimenti=[
                paid(1, "2024-06-11", 130),
                paid(1, "2024-08-30", 30),
                paid(1, "2024-08-31", 999),
                paid(1, "2024-07-01", 999, stato="RIFIUTATO"),
            ],
        ),
        f"bigint date {MONEY} {MONEY} double bigint",
        """1 2024-05-01 -60 -60 -60 31
           1 2024-06-01 70 -60 26.6666666667 10
           1 2024-07-01 70 70 70 0""",
        "mese >= '2024-05-01'",
    ),
    "overdraft_episodes": Example(
        bank(
            conti=[dict(conto_id=1, cliente_id=7, saldo="-50.01", fido_accordato=50)],
            movimenti=[
                paid(1, "2023-09-02", 30),
                paid(1, "2024-02-28", -5),
                paid(1, "2024-03-01", 5),
                paid(1, "2024-08-30", "-0.01"),
            ],
        ),
        f"bigint bigint date date bigint {MONEY} boolean",
        """1 7 2023-08-30 2023-09-01 3 30 false
           1 7 2024-02-28 2024-02-29 2 5 false
           1 7 2024-08-30 2024-08-30 1 0.01 true""",
    ),
    "rolling_active_customers": Example(
        bank(
            {},
            {},
            movimenti=[
                paid(1, "2023-08-01", canale="WEB"),
                *[paid(2, "2023-08-25")] * 2,
            ]
            + [paid(2, "2023-09-02", canale="APP")],
        ),
        "date string bigint bigint bigint bigint",
        """2023-08-30 - 0 1 2 1
           2023-08-31 - 0 1 1 0
           2023-09-01 - 0 0 1 0
           2023-09-02 - 1 1 1 1""",
        "giorno <= '2023-09-02'",
    ),
    "unusual_debits": Example(
        bank(
            movimenti=[
                paid(account_id, "2024-01-01") for account_id in [1, 2] * 10 + [3] * 9
            ]
            + [
                paid(1, "2024-03-31", -10),
                paid(1, "2024-03-31", "-10.01", movimento_id=2),
            ]
            + [paid(2, "2024-04-01", -500), paid(3, "2024-01-02", -500)]
        ),
        f"bigint bigint date {AMOUNT} bigint double",
        "2 1 2024-03-31 -10.01 10 1",
    ),
    "churn_risk_backtest": Example(
        bank(
            dict(stato="CHIUSO", aum=9999),
            dict(stato="ATTIVO"),
            dict(stato="ATTIVO", aum=10_000),
            dict(aum=1),
            reclami=[make_complaint(1, priorita="ALTA")] * 2 + [make_complaint(3)] * 3,
        ),
        f"string string bigint bigint double double {MONEY}",
        """MASS HIGH 1 1 1 2 9999
           MASS NONE 1 0 0 0 0
           MASS_AFFLUENT MEDIUM 1 0 0 - 0""",
    ),
    "cohort_activity_retention": Example(
        bank(
            *(
                dict(data_apertura=day)
                for day in ("2024-06-01", "2024-06-30", "2021-12-31")
            ),
            movimenti=[
                paid(1, "2024-05-31"),
                paid(2, "2024-06-01"),
                paid(3, "2024-07-01"),
            ]
            + [paid(1, "2024-08-31"), paid(2, "2024-08-01"), paid(2, "2024-08-02")],
        ),
        "date bigint bigint bigint double",
        """2024-06-01 0 2 1 0.5
           2024-06-01 1 2 0 0
           2024-06-01 2 2 2 1""",
    ),
    "complaint_activity_impact": Example(
        bank(
            {},
            reclami=[
                make_complaint(1, "2024-06-01", esito="ACCETTATO"),
                make_complaint(1, "2024-06-01"),
            ]
            + [make_complaint(2, "2024-06-02")],
            movimenti=[
                paid(1, "2024-03-02", 1),
                paid(1, "2024-03-03", 2),
                paid(1, "2024-06-01", 4),
            ]
            + [paid(1, "2024-08-30", 8), paid(1, "2024-08-31", 16)],
        ),
        f"bigint date bigint boolean bigint bigint {MONEY} {MONEY} boolean",
        """1 2024-06-01 2 true 1 1 2 8 true
           2 2024-06-02 1 false 0 0 0 0 false""",
    ),
    "complaint_backlog_ageing": Example(
        bank(
            dict(pacchetto_id=5, aum=70),
            reclami=[
                make_complaint(1, day, stato="APERTO")
                for day in ("2024-07-31", "2024-07-30", "2024-06-01", "2024-05-31")
            ]
            + [
                make_complaint(1, "2020-01-01", 2, stato=status)
                for status in ("APERTO", "CHIUSO")
            ]
            + [make_complaint(9, None, 3, stato="IN_LAVORAZIONE", priorita="ALTA")],
        ),
        f"bigint string bigint bigint bigint bigint bigint {MONEY}",
        """5 - 4 1 2 1 91 70
           - ALTA 1 0 0 0 - 0""",
    ),
    "completed_only_engagement": Example(
        bank(
            {},
            {},
            movimenti=[paid(1, "2024-02-29", stato="RIFIUTATO")] * 9
            + [paid(1, "2024-02-28", 5), paid(2, "2023-08-29")],
        ),
        f"bigint bigint {MONEY} string bigint {MONEY} string",
        """1 10 -4 ATTIVO 1 5 INATTIVO
           2 0 - DORMANT 0 - DORMANT""",
    ),
    "customer_label_cube": Example(
        bank(dict(segmento="A", aum=500_000, stato="CHIUSO"), {}),
        f"bigint string string string string bigint bigint {MONEY}",
        """0 A HIGH_VALUE NONE DORMANT 1 1 500000
           0 - MASS NONE DORMANT 1 0 -
           7 A - - - 1 1 500000
           7 - - - - 1 0 -
           15 - - - - 2 1 500000""",
        "livello IN (0, 7, 15)",
    ),
    "customer_rfm_scores": Example(
        bank(
            *[{}] * 4,
            movimenti=[paid(1, "2023-08-30", -9), *[paid(2, "2024-08-30", -2)] * 2]
            + [
                paid(3, "2024-08-30", -5),
                paid(4, "2024-08-31"),
                paid(4, "2024-01-01", 5),
            ],
        ),
        f"bigint date bigint {MONEY} bigint bigint bigint",
        """1 2023-08-30 1 9 1 1 4
           2 2024-08-30 2 4 2 4 1
           3 2024-08-30 1 5 2 1 2""",
    ),
    "dormant_reactivations": Example(
        bank(
            {},
            {},
            movimenti=[
                paid(1, "2023-02-28"),
                paid(1, "2023-08-31"),
                paid(2, "2023-02-27"),
            ]
            + [
                paid(2, day)
                for day in ("2023-08-31", "2023-11-28", "2023-11-29", "2024-08-31")
            ],
        ),
        "bigint date date bigint bigint",
        "2 2023-08-31 2023-02-27 185 2",
    ),
    "engagement_projection": Example(
        bank({}, {}, movimenti=[paid(1, "2024-07-31"), paid(2, "2024-08-01")]),
        "string bigint string double",
        """- 0 DORMANT 1
           - 0 POCO_ATTIVO 1
           - 2 DORMANT 0.25
           - 2 POCO_ATTIVO 1.75""",
        "passo IN (0, 2) AND clienti_attesi > 0",
    ),
    "flows_by_historic_segment": Example(
        bank(
            dict(segmento="NOW"),
            clienti_variazioni=logged(
                (1, "2024-03-10T23:59:59", "U", dict(segmento="TIED")),
                (1, "2024-03-10T23:59:59", "U", dict(segmento="THEN")),
                (1, "2024-03-11", "D", {}),
            ),
            movimenti=[paid(1, f"2024-03-{day:02}", day) for day in (9, 10, 12)],
        ),
        f"date string bigint bigint {MONEY} bigint",
        """2024-03-01 NOW 1 1 9 0
           2024-03-01 THEN 2 1 22 2""",
    ),
    "investment_prospects": Example(
        bank(
            *[dict(stato="SOSPESO")] * 4,
            conti=[
                dict(conto_id=n, cliente_id=n, saldo=10_000 - (n == 2))
                for n in range(1, 5)
            ],
            movimenti=[
                paid(n, "2023-08-30", 900, tipo_operazione=SALARY) for n in range(1, 5)
            ]
            + [paid(1, "2023-08-29", categoria="INVESTMENT")]
            + [paid(3, "2023-08-30", categoria="INVESTMENT")],
            reclami=[
                make_complaint(1, stato="CHIUSO"),
                make_complaint(4, stato="APERTO"),
            ],
        ),
        f"bigint string {MONEY} bigint {MONEY}",
        "1 - 10000 1 900",
    ),
    "late_arrival_profile": Example(
        bank(
            movimenti=[
                paid(None, "2024-01-01", 3, registrato_il=f"{day}T23:00")
                for day in "2023-12-31 2024-01-01 2024-01-08 2024-01-09 2024-01-31".split()
                + ["2024-02-01"]
            ]
        ),
        f"date string bigint bigint bigint bigint bigint bigint bigint {MONEY}",
        "2024-01-01 - 1 1 1 2 1 31 1 3",
    ),
    "main_channel_migration": Example(
        bank(
            *[{}] * 3,
            movimenti=[
                paid(1, "2022-08-30", canale=channel) for channel in ("WEB", "ATM")
            ]
            + [paid(1, "2023-08-30", canale="APP"), paid(2, "2023-08-29", canale="ATM")]
            + [
                paid(2, "2024-08-31", canale="POS"),
                paid(3, "2024-01-01", canale="SISTEMA"),
            ],
        ),
        "string string string bigint double",
        """- ATM APP 1 0.5
           - ATM - 1 0.5
           - - - 1 1""",
    ),
    "orphan_transaction_quarantine": Example(
        bank(
            {},
            conti=[
                dict(conto_id=n, cliente_id=owner)
                for n, owner in enumerate((1, None, 9), 1)
            ],
            movimenti=[
                paid(account_id, None, stato="X") for account_id in (1, 2, 3, 4, None)
            ],
        ),
        f"bigint bigint bigint date {AMOUNT} string timestamp_ntz string",
        """1 2 - - -1 X 2024-08-30 NO_OWNER
           1 3 9 - -1 X 2024-08-30 UNKNOWN_OWNER
           1 4 - - -1 X 2024-08-30 UNKNOWN_ACCOUNT
           1 - - - -1 X 2024-08-30 NO_ACCOUNT_ID""",
    ),
    "package_net_margin": Example(
        bank(
            *(
                dict(pacchetto_id=1, stato=status)
                for status in ("ATTIVO", "CHIUSO", None)
            ),
            pacchetti=[dict(pacchetto_id=1, canone_mensile=2, cashback_pct=1)]
            + [dict(pacchetto_id=2)],
            movimenti=[paid(2, "2023-08-30", -300, tipo_operazione=CARD)]
            + [
                paid(3, day, 100, tipo_operazione=CARD)
                for day in ("2023-08-29", "2024-09-01")
            ],
            reclami=[
                make_complaint(1, day, rimborso_importo=5)
                for day in ("2023-08-29", "2023-08-30")
            ],
        ),
        f"bigint {MONEY} {MONEY} {MONEY} {MONEY} {MONEY} {MONEY}",
        """1 24 24 200 2 5 17
           2 0 0 0 0 0 0""",
    ),
    "package_segment_fit": Example(
        bank(
            dict(pacchetto_id=1, segmento="A", stato="CHIUSO"),
            *(dict(pacchetto_id=1, segmento=segment) for segment in ("A", "a", None)),
            dict(pacchetto_id=9),
            pacchetti=[dict(pacchetto_id=1, segmento="A")],
            reclami=[make_complaint(1, soddisfazione=score) for score in (1, 4, None)],
        ),
        "bigint string string boolean bigint double double double double",
        """1 A A true 2 0.5 0.5 1.5 2.5
           1 a A false 1 0.25 0 0 -
           1 - A false 1 0.25 0 0 -""",
    ),
    "package_survival": Example(
        bank(
            clienti_variazioni=logged(
                *((n, "2024-05-31", "I", dict(pacchetto_id=1)) for n in (1, 2, 3)),
                (4, "2024-07-31", "I", dict(pacchetto_id=1)),
                (5, "2024-01-01", "U", dict(pacchetto_id=1)),
                (1, "2024-06-01", "U", dict(stato="CHIUSO")),
                (2, "2024-08-30T23:59", "D", {}),
                (3, "2024-08-31", "D", {}),
            )
        ),
        "bigint bigint bigint bigint bigint double",
        """1 1 4 1 1 0.75
           1 3 2 1 1 0.375""",
    ),
    "package_switches": Example(
        bank(
            pacchetti=[dict(pacchetto_id=1, canone_mensile=3)],
            clienti_variazioni=logged(
                (1, "2024-01-31", "I", dict(pacchetto_id=1)),
                (1, "2024-02-01", "U", dict(pacchetto_id=2)),
                (1, "2024-02-01", "U", {}),
                (1, "2024-02-02", "U", dict(pacchetto_id=1)),
                (1, "2024-02-03", "U", {}),
                (1, "2024-02-04", "D", {}),
                (1, "2024-02-05", "I", dict(pacchetto_id=2)),
            ),
        ),
        f"date bigint bigint bigint bigint {MONEY}",
        """2024-02-01 1 - 2 1 -6
           2024-02-01 - 1 1 1 3""",
    ),
    "raw_column_profile": Example(
        bank(
            conti=[
                dict(conto_id=n, stato=s)
                for n, s in enumerate(["A", "A", "a", "", None])
            ]
        ),
        "string string bigint bigint bigint bigint bigint",
        """conti stato 5 1 3 2 2
           conti saldo 5 5 0 0 0
           clienti aum 0 0 0 0 0""",
        "colonna IN ('saldo', 'aum') OR (tabella, colonna) = ('conti', 'stato')",
    ),
    "raw_quality_report": Example(
        bank(
            dict(pacchetto_id=9, data_nascita="2000-01-01", data_apertura="2000-01-01"),
            dict(stato="CHIUSO", data_nascita="2000-01-02", data_apertura="2000-01-01"),
            conti=[
                dict(
                    conto_id=1, cliente_id=2, stato="ATTIVO", data_apertura="2024-08-30"
                )
            ]
            + [dict(conto_id=2)],
            movimenti=[paid(None, None)]
            + [
                paid(1, f"2024-08-{day}", 30 - day, tipo_operazione=SALARY)
                for day in (29, 30, 31)
            ],
            reclami=[
                make_complaint(1, None, score, soddisfazione=score)
                for score in (0, 1, 5, 6)
            ]
            + [make_complaint(9, esito="ACCETTATO")],
        ),
        "string string bigint bigint",
        """clienti UNKNOWN_PACKAGE 2 1
           clienti BORN_AFTER_OPENING 2 1
           conti NO_CUSTOMER 2 1
           conti ACTIVE_OF_CLOSED 2 1
           movimenti REPEATED_ID 4 3
           movimenti NO_ACCOUNT 4 1
           movimenti MISSING_VALUE 4 1
           movimenti FUTURE_DATE 4 1
           movimenti BEFORE_OPENING 4 1
           movimenti WRONG_SIGN 4 1
           reclami REPEATED_ID 5 1
           reclami NO_CUSTOMER 5 1
           reclami SCORE_RANGE 5 2
           reclami ACCEPTED_NOT_CLOSED 5 1""",
    ),
    "recurring_payments": Example(
        bank(
            movimenti=[
                paid(1, f"2024-{day}")
                for day in "03-01 04-26 05-22 06-26 07-26".split()
            ]
            + [
                paid(2, f"2024-{day}")
                for day in "03-01 04-26 05-21 06-25 07-25".split()
            ]
            + [
                paid(3, f"2024-{day}")
                for day in "04-25 05-25 05-25 06-25 07-25".split()
            ]
            + [paid(4, f"2024-{day}") for day in "05-31 06-30 07-31 08-31".split()]
        ),
        f"bigint string {AMOUNT} bigint bigint date date boolean",
        """1 - -1 5 3 2024-03-01 2024-07-26 true
           3 - -1 4 3 2024-04-25 2024-07-25 false""",
    ),
    "regional_category_spend": Example(
        bank(
            dict(regione="R"),
            {},
            movimenti=[
                paid(1, "2023-08-30", -4, categoria=category) for category in ("A", "B")
            ]
            + [paid(1, "2024-01-01", -2), paid(2, "2024-01-01", -10, categoria="A")]
            + [paid(2, "2023-08-29", -99), paid(2, "2024-01-01", 99)],
        ),
        f"string string {MONEY} bigint bigint double double",
        """R A 4 1 1 0.4 0.571428571429
           R B 4 1 1 0.4 2
           R - 2 1 3 0.2 2
           - A 10 1 1 1 1.428571428571""",
    ),
    "register_log_check": Example(
        bank(
            dict(aum=1),
            dict(aum=1, citta="X"),
            {},
            clienti_variazioni=logged(
                (1, "2024-08-30", "U", dict(aum=1)),
                (1, "2024-08-31", "D", {}),
                *((n, "2024-01-01", op, {}) for n, op in enumerate("UDID", 2)),
            ),
        ),
        "bigint bigint timestamp_ntz string string",
        """1 1 2024-08-30 OK -
           2 3 2024-01-01 DIFFERENT citta,aum
           3 4 2024-01-01 NOT_DELETED -
           4 5 2024-01-01 NOT_REGISTERED -
           5 6 2024-01-01 OK -""",
    ),
    "repeat_complaint_rates": Example(
        bank(
            reclami=[
                make_complaint(n, "2024-07-31", n, stato="CHIUSO") for n in (1, 2, 3, 4)
            ]
            + [
                make_complaint(1, "2024-08-30", 5),
                make_complaint(2, "2024-08-31", 6),
                make_complaint(3, "2024-07-31", 7),
            ]
            + [make_complaint(4, "2024-08-01", 4, stato="CHIUSO")]
        ),
        "string string bigint bigint double",
        "- - 4 1 0.25",
    ),
    "retention_call_list": Example(
        bank(
            *[dict(stato="ATTIVO", aum=100_000)] * 4,
            dict(stato="ATTIVO", aum="99999.99"),
            dict(aum=900_000),
            movimenti=[
                paid(1, "2024-02-29"),
                paid(2, "2024-02-28"),
                paid(4, "2024-02-29"),
            ],
            reclami=[make_complaint(1)] * 3
            + [make_complaint(3, priorita="URGENTE"), make_complaint(4)] * 2,
        ),
        f"string bigint bigint {AMOUNT} string bigint date",
        """- 1 1 100000 RECLAMI 3 2024-02-29
           - 2 2 100000 INATTIVITA 0 2024-02-28
           - 3 3 100000 ENTRAMBI 2 -""",
    ),
    "revision_impact": Example(
        bank(
            movimenti=[paid(1, "2024-01-05", 7)] * 2
            + [paid(1, "2024-01-06", 20, movimento_id=2, registrato_il="2024-01-06")]
            + [paid(1, "2024-01-06", 20, movimento_id=2, stato="STORNATO")]
        ),
        f"date bigint {MONEY} bigint {MONEY} bigint {MONEY}",
        "2024-01-01 3 34 1 7 2 27",
    ),
    "salary_interruptions": Example(
        bank(
            *[{}] * 4,
            movimenti=[
                paid(account_id, f"2024-0{month}-27", 10, tipo_operazione=SALARY)
                for account_id, months in enumerate(["1236", "3458", "1235", "456"], 1)
                for month in months
            ],
        ),
        f"bigint date date bigint {MONEY} date",
        """1 2024-01-01 2024-03-01 3 30 2024-06-01
           2 2024-03-01 2024-05-01 3 30 -""",
    ),
    "segment_flow_time_series": Example(
        bank(
            {},
            movimenti=[
                paid(1, "2023-01-31", 6),
                paid(1, "2024-01-01", 4),
                paid(1, "2024-01-01"),
            ],
        ),
        f"string date bigint bigint {MONEY} {MONEY} {MONEY} {MONEY} double double",
        """- 2023-01-01 1 1 6 0 6 6 6 -
           - 2023-02-01 0 0 0 0 0 6 3 -
           - 2024-01-01 2 1 4 -1 3 9 1 2""",
        "month(mese) <= 2",
    ),
    "transaction_size_percentiles": Example(
        bank(
            {}, movimenti=[paid(1, None, amount) for amount in (*range(-100, 1), None)]
        ),
        f"string string bigint {AMOUNT} {AMOUNT} {AMOUNT} {AMOUNT}",
        "- - 101 50 90 99 100",
    ),
    "value_tier_calibration": Example(
        bank(*(dict(aum=aum) for aum in (1, 100, 5_000, 20_000, 0))),
        "bigint string string double",
        """1 MASS MASS 10
           2 MASS MASS 10
           3 MASS MASS_AFFLUENT 10000
           4 MASS_AFFLUENT MASS_AFFLUENT 10000""",
    ),
}
