"""Tests for the ten rebuild tables, using a small dataset with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from sportello.marts import reports
from sportello.plans.rebuild import Settings, rebuild
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import RAW_TABLE_SCHEMAS
from sportello.sources.warehouse import Warehouse
from tests.support import collect_rows, write_bank

AS_OF_DATE = date(2024, 8, 30)

# Synthetic customers. Transaction 2 is on the 12-month cutoff and ties with 3; 4 is cancelled and
# future-dated; 5 and 6 miss the 6- and 12-month cutoffs by a day; 7 has no matching account.
BANK = {
    "clienti": """
        1,A,Uno,1990-12-31,F,Roma,Lazio,a@example.com,ATTIVO,RETAIL,1,2019-01-10,500000,60000,700
        2,B,Due,1980-01-01,M,Bari,Puglia,b@example.com,CHIUSO,RETAIL,1,2020-05-05,100000,40000,
        3,C,Tre,2000-08-30,F,Pisa,Toscana,,,PRIVATE,2,2024-08-01,,,
        4,D,Quattro,1970-06-15,M,Roma,Lazio,d@example.com,ATTIVO,,,2018-03-03,10000,20000,500
    """,
    "conti": """
        10,1,ATTIVO,1000,500,2019-12-31
        11,1,CHIUSO,-200,,2022-06-01
        20,2,BLOCCATO,50,,2020-05-05
        40,4,ATTIVO,0,0,2018-03-03
    """,
    "movimenti": """
        1,10,2024-08-01,ACCREDITO_STIPENDIO,,WEB,2000,COMPLETATO
        2,10,2023-08-30,PAGAMENTO_CARTA,FOOD,POS,-200,COMPLETATO
        3,11,2024-08-10,BONIFICO_OUT,INVESTMENT,APP,-200,COMPLETATO
        4,10,2024-09-05,BONIFICO_IN,INVESTMENT,APP,40,ANNULLATO
        5,20,2024-02-28,PRELIEVO,,ATM,-60,COMPLETATO
        6,40,2023-08-29,PRELIEVO,HOME,FILIALE,-10,COMPLETATO
        7,99,2024-08-02,BONIFICO_IN,,WEB,999,COMPLETATO
    """,
    "reclami": """
        1,1,CHIUSO,ALTA,ACCETTATO,25,5,2021-01-01
        2,1,IN_LAVORAZIONE,URGENTE,ACCETTATO,,4,2024-03-01
        3,2,APERTO,BASSA,,,3,2024-04-01
    """,
    "pacchetti": """
        1,BASE,RETAIL,5,0.5,2023-12-31
        2,PLUS,PRIVATE,20,1,2024-07-31
        3,EMPTY,RETAIL,9,0,2024-08-01
    """,
}

EXPECTED = {
    "stg_cliente_conti": [
        "1,2,1,800,500,2019-12-31,2022-06-01,5",
        "2,1,0,50,,2020-05-05,2020-05-05,4",
        "4,1,1,0,0,2018-03-03,2018-03-03,6",
    ],
    "stg_cliente_movimenti": [
        "1,4,2040,-400,1640,410,1,2000,1,2,160,2024-09-05",
        "2,1,0,-60,-60,-60,0,0,0,0,0,2024-02-28",
    ],
    "stg_cliente_reclami": [
        "1,2,0,1,1,2,2,0,25,4.5,2024-03-01",
        "2,1,1,0,0,0,0,0,0,3,2024-04-01",
    ],
    "stg_cliente_categoria_spesa": ["1,FOOD,200", "2,,60"],
    "stg_pacchetto_clienti": [
        "1,2,1,1,600000,300000,100000,700,2019-01-10,2020-05-05",
        "2,1,0,0,,,,,2024-08-01,2024-08-01",
    ],
    "stg_pacchetto_reclami": ["1,3,2,25,4,2", "2,0,0,0,,"],
    "dm_pacchetto_performance": [
        "1,BASE,RETAIL,5,0.5,2023-12-31,8,2,1,1,0.5,600000,300000,700,10,120,3,2,1.5,25,4,2,"
        "UNDERPERFORMING",
        "2,PLUS,PRIVATE,20,1,2024-07-31,1,1,0,0,0,0,0,0,20,240,0,0,0,0,,,UNDERPERFORMING",
        "3,EMPTY,RETAIL,9,0,2024-08-01,0,0,0,0,,0,0,0,,,0,0,,0,,,UNDERPERFORMING",
    ],
    "dm_movimenti_mensili_segmento": [
        "2,RETAIL,1,1,0,-60,-60,-60,60,0,0,0,0,1,0,0,0,1,0,0",
        "8,,1,1,0,-10,-10,-10,10,0,0,0,0,1,0,0,0,0,1,0",
        "8,RETAIL,3,1,2000,-400,1600,533.333,800,1,1,0,1,0,1,1,1,0,0,0.666667",
    ],
}


def to_csv_lines(df) -> list[str]:
    def format_field(value) -> str:
        if isinstance(value, (float, Decimal)):
            return f"{float(value):g}"
        return "" if value is None else str(value)

    return sorted(",".join(map(format_field, row)) for row in collect_rows(df))


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory) -> RawLayer:
    tables = {
        table: [
            {
                name: value or None
                for name, value in zip(RAW_TABLE_SCHEMAS[table], line.split(","))
            }
            for line in csv_text.split()
        ]
        for table, csv_text in BANK.items()
    }
    return RawLayer(spark, write_bank(tmp_path_factory.mktemp("bank"), **tables))


@pytest.fixture(scope="module")
def built(raw, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(raw.spark, str(tmp_path_factory.mktemp("warehouse")))
    rebuild(raw, warehouse, Settings(AS_OF_DATE))
    return warehouse


@pytest.fixture(scope="module")
def variants(raw, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(raw.spark, str(tmp_path_factory.mktemp("variants")))
    settings = Settings(
        AS_OF_DATE, completed_only=True, active_only=True, grain="year_month"
    )
    rebuild(raw, warehouse, settings)
    return warehouse


@pytest.mark.parametrize("table", EXPECTED)
def test_table_matches_expected_rows(built, table):
    assert to_csv_lines(built.read(table)) == EXPECTED[table]


def test_enriched_transactions_exclude_cancelled_and_orphan_rows(built):
    enriched_df = built.read("stg_movimenti_arricchiti").select(
        "movimento_id", "cliente_id", "regione"
    )
    assert to_csv_lines(enriched_df) == [
        "1,1,Lazio",
        "2,1,Lazio",
        "3,1,Lazio",
        "5,2,Puglia",
        "6,4,Lazio",
    ]


def test_customer_360_fills_complaints_with_zero_but_not_activity(built):
    mart_df = built.read("dm_cliente_360").select(
        *"cliente_id eta pacchetto_nome num_conti num_movimenti_12m num_reclami_totali".split(),
        *"value_tier churn_risk_reclami engagement_status".split(),
    )
    assert to_csv_lines(mart_df) == [
        "1,34,BASE,2,4,2,HIGH_VALUE,HIGH,POCO_ATTIVO",
        "2,44,BASE,1,1,1,MID_VALUE,LOW,INATTIVO",
        "3,24,PLUS,,,0,MASS,NONE,DORMANT",
        "4,54,,1,,0,MASS_AFFLUENT,NONE,DORMANT",
    ]


def test_totals_are_exact_decimals_and_means_are_doubles(built):
    dtypes = dict(built.read("dm_movimenti_mensili_segmento").dtypes)
    assert dtypes["tot_entrate"] == dtypes["flusso_netto"] == "decimal(28,2)"
    assert dtypes["importo_medio"] == dtypes["pct_digitale"] == "double"
    assert dtypes["mese"] == dtypes["num_movimenti"] == "bigint"


def test_top_customers_sort_null_aum_last(built):
    top_customers_df = reports.top_customers_by_aum(built.read("dm_cliente_360"))
    assert [row.cliente_id for row in top_customers_df.collect()] == [1, 2, 4, 3]


def test_customer_activity_can_be_limited_to_completed_rows(variants):
    kpis_df = variants.read("stg_cliente_movimenti")
    assert (
        to_csv_lines(kpis_df)[0]
        == "1,3,2000,-400,1600,533.333,1,2000,1,1,200,2024-08-10"
    )


def test_revenue_can_be_limited_to_active_customers(variants):
    mart_df = variants.read("dm_pacchetto_performance")
    assert to_csv_lines(mart_df.select("pacchetto_id", "revenue_annua_stimata")) == [
        "1,60",
        "2,0",
        "3,",
    ]


def test_monthly_flows_support_year_month_grain(variants):
    mart_df = variants.read("dm_movimenti_mensili_segmento")
    assert to_csv_lines(mart_df.select("mese", "segmento", "num_movimenti")) == [
        "2023-08-01,,1",
        "2023-08-01,RETAIL,1",
        "2024-02-01,RETAIL,1",
        "2024-08-01,RETAIL,2",
    ]


def test_extract_with_string_ids_and_double_amounts_produces_same_tables(
    raw, warehouse, tmp_path
):
    def get_export_type(column: str, dtype: str) -> str:
        if column.endswith("_id"):
            return "string"
        return {
            "bigint": "int",
            "decimal(18,2)": "double",
            "date": "timestamp_ntz",
        }.get(dtype, dtype)

    for name in BANK:
        df = raw.read(name).drop("registrato_il")
        columns = [
            col(column).cast(get_export_type(column, dtype))
            for column, dtype in df.dtypes
        ]
        df.select(columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    rebuild(RawLayer(raw.spark, str(tmp_path)), warehouse, Settings(AS_OF_DATE))
    assert {
        table: to_csv_lines(warehouse.read(table)) for table in EXPECTED
    } == EXPECTED
