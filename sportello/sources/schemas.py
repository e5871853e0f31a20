"""Raw table schemas. Amounts are in euros; timestamps are timezone-naive and represent UTC."""

CUSTOMERS_SCHEMA = {
    "cliente_id": "bigint",
    "nome": "string",
    "cognome": "string",
    "data_nascita": "date",
    "genere": "string",
    "citta": "string",
    "regione": "string",
    "email": "string",
    "stato": "string",
    "segmento": "string",
    "pacchetto_id": "bigint",
    "data_apertura": "date",
    "aum": "decimal(18,2)",
    "reddito_annuo": "decimal(18,2)",
    "score_credito": "bigint",
}

ACCOUNTS_SCHEMA = {
    "conto_id": "bigint",
    "cliente_id": "bigint",
    "stato": "string",
    "saldo": "decimal(18,2)",
    "fido_accordato": "decimal(18,2)",
    "data_apertura": "date",
}

# Transaction fields in delimited-file order; the raw table adds the arrival timestamp.
TRANSACTION_FIELDS = {
    "movimento_id": "bigint",
    "conto_id": "bigint",
    "data_operazione": "date",
    "tipo_operazione": "string",
    "categoria": "string",
    "canale": "string",
    "importo": "decimal(18,2)",
    "stato": "string",
}
TRANSACTIONS_SCHEMA = {**TRANSACTION_FIELDS, "registrato_il": "timestamp_ntz"}

COMPLAINTS_SCHEMA = {
    "reclamo_id": "bigint",
    "cliente_id": "bigint",
    "stato": "string",
    "priorita": "string",
    "esito": "string",
    "rimborso_importo": "decimal(18,2)",
    "soddisfazione": "bigint",
    "data_apertura": "date",
}

PACKAGES_SCHEMA = {
    "pacchetto_id": "bigint",
    "nome": "string",
    "segmento": "string",
    "canone_mensile": "decimal(18,2)",
    "cashback_pct": "decimal(9,4)",
    "data_lancio": "date",
}

CUSTOMER_CHANGES_SCHEMA = {
    "variazione_id": "bigint",
    "variato_il": "timestamp_ntz",
    "operazione": "string",
    **CUSTOMERS_SCHEMA,
}

TRANSACTION_LINES_SCHEMA = {
    "riga_id": "bigint",
    "nome_file": "string",
    "riga": "string",
}

RAW_TABLE_SCHEMAS = {
    "clienti": CUSTOMERS_SCHEMA,
    "conti": ACCOUNTS_SCHEMA,
    "movimenti": TRANSACTIONS_SCHEMA,
    "reclami": COMPLAINTS_SCHEMA,
    "pacchetti": PACKAGES_SCHEMA,
    "clienti_variazioni": CUSTOMER_CHANGES_SCHEMA,
    "movimenti_tracciato": TRANSACTION_LINES_SCHEMA,
}

# Source extract tables used to build the marts.
EXTRACT_TABLES = ("clienti", "conti", "movimenti", "reclami", "pacchetti")
CHANGE_LOG = "clienti_variazioni"


def get_schema_ddl(table: str) -> str:
    """Return a raw table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in RAW_TABLE_SCHEMAS[table].items()
    )
