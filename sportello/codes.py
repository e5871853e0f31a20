"""Code values in the raw tables that the jobs depend on.

These lists are not exhaustive. Codes are matched exactly, including case and whitespace.
"""

# Customer, account or complaint status (stato).
ACTIVE = "ATTIVO"
CLOSED = "CHIUSO"
OPEN = "APERTO"
IN_PROGRESS = "IN_LAVORAZIONE"

# Transaction status (stato).
COMPLETED = "COMPLETATO"
PENDING = "IN_ATTESA"
REJECTED = "RIFIUTATO"

# Transaction type (tipo_operazione).
SALARY = "ACCREDITO_STIPENDIO"
CARD_PAYMENT = "PAGAMENTO_CARTA"
TRANSFER_IN = "BONIFICO_IN"
TRANSFER_OUT = "BONIFICO_OUT"
WITHDRAWAL = "PRELIEVO"
DEPOSIT = "VERSAMENTO"
DIRECT_DEBIT = "ADDEBITO_DIRETTO"
FEE = "COMMISSIONE"
TYPES = (
    SALARY,
    CARD_PAYMENT,
    TRANSFER_IN,
    TRANSFER_OUT,
    WITHDRAWAL,
    DEPOSIT,
    DIRECT_DEBIT,
    FEE,
)

# Transaction category (categoria).
INVESTMENT = "INVESTMENT"

# Transaction channel (canale): channels reported in the marts, followed by the minor channels.
CHANNELS = ("APP", "WEB", "POS", "ATM", "FILIALE")
DIGITAL_CHANNELS = ("APP", "WEB")
SYSTEM_CHANNEL = "SISTEMA"
MINOR_CHANNELS = ("TELEFONO", SYSTEM_CHANNEL)

# Complaint priority (priorita) and outcome (esito).
HIGH_PRIORITIES = ("ALTA", "URGENTE")
ACCEPTED = "ACCETTATO"
REFUSED = "RIFIUTATO"

# Operation type in the customer change log (operazione).
INSERTION = "I"
DELETION = "D"
