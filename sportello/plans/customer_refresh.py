"""Incremental refresh of the customer 360 mart between rebuilds, limited to affected customers."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sportello.clock import EXTRACT_DATE
from sportello.ingest.change_log import (
    filter_changes_after,
    get_latest_changes,
    get_current_profiles,
)
from sportello.operators.frames import union_by_name
from sportello.operators.owners import filter_by_customers, get_account_owners
from sportello.plans.rebuild import (
    CUSTOMER_MART,
    Settings,
    rebuild,
    recompute_affected_keys,
)
from sportello.sources.arrivals import Arrivals
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import CHANGE_LOG, EXTRACT_TABLES
from sportello.sources.scratch import materialize
from sportello.sources.warehouse import StaleTableError, Warehouse

log = logging.getLogger(__name__)


def refresh_customer_360(
    raw: RawLayer, warehouse: Warehouse, until: datetime | None = None
) -> None:
    """Recompute customers affected by new raw files in an existing mart and its staging tables.

    Reuses the last rebuild's date and settings. The mart is committed last, with a checkpoint of
    the files read, so the refresh is idempotent and an interrupted run starts over. A modified or
    deleted file triggers a full rebuild, since the affected customers cannot be determined.
    """
    metadata = warehouse.notes(CUSTOMER_MART)
    tables = (*EXTRACT_TABLES, CHANGE_LOG)
    settings = Settings.of(metadata)
    if "delivered" in metadata:
        raise StaleTableError(
            f"{CUSTOMER_MART} holds delivered lines that the raw tables lack"
        )
    processed_files = {
        name: Arrivals.load(raw, name, warehouse, metadata["read"].get(name))
        for name in tables
    }
    current_files = {
        name: Arrivals.now(raw, name, until if name == "movimenti" else None)
        for name in tables
    }
    if current_files == processed_files:
        return warehouse.publish(CUSTOMER_MART)
    is_append_only = all(
        current_files[name].extends(processed_files[name]) for name in tables
    )
    if not is_append_only or current_files["pacchetti"] != processed_files["pacchetti"]:
        log.warning("raw files or packages have changed; rebuilding %s", CUSTOMER_MART)
        rebuild(raw, warehouse, settings, [CUSTOMER_MART], until=until)
        return refresh_customer_360(raw, warehouse, until)

    new_rows = {
        name: current_files[name].since(processed_files[name]) for name in tables
    }
    inputs = {name: current_files[name].rows() for name in tables}
    change_dfs = [new_rows["clienti"], new_rows["conti"], new_rows["reclami"]]
    change_dfs.append(get_account_owners(new_rows["movimenti"], inputs["conti"]))
    change_dfs.append(filter_changes_after(new_rows[CHANGE_LOG], settings.as_of))
    affected_customers = materialize(
        union_by_name(df.select("cliente_id") for df in change_dfs).distinct()
    )

    # Resolve profiles from the full change log since the extract, as entries can arrive out of order.
    latest_changes = get_latest_changes(
        filter_by_customers(
            filter_changes_after(inputs[CHANGE_LOG], settings.as_of), affected_customers
        )
    )
    unchanged = inputs["clienti"].join(latest_changes, "cliente_id", "left_anti")
    inputs["clienti"] = unchanged.unionByName(get_current_profiles(latest_changes))
    checkpoints = {
        name: arrivals.save(warehouse) for name, arrivals in current_files.items()
    }
    recompute_affected_keys(
        inputs, warehouse, CUSTOMER_MART, affected_customers, {"read": checkpoints}
    )


def run_customer_360_incremental_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
    first_build_until: datetime = datetime(2024, 8, 24),
) -> DataFrame:
    """Incrementally refresh the customer 360 mart from new transactions and customer changes.

    If the warehouse has no full rebuild for `as_of`, one runs first on the transactions recorded
    before `first_build_until`. The final result does not depend on that cutoff.
    """
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    metadata = warehouse.notes(CUSTOMER_MART)
    if "read" not in metadata or Settings.of(metadata).as_of != as_of:
        rebuild(
            raw, warehouse, Settings(as_of), [CUSTOMER_MART], until=first_build_until
        )
    refresh_customer_360(raw, warehouse)
    return warehouse.read(CUSTOMER_MART).select(
        "cliente_id",
        "segmento",
        "aum",
        "pacchetto_nome",
        "value_tier",
        "num_movimenti_12m",
        "engagement_status",
        "num_reclami_totali",
    )
