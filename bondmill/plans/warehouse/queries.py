"""Trial runs of the warehouse jobs, each against a scratch copy of the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    lit,
    when,
)

from bondmill.model import (
    CONTRACTS,
    CUSTOMERS,
    ENTITIES,
    FACTS,
    MONEY_TOTAL,
    Delivery,
    Entity,
)
from bondmill.operators.frames import union_all
from bondmill.operators.joins import anti_join
from bondmill.plans.rates.snapshots import (
    get_cdi_with_fallback,
    read_snapshot,
    refresh_snapshots,
    create_scratch_snapshots,
)
from bondmill.plans.report.datasets import compute_warehouse_indicators
from bondmill.plans.warehouse.controls import (
    reconcile_quarantine,
    compute_table_totals,
    compute_totals_by_month,
)
from bondmill.plans.warehouse.history import build_status_history
from bondmill.plans.warehouse.job import report_after_load, run_warehouse_job
from bondmill.plans.warehouse.kpi import KPI_TABLE, rebuild_kpi
from bondmill.plans.warehouse.load import (
    LoadAttempt,
    insert_contract_feed,
    load_atomically,
    load_delivery,
)
from bondmill.plans.warehouse.merge import merge_contracts
from bondmill.plans.warehouse.pending import schedule_record_loads
from bondmill.plans.warehouse.quarantine import summarize_quarantine
from bondmill.plans.warehouse.schema import (
    SOURCE_DELIVERY,
    SOURCE_LINE,
    YIELD_COLUMN,
    get_current_schema,
    pending_table_name,
    read_tables,
    trial_warehouse,
)
from bondmill.plans.warehouse.validation import clean_records
from bondmill.sources.dataset import Dataset
from bondmill.sources.rate_answers import CDI
from bondmill.sources.replay import split_into_ranges, delivered_files
from bondmill.sources.store import Release, TableStore

DELIVERIES = (1, 2)
TRIAL_DATABASE = "trial_warehouse"


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the delivered CSV files and return every row with an ``inserted`` flag."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    with delivered_files(spark, dataset.delivery()) as folder:
        run_warehouse_job(warehouse, folder)
    return union_all(
        df.select(
            entity.label,
            "id",
            entity.parent_id,
            col(entity.date).alias("ref_date"),
            col(entity.amount).alias("amount"),
            col(SOURCE_LINE).isNotNull().alias("inserted"),
        )
        for entity, df in read_tables(warehouse.latest()).items()
    )


def warehouse_load_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an atomic load, retry without the violating records, and summarize both attempts."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    delivery = dataset.delivery()
    first_attempt = load_atomically(warehouse, delivery)
    first_summary = _summarize_attempt(1, delivery, first_attempt, warehouse.latest())
    retry_delivery = first_attempt.without_violations(delivery)
    second_attempt = load_atomically(warehouse, retry_delivery)
    return first_summary.union(
        _summarize_attempt(2, retry_delivery, second_attempt, warehouse.latest())
    )


def _summarize_attempt(
    number: int, delivery: Delivery, attempt: LoadAttempt, after: Release
) -> DataFrame:
    input_counts = union_all(
        records.agg(entity.label, count("*").alias("offered"))
        for entity, records in delivery.items()
    )
    return (
        input_counts.join(compute_table_totals(read_tables(after)), "entity")
        .join(attempt.violations.groupBy("entity").count(), "entity", "left")
        .select(
            lit(number).alias("attempt"),
            "entity",
            "offered",
            coalesce("count", lit(0)).alias("violations"),
            lit(attempt.committed).alias("committed"),
            "row_count",
            "amount_total",
        )
    )


def warehouse_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the warehouse from the delivery, and return its monthly control totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    load_delivery(warehouse, dataset.delivery(), truncate=True)
    return union_all(
        compute_totals_by_month(df, entity.date, entity.amount).select(
            entity.label, "*"
        )
        for entity, df in read_tables(warehouse.latest()).items()
    )


def warehouse_load_with_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers and contracts, estimating each new contract's yield from its start month's CDI."""
    dataset = Dataset(spark, data_dir)
    entities = (CUSTOMERS, CONTRACTS)
    warehouse = trial_warehouse(dataset, entities)
    cdi = get_cdi_with_fallback(
        create_scratch_snapshots(dataset, [CDI]), dataset.rate_answers
    )
    load_delivery(warehouse, dataset.delivery(entities), cdi=cdi)
    return warehouse.read(CONTRACTS.table).select(*get_current_schema(CONTRACTS))


def warehouse_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery, publish the report, and return the key indicators before and after the load."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    before = compute_warehouse_indicators(warehouse.latest()).withColumnRenamed(
        "figure", "value_before"
    )
    load_delivery(warehouse, dataset.delivery())
    report_after_load(warehouse, TableStore.scratch(spark))
    after = compute_warehouse_indicators(warehouse.latest()).withColumnRenamed(
        "figure", "value_after"
    )
    return before.join(after, "indicador").select(
        "indicador", "value_before", "value_after"
    )


def load_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery and return reject counts by entity and reason for the sender."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    load_delivery(warehouse, dataset.delivery())
    return summarize_quarantine(warehouse.latest())


def customer_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the customers and return the dimension, with the source line of each new row."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, [CUSTOMERS])
    load_delivery(warehouse, dataset.delivery([CUSTOMERS]))
    return warehouse.read(CUSTOMERS.table).drop(SOURCE_DELIVERY)


def monthly_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the KPI table and return contributions by contract start month, sorted by month."""
    with trial_warehouse(Dataset(spark, data_dir), [CONTRACTS]).change() as release:
        rebuild_kpi(release)
    return release.read(KPI_TABLE).orderBy(asc_nulls_last("mes"))


def kpi_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the contract records in incremental batches and return each month's KPI before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, [CONTRACTS])
    with warehouse.change() as release:
        rebuild_kpi(release)
    before = release.read(KPI_TABLE).withColumnRenamed("total_mensal", "total_before")
    inserted = []
    for batch in split_into_ranges(dataset.raw(CONTRACTS), "linha"):
        with warehouse.change() as release:
            inserted.append(insert_contract_feed(release, batch))
    inserted_totals = compute_totals_by_month(
        union_all(inserted), CONTRACTS.date, CONTRACTS.amount
    )
    return (
        union_all([before, inserted_totals, warehouse.read(KPI_TABLE)])
        .groupBy("mes")
        .agg(
            F.max("total_before").alias("total_before"),
            coalesce(F.max("row_count"), lit(0)).alias("added"),
            F.max("total_mensal").alias("total_mensal"),
        )
    )


def contract_merge_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record of each contract; return the table with each row's outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, [CONTRACTS])
    outcomes = merge_contracts(warehouse, dataset.raw(CONTRACTS)).select(
        "id", "outcome"
    )
    merged = warehouse.read(CONTRACTS.table).select(*CONTRACTS.stored_layout)
    return merged.join(outcomes, "id", "left").fillna({"outcome": "unchanged"})


def contract_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's status periods with their start and end dates."""
    return build_status_history(Dataset(spark, data_dir).raw(CONTRACTS))


def late_parent_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load date of each new contract, prize and redemption, and the days it waits for a parent."""
    dataset = Dataset(spark, data_dir)
    with trial_warehouse(dataset).change() as release:
        scheduled = schedule_record_loads(release, dataset.delivery())
    wait_days = datediff("load_day", "sent_day").alias("waited_days")
    return union_all(
        scheduled[entity].select(entity.label, "id", "sent_day", "load_day", wait_days)
        for entity in FACTS
    )


def held_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both deliveries, keeping orphans pending, and return each run's loaded and pending records."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    run_outcomes = []
    for number in DELIVERIES:
        before = warehouse.latest()
        load_delivery(
            warehouse, dataset.delivery(number=number), hold_orphans=True, number=number
        )
        run_outcomes += [
            _get_run_outcomes(number, entity, before, warehouse.latest())
            for entity in ENTITIES
        ]
    return union_all(run_outcomes)


def _get_run_outcomes(
    number: int, entity: Entity, before: Release, after: Release
) -> DataFrame:
    delivered = after.read_unshared(entity.table, before).dropna(subset=[SOURCE_LINE])
    records = (
        anti_join(delivered, before.read_unshared(entity.table, after), ["id"])
        .withColumnsRenamed({SOURCE_DELIVERY: "delivery", SOURCE_LINE: "linha"})
        .withColumn(
            "outcome", when(col("delivery") == number, "loaded").otherwise("released")
        )
    )
    if entity.parent:
        pending = clean_records(after.read(pending_table_name(entity)), entity)
        records = union_all([records, pending.withColumn("outcome", lit("held"))])
    return records.select(
        lit(number).alias("run_no"),
        entity.label,
        "delivery",
        "linha",
        "id",
        entity.parent_id,
        col(entity.date).alias("ref_date"),
        col(entity.amount).alias("amount"),
        "outcome",
    )


def quarantine_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both deliveries and return each reject, its reason and whether its id was eventually loaded."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    for number in DELIVERIES:
        load_delivery(warehouse, dataset.delivery(number=number), number=number)
    return reconcile_quarantine(warehouse.latest())


def warehouse_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on both deliveries, querying column statistics from the SQL views after each run."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    run_stats = []
    table_specs = {
        entity.table: (list(get_current_schema(entity)), entity.amount)
        for entity in ENTITIES
    }
    table_specs[KPI_TABLE] = (["mes", "total_mensal"], "total_mensal")
    for number in DELIVERIES:
        with delivered_files(spark, dataset.delivery(number=number)) as folder:
            run_warehouse_job(warehouse, folder, database=TRIAL_DATABASE)
        run_stats += [
            spark.sql(_column_stats_sql(number, table, *spec))
            for table, spec in table_specs.items()
        ]
    return union_all(run_stats)


def _column_stats_sql(run_no: int, table: str, columns: list[str], amount: str) -> str:
    stat_exprs = (
        f"""struct({run_no} AS run_no, '{table}' AS table_name, '{name}' AS column_name,
            count(*) AS row_count, count({name}) AS filled,
            CAST({f'sum({name})' if name == amount else 'NULL'} AS {MONEY_TOTAL}) AS amount_total)"""
        for name in columns
    )
    return (
        f"SELECT inline(array({', '.join(stat_exprs)})) FROM {TRIAL_DATABASE}.{table}"
    )


def load_with_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with the cached ``cdi.csv``, refresh it, load the next delivery and return new contracts' yields."""
    dataset = Dataset(spark, data_dir)
    entities = (CUSTOMERS, CONTRACTS)
    warehouse = trial_warehouse(dataset, entities)
    snapshots = create_scratch_snapshots(dataset)
    load_delivery(
        warehouse,
        dataset.delivery(entities, 1),
        cdi=read_snapshot(snapshots, CDI),
        number=1,
    )
    refresh_snapshots(snapshots, dataset.rate_answers)
    load_delivery(
        warehouse,
        dataset.delivery(entities, 2),
        cdi=read_snapshot(snapshots, CDI),
        number=2,
    )
    inserted = warehouse.read(CONTRACTS.table).dropna(subset=[SOURCE_DELIVERY])
    return inserted.select(
        "id", col(SOURCE_DELIVERY).alias("delivery"), CONTRACTS.date, YIELD_COLUMN
    )
