"""Plans that run the CDC streaming jobs over the full change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    explode,
    lit,
    map_contains_key,
    when,
)

from millrace.jobs.deduplication import ChangeDeduplicationJob
from millrace.jobs.drills import RestartDrill
from millrace.jobs.replication import (
    HistoryTablesJob,
    LookupJob,
    ReplicationJob,
    RoutedReplicationJob,
)
from millrace.jobs.summaries import TotalsJob
from millrace.operators.cdc.changelog import parse_changelog_records
from millrace.operators.cdc.changes import DELETE_FLAG, FLAG_SET
from millrace.operators.cdc.live_rows import Totals
from millrace.operators.common.frames import LOG_POSITION_COLUMNS, union_all
from millrace.operators.store.cells import CELL_KEY, get_current_cells
from millrace.plans.cdc.snapshots import SCREENINGS
from millrace.plans.inputs import (
    DEFAULT_MIN_BATCHES,
    build_backlog,
    build_job_paths,
    build_lookup_backlog,
    build_ordered_backlog,
)
from millrace.scratch import materialize
from millrace.sources.parquet import read_table, table_source
from millrace.sources.positions import Latest
from millrace.streaming.history import HistoryTables
from millrace.streaming.targets import (
    CellStore,
    Changelog,
    DocumentIndex,
    EnrichedChanges,
)

_ALL_TARGETS = ("quarantine", "store", "index", "missing_documents", "changelog")


def cdc_replication_job(
    spark: SparkSession, data_dir: str, min_batches: int = 1
) -> DataFrame:
    """Replicate the stream to a store, an index and a changelog, and return one row per field in each target."""
    backlog = build_backlog(spark, data_dir, "change_log", min_batches)
    job = ReplicationJob(
        source=backlog.topic, **build_job_paths(spark, "replication", *_ALL_TARGETS)
    )
    backlog.play(job)

    cells = CellStore(job.store).read(spark)
    documents = DocumentIndex(job.index).documents(spark)
    records = parse_changelog_records(Changelog(job.changelog).read(spark))
    target_dfs = [
        cells.select(lit("store"), "row_key", "qualifier", "cell_value"),
        documents.select(lit("index"), "doc_id", explode("doc")),
        records.select(
            lit("changelog"), concat_ws(":", *LOG_POSITION_COLUMNS), explode("members")
        ),
    ]
    return union_all(
        df.toDF("target", "entry", "field", "field_value") for df in target_dfs
    )


def cdc_replication_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure between two target writes, restart replication, and compare the three targets by row key."""
    backlog = build_backlog(spark, data_dir, "change_log", DEFAULT_MIN_BATCHES)
    job = ReplicationJob(
        source=backlog.topic, **build_job_paths(spark, "replication", *_ALL_TARGETS)
    )
    RestartDrill(job, target="index", batch_number=1, restart_at=Latest()).run(backlog)

    qualifier = col("qualifier")
    store_summary = (
        CellStore(job.store)
        .read(spark)
        .groupBy("row_key")
        .agg(
            count("*").alias("store_cell_count"),
            F.max(when(qualifier == "is_hit", col("cell_value"))).alias("store_is_hit"),
            bool_or(qualifier == DELETE_FLAG).alias("store_deleted"),
        )
    )
    index_summary = (
        DocumentIndex(job.index)
        .documents(spark)
        .select(
            col("doc_id").alias("row_key"),
            col("doc")["is_hit"].alias("index_is_hit"),
            map_contains_key("doc", DELETE_FLAG).alias("index_deleted"),
        )
    )
    changelog_summary = (
        Changelog(job.changelog)
        .read(spark)
        .groupBy("row_key")
        .agg(
            count("*").alias("changelog_records"),
            F.max("log_offset").alias("last_offset"),
        )
    )
    return store_summary.join(index_summary, "row_key", "left").join(
        changelog_summary, "row_key", "full"
    )


def cdc_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into a pre-populated store and flag the cells written from the log."""
    backlog = build_backlog(spark, data_dir, "change_log", DEFAULT_MIN_BATCHES)
    job = ReplicationJob(
        source=backlog.topic,
        **build_job_paths(spark, "replication", "quarantine", "store"),
    )
    store = CellStore(job.store)
    store.load_cells(get_current_cells(read_table(spark, data_dir, "store_cells")))
    backlog.play(job)
    return store.read(spark).select(
        *CELL_KEY, "cell_value", col("seq.position").isNotNull().alias("from_log")
    )


def cdc_index_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream into a pre-populated index and return one row per document field."""
    backlog = build_backlog(spark, data_dir, "change_log", DEFAULT_MIN_BATCHES)
    job = ReplicationJob(
        source=backlog.topic,
        **build_job_paths(
            spark, "replication", "quarantine", "index", "missing_documents"
        ),
    )
    index = DocumentIndex(job.index)
    index.load_export(read_table(spark, data_dir, "index_docs"))
    backlog.play(job)
    return index.documents(spark).select(
        "doc_id", explode("doc").alias("field", "field_value")
    )


def store_keyed_reads(
    spark: SparkSession, data_dir: str, start: str = "100", stop: str = "107"
) -> DataFrame:
    """Replicate to a pre-populated store and index, then look up search hits by row key and scan a key range."""
    backlog = build_backlog(spark, data_dir, "change_log", DEFAULT_MIN_BATCHES)
    job = ReplicationJob(
        source=backlog.topic,
        **build_job_paths(spark, "replication", "quarantine", "store", "index"),
    )
    store = CellStore(job.store)
    index = DocumentIndex(job.index)
    store.load_cells(get_current_cells(read_table(spark, data_dir, "store_cells")))
    index.load_export(read_table(spark, data_dir, "index_docs"))
    backlog.play(job)

    doc = col("doc")
    hits = index.documents(spark).filter(
        (doc["is_hit"] == "Y") & ~doc[DELETE_FLAG].eqNullSafe(FLAG_SET)
    )
    read_results = {
        "get": store.get(
            materialize(hits.select(col("doc_id").alias("row_key")), "hits")
        ),
        "scan": store.scan(spark, job.family, start, stop),
    }
    return union_all(
        cells.select(lit(kind).alias("read_kind"), *CELL_KEY, "cell_value")
        for kind, cells in read_results.items()
    )


def cdc_evolving_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream to one history table per source table, evolving the schema as source columns are added."""
    backlog = build_backlog(spark, data_dir, "change_log", DEFAULT_MIN_BATCHES)
    job = HistoryTablesJob(
        source=backlog.topic,
        **build_job_paths(spark, "history", "output", "quarantine"),
    )
    backlog.play(job)
    return HistoryTables(job.output).read_as_json(spark)


def cdc_routed_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each source table to its own target using that table's key, which may be composite."""
    backlog = build_backlog(spark, data_dir, "change_log")
    routes = table_source(data_dir, "table_routes")
    job = RoutedReplicationJob(
        source=backlog.topic,
        routes=routes,
        **build_job_paths(spark, "routing", "stores", "quarantine"),
    )
    backlog.play(job)
    return job.cells(spark).select("target_name", "row_key", "qualifier", "cell_value")


def cdc_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed change by looking up its row key in a static store."""
    backlog = build_lookup_backlog(spark, data_dir, "change_log")
    cells_source = table_source(data_dir, "store_cells")
    job = LookupJob(
        source=backlog.topic,
        stored_cells=cells_source,
        **build_job_paths(spark, "lookup", "output"),
    )
    backlog.play(job)
    return EnrichedChanges(job.output).read(spark)


def cdc_lookup_live_store(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_MIN_BATCHES
) -> DataFrame:
    """Enrich each streamed change by looking up its row key in the replication target store.

    The lookup runs after the change's own batch is applied, so every key has a match. Which
    later changes the matched row already includes depends only on ``num_batches``.
    """
    backlog = build_ordered_backlog(spark, data_dir, "change_log", num_batches)
    job = ReplicationJob(
        source=backlog.topic,
        **build_job_paths(spark, "replication", "quarantine", "store", "enriched"),
    )
    CellStore(job.store).load_cells(
        get_current_cells(read_table(spark, data_dir, "store_cells"))
    )
    backlog.play(job)
    return EnrichedChanges(job.enriched).read(spark)


def cdc_maintained_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain screening, hit and amount totals per branch and stage from the change stream."""
    backlog = build_lookup_backlog(spark, data_dir, "change_log", DEFAULT_MIN_BATCHES)
    job = TotalsJob(
        source=backlog.topic,
        source_table=SCREENINGS,
        totals=Totals(
            ["branch", "stage"],
            {"hits": "IF(is_hit = 'Y', 1, 0)", "amount_total": "amount"},
        ),
        **build_job_paths(spark, "totals", "row_states", "output"),
    )
    backlog.play(job)
    return job.result(spark)


def cdc_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by dropping changes resent by the CDC producer."""
    backlog = build_ordered_backlog(spark, data_dir, "change_log")
    job = ChangeDeduplicationJob(
        source=backlog.topic, **build_job_paths(spark, "resends", "output")
    )
    backlog.play(job)
    return job.cleaned_log.read(spark).select(
        *LOG_POSITION_COLUMNS, "row_key", "op_type", col("source_pos").cast("string")
    )
