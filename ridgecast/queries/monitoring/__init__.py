"""Pipeline monitoring: source and output manifests, gap detection and the STAC catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridgecast.operators import catalog, runs
from ridgecast.plans import monitoring
from ridgecast.queries import AS_OF
from ridgecast.session import new_scratch_path
from ridgecast.sources.tables import Tables

EXAMPLE_SITE = catalog.Site(
    "forecasts", "lake/v1", store_host="store.example", proxy_host="proxy.example"
)


def source_manifest(
    spark: SparkSession, data_dir: str, source_root: str | None = None
) -> DataFrame:
    """List one source file per run, from the listing table or the directory tree at ``source_root``."""
    tables = monitoring.with_store_listings(
        Tables(spark, data_dir), source_root=source_root
    )
    return runs.build_source_manifest(
        tables["source_listing"], tables["forecast_models"]
    )


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's most recently modified source file and its run time."""
    tables = Tables(spark, data_dir)
    return runs.get_latest_files(tables["source_listing"], tables["forecast_models"])


def output_manifest(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """List the runs that have output, from the listing table or the directory tree at ``output_root``."""
    tables = monitoring.with_store_listings(
        Tables(spark, data_dir), output_root=output_root
    )
    return runs.build_output_manifest(tables["output_listing"])


def partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, row group count and size in bytes of each output partition."""
    return runs.partition_sizes(Tables(spark, data_dir)["output_listing"])


def detect_gaps(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = runs.GAP_LOOKBACK_DAYS,
    model: str | None = None,
) -> DataFrame:
    """Find recent source runs with missing or incomplete output, oldest first."""
    return monitoring.gaps(Tables(spark, data_dir), as_of, days, model)


def stale_rollups(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Find rollup levels older than their run's finest resolution, which gap detection does not catch."""
    tables = monitoring.with_store_listings(
        Tables(spark, data_dir), output_root=output_root
    )
    return runs.find_stale_levels(tables["output_listing"])


def build_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: catalog.Site = EXAMPLE_SITE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the STAC GeoParquet catalog of the runs published in the last 90 days."""
    return monitoring.build_catalog(
        Tables(spark, data_dir),
        output or new_scratch_path(spark, "catalog"),
        site,
        as_of,
    )


def catalog_assets(
    spark: SparkSession,
    data_dir: str,
    site: catalog.Site = EXAMPLE_SITE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the 15 asset download links for each run in the catalog."""
    tables = Tables(spark, data_dir)
    listings = tables["source_listing"], tables["output_listing"]
    return catalog.build_asset_links(
        catalog.find_processed_runs(*listings, tables["forecast_models"], as_of), site
    )


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's latency from run time to arrival and from arrival to publication."""
    tables = Tables(spark, data_dir)
    return runs.compute_publication_delays(
        tables["source_listing"], tables["output_listing"], tables["forecast_models"]
    )


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive runs that the source never issued and that cannot be backfilled."""
    tables = Tables(spark, data_dir)
    return runs.find_outages(tables["source_listing"], tables["forecast_models"])
