"""Monitoring jobs for the source and output stores: gap detection and catalog generation."""

import logging
from collections.abc import Iterator, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ridgecast.functions import derive
from ridgecast.functions.object_keys import DATASET_FOLDER, is_data_file
from ridgecast.functions.times import to_utc
from ridgecast.operators import catalog, runs
from ridgecast.session import create_empty_df
from ridgecast.sources.folders import join_path, escape_glob
from ridgecast.sources.footers import with_footer_metadata
from ridgecast.sources.geoparquet import write_items
from ridgecast.sources.listings import (
    list_files,
    output_partition_glob,
    source_partition_glob,
)
from ridgecast.sources.tables import Tables

CATALOG_FILE = f"{DATASET_FOLDER}/catalog.parquet"

log = logging.getLogger(__name__)


def with_store_listings(
    tables: Tables,
    source_root: str | None = None,
    output_root: str | None = None,
    days: Sequence[date] | None = None,
) -> Tables:
    """Override the listing tables with file listings of any roots given, optionally restricted to ``days``."""
    locations = {
        "source_listing": (source_root, source_partition_glob(days)),
        "output_listing": (output_root, output_partition_glob(days)),
    }
    return tables.replacing(
        **{
            name: list_files(tables.spark, *location)
            for name, location in locations.items()
            if location[0]
        }
    )


def list_output_with_footers(
    spark: SparkSession, output_root: str, days: Sequence[date] | None = None
) -> DataFrame:
    """List the data files under ``output_root`` with the row group sizes that the catalog requires."""
    files_df = list_files(spark, output_root, output_partition_glob(days)).filter(
        is_data_file("object_key")
    )
    return with_footer_metadata(files_df).drop(
        "file_path", "column_names", "column_types"
    )


def gaps(
    tables: Tables,
    as_of: date,
    days: int = runs.GAP_LOOKBACK_DAYS,
    model: str | None = None,
) -> DataFrame:
    """Return the runs with missing or incomplete output, starting ``days`` days before ``as_of``."""
    listing_dfs = tables["source_listing"], tables["output_listing"]
    return runs.find_gaps(*listing_dfs, tables["forecast_models"], as_of, days, model)


def iter_keys_to_publish(
    tables: Tables,
    as_of: date,
    days: int = runs.GAP_LOOKBACK_DAYS,
    model: str | None = None,
) -> Iterator[str]:
    """Yield the source object keys of the ``gaps``, oldest run first, for a scheduler to backfill."""
    has_gaps = False
    for row in gaps(tables, as_of, days, model).select("object_key").toLocalIterator():
        has_gaps = True
        yield row.object_key
    if not has_gaps:
        log.info(
            "No gaps: every source run from %s to %s is published.",
            as_of - timedelta(days=days),
            as_of,
        )


def _build_stac_collection(site: catalog.Site, start_date: date) -> dict:
    return {
        "type": "Collection",
        "stac_version": catalog.STAC_VERSION,
        "id": site.collection,
        "description": "Terrain-corrected weather forecasts on H3 cells, one item per forecast run.",
        "license": site.license,
        "links": [],
        "extent": {
            "spatial": {"bbox": [list(catalog.WORLD_BBOX.values())]},
            "temporal": {"interval": [[f"{start_date}T00:00:00Z", None]]},
        },
    }


def build_catalog(
    tables: Tables,
    output_path: str,
    site: catalog.Site,
    as_of: date,
    days: int = catalog.CATALOG_LOOKBACK_DAYS,
) -> DataFrame:
    """Write the catalog as ``<output>/weather/catalog.parquet`` and return it as stored.

    With no processed run nothing is written, and the earlier catalog stays.
    """
    listing_dfs = tables["source_listing"], tables["output_listing"]
    items_df = catalog.items(
        catalog.find_processed_runs(
            *listing_dfs, tables["forecast_models"], as_of, days
        ),
        site,
    )
    catalog_path = join_path(output_path, CATALOG_FILE)
    item_count = write_items(
        items_df,
        catalog_path,
        _build_stac_collection(site, as_of - timedelta(days=days)),
    )
    if not item_count:
        log.warning(
            "No run in the %d days up to %s has readable output; no catalog was written.",
            days,
            as_of,
        )
        return create_empty_df(tables.spark, items_df.schema)
    log.info("Cataloged %d runs in %s", item_count, catalog_path)
    return read_catalog(tables.spark, output_path)


def read_catalog(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the stored catalog, converting its timestamp columns to UTC."""
    catalog_df = spark.read.parquet(escape_glob(join_path(output_path, CATALOG_FILE)))
    return derive(
        catalog_df,
        **{
            name: to_utc(f"`{name}`")
            for name, dtype in catalog_df.dtypes
            if dtype == "timestamp"
        },
    )
