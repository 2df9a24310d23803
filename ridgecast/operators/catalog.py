"""Build STAC items that list the published runs and their download links."""

import struct
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from ridgecast.functions import aliased_columns, text
from ridgecast.functions.numeric import number
from ridgecast.functions.object_keys import partition_folder
from ridgecast.functions.times import in_lookback
from ridgecast.operators import runs
from ridgecast.schema import DEFAULT_RESOLUTION, PUBLISHED_RESOLUTIONS, RUN_KEY
from ridgecast.sources.folders import join_path

CATALOG_LOOKBACK_DAYS = 90

# Values fixed by the STAC specification and its forecast extension.
STAC_VERSION = "1.1.0"
FORECAST_EXTENSION = "https://stac-extensions.github.io/forecast/v0.2.0/schema.json"
PARQUET_MEDIA_TYPE = "application/vnd.apache.parquet"

# The global extent, as a bounding box and as a little-endian WKB polygon with one closed ring.
WORLD_BBOX = {"xmin": -180.0, "ymin": -90.0, "xmax": 180.0, "ymax": 90.0}
_WORLD_WKB = struct.pack(
    "<BIII10d", 1, 3, 1, 5, -180, -90, 180, -90, 180, 90, -180, 90, -180, -90
)


@dataclass(frozen=True)
class Site:
    """Hosting settings for the dataset: bucket, prefix, and the HTTPS hosts of the object store and proxy."""

    bucket: str
    prefix: str
    store_host: str
    proxy_host: str
    collection: str = "downscaled-forecasts"
    license: str = "other"


def find_processed_runs(
    sources: DataFrame,
    outputs: DataFrame,
    models: DataFrame,
    as_of: date,
    days: int = CATALOG_LOOKBACK_DAYS,
) -> DataFrame:
    """Return recent source runs whose finest-resolution output is readable, with an ``id`` and compressed size."""
    sizes = runs.partition_sizes(outputs).filter(
        f"h3_res = {DEFAULT_RESOLUTION} AND unreadable_files = 0"
    )
    sizes = sizes.filter(in_lookback("init_time", as_of, days))
    item_id = (
        "format_string('%s-%s-%02dz', model, string(date(init_time)), hour(init_time))"
    )
    processed_runs = runs.get_recent_runs(sources, models, as_of, days).join(
        sizes, [*RUN_KEY]
    )
    return processed_runs.select(
        *RUN_KEY, *aliased_columns(id=item_id, size_bytes="compressed_bytes")
    )


def _assets_expr(site: Site) -> str:
    """Build a SQL map from asset name to link, covering every published resolution in three URL styles."""
    url_styles = {
        "s3": ("S3", join_path(f"s3://{site.bucket}", site.prefix), "="),
        "s3_https": (
            "S3 HTTPS",
            join_path(f"https://{site.store_host}", site.bucket, site.prefix),
            "%3D",
        ),
        "proxy": ("Proxy", join_path(f"https://{site.proxy_host}", site.prefix), "="),
    }
    entries = []
    for res in PUBLISHED_RESOLUTIONS:
        folder = partition_folder(
            "model", "date(init_time)", "hour(init_time)", str(res)
        )
        for style, (label, base_url, equals_sign) in url_styles.items():
            href = f"replace(concat({text(base_url)}, '/', {folder}, '/'), '=', '{equals_sign}')"
            link = f"struct({href} AS href, '{PARQUET_MEDIA_TYPE}' AS type, 'H3 resolution {res} ({label})' AS title)"
            entries.append(f"'h3_res{res}_{style}', {link}")
    return f"map({', '.join(entries)})"


def build_asset_links(processed_runs: DataFrame, site: Site) -> DataFrame:
    """Return one row per run and download link. Each link points to a partition folder, which may hold several files."""
    links = processed_runs.selectExpr(
        "id", f"explode({_assets_expr(site)}) AS (asset, link)"
    )
    return links.select("id", "asset", "link.*")


def items(processed_runs: DataFrame, site: Site) -> DataFrame:
    """Return one STAC item per run, in the STAC GeoParquet schema."""
    columns = {
        "type": "'Feature'",
        "stac_version": text(STAC_VERSION),
        "stac_extensions": f"array({text(FORECAST_EXTENSION)})",
        "id": "id",
        "collection": text(site.collection),
        "geometry": f"X'{_WORLD_WKB.hex()}'",
        "bbox": f"struct({', '.join(f'{number(bound)} AS {name}' for name, bound in WORLD_BBOX.items())})",
        "datetime": "init_time",
        "forecast:reference_datetime": "init_time",
        "forecast:duration": "'PT0S'",
        "model": "model",
        "size_bytes": "size_bytes",
        "links": "CAST(array() AS array<struct<href: string, rel: string, type: string, title: string>>)",
        "assets": f"to_json({_assets_expr(site)})",
    }
    return processed_runs.select(*aliased_columns(**columns))
