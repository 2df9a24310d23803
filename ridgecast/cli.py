"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from ridgecast import queries
from ridgecast.box import Box
from ridgecast.functions.times import lookback_days
from ridgecast.operators import catalog, chunks, mosaic, runs
from ridgecast.plans import (
    cell_tables,
    compaction,
    decode,
    ingest,
    maintenance,
    monitoring,
    places,
    publish,
    regional,
    rollup,
    terrain,
)
from ridgecast.plans.request import CELL_SOURCES, TERRAIN_SOURCES, Request
from ridgecast.schema import DEFAULT_RESOLUTION, MAX_STEP, VARIABLE_LEVELS
from ridgecast.session import build_session
from ridgecast.sources.archive import Archive
from ridgecast.sources.folders import join_path
from ridgecast.sources.generations import ArchiveGenerations
from ridgecast.sources.rasters import RasterStore
from ridgecast.sources.region_files import REGION_LABEL
from ridgecast.sources.tables import SCHEMAS, Tables
from ridgecast.sources.tile_index import GeoTiffIndex, TileTableIndex, store_tiles
from ridgecast.streaming.arrivals import ArrivalDetector
from ridgecast.streaming.grid_landing import GridLanding
from ridgecast.streaming.publisher import RunPublisher
from ridgecast.streaming.run_status import RunStatus
from ridgecast.streaming.shear_alerts import ShearAlerts

EXIT_NOTHING_TO_DO = 3

_STREAM_MONITORS = {
    "arrivals": ArrivalDetector,
    "status": RunStatus,
    "grid": GridLanding,
    "shear": ShearAlerts,
}


def _integers(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))


def _box(text: str) -> Box:
    try:
        return Box.parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _table(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"Expected NAME=PATH with one of the names {', '.join(SCHEMAS)}."
        )
    return name, path


def _alias(text: str) -> tuple[str, str]:
    alias, _, variable = text.partition("=")
    if variable not in VARIABLE_LEVELS:
        raise argparse.ArgumentTypeError(
            f"Expected NAME=VARIABLE with one of {', '.join(VARIABLE_LEVELS)}."
        )
    return alias, variable


_COMMON_OPTIONS = {
    "--tables": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "--table": {
        "type": _table,
        "action": "append",
        "default": [],
        "help": "NAME=PATH of a table kept elsewhere",
    },
    "--output": {"required": True, "help": "folder or bucket that the job writes to"},
    "--prefix": {"default": "", "help": "folders between the output and the dataset"},
    "--source-root": {
        "help": "store of NetCDF files, in place of the source_listing and source_chunks tables"
    },
    "--elevation-root": {
        "help": "store of <provider>/*.tif files, in place of the dem_tiles table"
    },
    "--tile-root": {
        "help": "folder written by the store-tiles job, in place of the dem_tiles table"
    },
    "--tile-index": {
        "help": "where the footprints of either store are kept; default: <output>/_tile_index"
    },
    "--allow-unreadable-tiles": {
        "action": "store_true",
        "help": "go on without them; their land counts as sea",
    },
    "--master": {"help": "Spark master, if spark-submit does not set it"},
}
_LATTICE_OPTIONS = {
    "--infer-lattice": {
        "action": "store_true",
        "help": "accept any regular grid; cells off it take the nearest node",
    }
}
_READ_OPTIONS = {
    "--last-step": {"type": int, "default": MAX_STEP},
    "--humidity-level": {
        "type": int,
        "default": VARIABLE_LEVELS["q"],
        "help": "in hPa",
    },
    "--alias": {
        "type": _alias,
        "action": "append",
        "default": [],
        "help": "a name in the files, as t2m=t2",
    },
    **_LATTICE_OPTIONS,
}
_REQUEST_OPTIONS = {
    "--resolutions": {
        "type": _integers,
        "default": (DEFAULT_RESOLUTION,),
        "help": "for instance 5,7",
    },
    "--box": {
        "type": _box,
        "default": Box(),
        "help": "min_lat,max_lat,min_lon,max_lon, as in --box=-20,-10,170,180",
    },
    "--terrain": {"choices": TERRAIN_SOURCES, "default": "auto"},
    "--cells": {
        "choices": CELL_SOURCES,
        "default": "table",
        "help": "hex_cells, or the true cells of the box",
    },
    "--points-per-degree": {
        "type": float,
        "help": "of a terrain raster; default: by the size of the box",
    },
    "--one-file": {
        "action": "store_true",
        "help": "keep each partition in a single file",
    },
    **_READ_OPTIONS,
}
_RASTER_OPTIONS = {
    "--points-per-degree": {"type": float, "default": mosaic.POINTS_PER_DEGREE}
}
_MODEL_OPTIONS = {"--model": {"help": "only this model"}}
_SOURCE_FILE_OPTIONS = {"--source-file": {"help": "key of the one file to publish"}}
_AS_OF_OPTIONS = {
    "--as-of": {
        "type": date.fromisoformat,
        "default": datetime.now(UTC).date(),
        "help": "default: today",
    }
}


def _lookback_options(days: int) -> dict[str, dict]:
    return {
        **_AS_OF_OPTIONS,
        "--days": {"type": int, "default": days, "help": "days to look back"},
        "--listed": {
            "action": "store_true",
            "help": "use the output_listing table instead of listing the output",
        },
    }


def _request(args: argparse.Namespace) -> Request:
    """Build a ``Request`` from the parsed arguments, using defaults for options the job does not define."""
    fields = {"infer_lattice": getattr(args, "infer_lattice", False)}
    if "alias" in args:
        fields |= {
            "last_step": args.last_step,
            "humidity_level_hpa": args.humidity_level,
            "aliases": dict(args.alias),
        }
    if "terrain" not in args:
        return Request(**fields)
    return Request(
        args.resolutions,
        args.box,
        args.terrain,
        args.points_per_degree,
        cell_source=args.cells,
        **fields,
    )


def _days(args: argparse.Namespace) -> list[date] | None:
    """Return the run dates in the job's lookback window, so that file listing can skip other dates."""
    return lookback_days(args.as_of, args.days) if "days" in args else None


def _archive(tables: Tables, args: argparse.Namespace) -> Archive:
    return Archive(tables.spark, args.root, one_file=getattr(args, "one_file", False))


def _with_output_listing(tables: Tables, args: argparse.Namespace) -> Tables:
    return (
        tables
        if args.listed
        else monitoring.with_store_listings(
            tables, output_root=args.root, days=_days(args)
        )
    )


def _publish(tables: Tables, args: argparse.Namespace) -> None:
    """Downscale and publish one source file, all of them, or by default each model's latest."""
    if args.source_file or args.all:
        publish.publish_files(
            tables, _archive(tables, args), args.request, args.source_file, args.model
        )
    else:
        publish.publish_latest(tables, _archive(tables, args), args.request, args.model)


def _publish_grid(tables: Tables, args: argparse.Namespace) -> None:
    """Downscale and publish every run of the landed grid."""
    publish.publish_grid(
        tables["forecast_grid"], tables, _archive(tables, args), args.request
    )


def _publish_regions(tables: Tables, args: argparse.Namespace) -> None:
    """Publish the landed grid for every requested region."""
    rasters = RasterStore(tables.spark, args.rasters).read() if args.rasters else None
    regional.publish_regions(
        tables, args.root, rasters=rasters, infer_lattice=args.infer_lattice
    )


def _publish_boxes(tables: Tables, args: argparse.Namespace) -> None:
    """Publish one box, or every requested region, from source files and elevation tiles alone."""
    read_options = {
        "source_file": args.source_file,
        "selection": args.request.selection,
        "infer_lattice": args.infer_lattice,
    }
    if args.box:
        box_args = args.box, args.resolutions
        regional.publish_box(
            tables,
            args.root,
            *box_args,
            step_deg=args.step,
            region_id=args.region_id,
            **read_options,
        )
    else:
        regional.publish_boxes(
            tables, args.root, args.step or 1 / mosaic.POINTS_PER_DEGREE, **read_options
        )


def _compact(tables: Tables, args: argparse.Namespace) -> None:
    """Rewrite each partition of the stored dataset as one sorted data.parquet."""
    compaction.compact(
        Archive(tables.spark, args.root, labels=REGION_LABEL if args.regions else None)
    )


def _ingest(tables: Tables, args: argparse.Namespace) -> None:
    """Land the source files as grid rows."""
    ingest.ingest_files(tables, args.root, args.request.selection, args.infer_lattice)


def _rollup(tables: Tables, args: argparse.Namespace) -> None:
    """Finish the coarser resolutions of the stored dataset."""
    rollup.complete_rollup(_archive(tables, args))


def _gaps(tables: Tables, args: argparse.Namespace) -> int:
    """Print the source keys of missing and unfinished runs, oldest first. Exits with 3 if there are none."""
    exit_code = EXIT_NOTHING_TO_DO
    for key in monitoring.iter_keys_to_publish(
        _with_output_listing(tables, args), args.as_of, args.days, args.model
    ):
        print(key)
        exit_code = 0
    return exit_code


def _backfill(tables: Tables, args: argparse.Namespace) -> None:
    """Publish the missing and unfinished runs, from the source store if given and else from the grid."""
    job = publish.backfill_files if args.source_root else publish.backfill
    job(
        _with_output_listing(tables, args),
        _archive(tables, args),
        args.as_of,
        args.days,
        args.request,
        args.model,
    )


def _catalog(tables: Tables, args: argparse.Namespace) -> int:
    """Write the STAC catalog of the recent runs. Exits with 3 if there are none."""
    if not args.listed:
        listing = monitoring.list_output_with_footers(
            tables.spark, args.root, _days(args)
        )
        tables = tables.replacing(output_listing=listing)
    site = catalog.Site(
        args.bucket,
        args.prefix,
        args.store_host,
        args.proxy_host,
        args.collection,
        args.license,
    )
    return (
        EXIT_NOTHING_TO_DO
        if monitoring.build_catalog(
            tables, args.root, site, args.as_of, args.days
        ).isEmpty()
        else 0
    )


def _cells(tables: Tables, args: argparse.Namespace) -> None:
    """Build the table of true cells for the requested regions."""
    cell_tables.build_region_cells(tables["job_regions"], args.root)


def _cell_terrain(tables: Tables, args: argparse.Namespace) -> None:
    """Build the per-cell terrain table from the elevation tiles."""
    terrain.precompute_cell_terrain(tables, args.root, args.points_per_degree)


def _rasters(tables: Tables, args: argparse.Namespace) -> None:
    """Build each requested region's terrain raster from the elevation tiles."""
    terrain.build_rasters(tables, args.root, args.points_per_degree)


def _upgrade(tables: Tables, args: argparse.Namespace) -> None:
    """Rewrite old-schema forecasts in the current schema."""
    generations = args.legacy_root and ArchiveGenerations(
        Archive(tables.spark, args.legacy_root)
    )
    maintenance.upgrade_legacy(
        generations.legacy() if generations else tables["legacy_forecast"],
        _archive(tables, args),
    )


def _store_tiles(tables: Tables, args: argparse.Namespace) -> None:
    """Store the elevation tiles as Parquet files of neighbouring tiles, for use as --tile-root."""
    store_tiles(tables.tiles(), args.root)


def _extract(tables: Tables, args: argparse.Namespace) -> None:
    """Write one box's stored forecast and terrain rows to new folders, reading only their row groups."""
    terrain_path = dict(args.table).get(
        "cell_terrain", join_path(args.tables, "cell_terrain.parquet")
    )
    cells = tables["hex_cells"] if args.cells == "table" else None
    box_data = places.read_box(
        Archive(tables.spark, args.archive_root),
        terrain_path,
        args.box,
        args.resolutions,
        cells,
    )
    for name, df in box_data._asdict().items():
        df.write.parquet(join_path(args.root, name))


def _query(tables: Tables, args: argparse.Namespace) -> None:
    """Run one of ridgecast.queries on the folder of tables, and write its rows to a new folder."""
    query = queries.get_query_registry()[args.name]
    query_kwargs = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    query(tables.spark, args.tables, **query_kwargs).write.parquet(args.root)


def _watch(tables: Tables, args: argparse.Namespace) -> None:
    """Process an input as a stream, resuming from the last checkpoint."""
    if args.stream == "publish":
        RunPublisher(tables, _archive(tables, args), args.request).run(args.every)
    else:
        _STREAM_MONITORS[args.stream](tables.spark, args.root).run(tables, args.every)


_JOB_OPTIONS: dict[
    Callable[[Tables, argparse.Namespace], int | None], dict[str, dict]
] = {
    _publish: {
        **_REQUEST_OPTIONS,
        **_MODEL_OPTIONS,
        **_SOURCE_FILE_OPTIONS,
        "--all": {"action": "store_true", "help": "publish every source file"},
    },
    _publish_grid: _REQUEST_OPTIONS,
    _publish_regions: {
        "--rasters": {
            "help": "rasters folder written by the rasters job, in place of dem_pixels"
        },
        **_LATTICE_OPTIONS,
    },
    _publish_boxes: {
        **_READ_OPTIONS,
        **_SOURCE_FILE_OPTIONS,
        "--box": _REQUEST_OPTIONS["--box"] | {"default": None},
        "--resolutions": _REQUEST_OPTIONS["--resolutions"],
        "--region-id": {
            "type": int,
            "default": 0,
            "help": "under which the box is stored",
        },
        "--step": {
            "type": float,
            "help": "of the terrain raster, in degrees; default for one box: by its size",
        },
    },
    _compact: {
        "--regions": {
            "action": "store_true",
            "help": "the dataset has a region_id column",
        }
    },
    _ingest: _READ_OPTIONS,
    _rollup: {},
    _gaps: _lookback_options(runs.GAP_LOOKBACK_DAYS) | _MODEL_OPTIONS,
    _backfill: _lookback_options(runs.GAP_LOOKBACK_DAYS)
    | _MODEL_OPTIONS
    | _REQUEST_OPTIONS,
    _catalog: {
        **_lookback_options(catalog.CATALOG_LOOKBACK_DAYS),
        **dict.fromkeys(
            ("--bucket", "--store-host", "--proxy-host"), {"required": True}
        ),
        "--collection": {"default": catalog.Site.collection},
        "--license": {"default": catalog.Site.license},
    },
    _cells: {},
    _cell_terrain: _RASTER_OPTIONS,
    _rasters: _RASTER_OPTIONS,
    _upgrade: {
        "--legacy-root": {
            "help": "dataset whose old files to read, in place of the legacy_forecast table"
        }
    },
    _store_tiles: {},
    _extract: {
        "--archive-root": {"required": True, "help": "dataset to read"},
        **{
            flag: _REQUEST_OPTIONS[flag]
            for flag in ("--box", "--resolutions", "--cells")
        },
    },
    _query: {
        "name": {"choices": sorted(queries.get_query_registry()), "metavar": "name"}
    }
    | _AS_OF_OPTIONS,
    _watch: {
        "stream": {"choices": ("publish", *_STREAM_MONITORS)},
        "--every": {
            "help": "poll at an interval such as '10 minutes'; default: catch up and stop"
        },
        **_REQUEST_OPTIONS,
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridgecast", description="Terrain-corrected forecasts on H3 cells."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in _JOB_OPTIONS.items():
        name = job.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag, settings in (_COMMON_OPTIONS | options).items():
            subparser.add_argument(flag, **settings)
    return parser


def _tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    tables = Tables(spark, args.tables)
    if args.source_root:
        chunk_filter = chunks.selection_predicate(*args.request.selection)
        infer_lattice = args.request.infer_lattice
        store_args = (
            args.source_root,
            args.root,
            chunk_filter,
            _days(args),
            infer_lattice,
        )
        tables = decode.FileStoreTables(spark, args.tables, *store_args)
    if args.elevation_root or args.tile_root:
        index_cls, root = (
            (GeoTiffIndex, args.elevation_root)
            if args.elevation_root
            else (TileTableIndex, args.tile_root)
        )
        index = index_cls(
            spark, root, args.tile_index or join_path(args.root, "_tile_index")
        )
        index.refresh()
        decode.check_elevation_files(
            index.unreadable(), args.root, args.allow_unreadable_tiles
        )
        tables = tables.with_tile_source(index.tiles)
    return tables.replacing(**dict(args.table))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the process exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    args.root = join_path(args.output, args.prefix)
    try:
        args.request = _request(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ridgecast").setLevel(logging.INFO)
    return args.job(_tables(build_session(args.master), args), args) or 0
