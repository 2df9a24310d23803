"""Define the parameters of a publish job and build its target cells."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ridgecast.box import Box
from ridgecast.functions import cell_ids
from ridgecast.operators import cell_terrain, cover, mosaic, regions
from ridgecast.operators.chunks import ChunkSelection
from ridgecast.operators.corrections import PhysicsConfig
from ridgecast.operators.raster import Raster
from ridgecast.plans.terrain import RegionTerrain
from ridgecast.schema import (
    DEFAULT_RESOLUTION,
    MAX_CELL_TERRAIN_RESOLUTION,
    MAX_STEP,
    VARIABLE_LEVELS,
)
from ridgecast.session import checkpoint, create_empty_df
from ridgecast.sources.tables import SCHEMAS, Tables

TERRAIN_SOURCES = ("cells", "raster", "auto")
CELL_SOURCES = ("table", "box")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Request:
    """Parameters of a publish job.

    The finest of ``resolutions`` is interpolated, as is resolution 0 if listed; the first entry sets the
    reference elevation. ``terrain_source`` is ``cells`` for the precomputed table, ``raster`` for a
    mosaic of the elevation tiles, or ``auto`` to fall back to the mosaic where the table has no match.
    ``raster_points_per_degree`` sets the mosaic resolution, which by default depends on the size of the box.
    ``cell_source`` is ``table`` to read cells from ``hex_cells``, or ``box`` to compute the H3 cells in the box.
    With ``infer_lattice``, runs may have any regular spacing and extent, and cells outside a run's grid use the
    nearest grid node. ``aliases`` maps alternative names in the source files to canonical variable names.
    """

    resolutions: tuple[int, ...] = (DEFAULT_RESOLUTION,)
    box: Box = Box()
    terrain_source: str = "cells"
    raster_points_per_degree: float | None = None
    last_step: int = MAX_STEP
    humidity_level_hpa: int = VARIABLE_LEVELS["q"]
    cell_source: str = "table"
    roll_up: bool = True
    physics: PhysicsConfig = PhysicsConfig()
    infer_lattice: bool = False
    aliases: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.resolutions or not all(
            0 <= res <= cell_ids.FINEST_RESOLUTION for res in self.resolutions
        ):
            raise ValueError(
                f"Resolutions run from 0 to {cell_ids.FINEST_RESOLUTION}; got {self.resolutions}."
            )
        if self.terrain_source not in TERRAIN_SOURCES:
            raise ValueError(
                f"The terrain source is one of {TERRAIN_SOURCES}; got {self.terrain_source!r}."
            )
        if self.cell_source not in CELL_SOURCES:
            raise ValueError(
                f"The cell source is one of {CELL_SOURCES}; got {self.cell_source!r}."
            )
        if (
            self.terrain_source == "cells"
            and max(self.resolutions) > MAX_CELL_TERRAIN_RESOLUTION
        ):
            raise ValueError(
                f"Above resolution {MAX_CELL_TERRAIN_RESOLUTION}, terrain has to come from a raster."
            )
        if unknown_variables := sorted(
            set(self.aliases.values()) - set(VARIABLE_LEVELS)
        ):
            raise ValueError(
                f"An alias must stand for a source variable; got {', '.join(unknown_variables)}."
            )

    @property
    def selection(self) -> ChunkSelection:
        """The variables, levels and forecast steps to read from the source files."""
        return ChunkSelection(
            VARIABLE_LEVELS | {"q": self.humidity_level_hpa},
            self.last_step,
            self.aliases,
        )

    def as_region(self, spark: SparkSession) -> DataFrame:
        """Convert the request to a single-row ``job_regions`` DataFrame."""
        return regions.create_single_region(
            spark,
            self.box,
            self.resolutions,
            force_raster=self.terrain_source == "raster",
        )


def build_job_targets(tables: Tables, request: Request = Request()) -> DataFrame:
    """Return the request's interpolation target cells with their terrain. Elevation tiles are read only if needed."""
    region_df = request.as_region(tables.spark)
    if request.cell_source == "box":
        tables = tables.replacing(
            hex_cells=checkpoint(cover.cover_boxes(region_df).drop("region_id"))
        )
    if request.terrain_source == "raster":
        tables = tables.replacing(
            cell_terrain=create_empty_df(tables.spark, SCHEMAS["cell_terrain"])
        )
    if request.terrain_source != "cells":
        terrain = RegionTerrain(tables.replacing(job_regions=region_df))
        required_levels_df = terrain.levels.filter(
            "(is_interpolated OR position = 0) AND NOT is_reversed"
        )
        if not required_levels_df.filter("terrain_source = 'raster'").isEmpty():
            points_per_degree = (
                request.raster_points_per_degree
                or 1 / regions.compute_raster_step(request.box)
            )
            log.info(
                "The terrain raster has a step of %r degrees.", 1 / points_per_degree
            )
            dem = Raster(
                checkpoint(
                    mosaic.build_region_pixels(
                        region_df, tables.tiles(region_df), points_per_degree
                    )
                ),
                points_per_degree,
            )
            return regions.targets(terrain.cells, terrain.levels, dem).drop("region_id")
    cells_df = tables["hex_cells"].filter(request.box.holds_cell())
    terrain_df = tables["cell_terrain"]
    if not request.box.is_global:
        cells_df = checkpoint(
            cells_df.filter(cells_df["h3_res"].isin(*request.resolutions))
        )
        terrain_df = cell_terrain.prune_to_cells(terrain_df, cells_df)
    return cell_terrain.targets(cells_df, terrain_df, request.resolutions)
