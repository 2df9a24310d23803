"""Write STAC items as GeoParquet.

Spark's Parquet writer cannot add the required footer metadata, so the file is written with PyArrow in a task.
"""

import json
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ridgecast.session import ship_package
from ridgecast.sources.folders import to_uri
from ridgecast.sources.task_files import locate

ITEMS_PER_ROW_GROUP = 10_000


def _build_footer_metadata(collection: dict) -> dict[str, str]:
    """Build the GeoParquet and STAC footer metadata. Omitting ``crs`` implies WGS 84 longitude and latitude."""
    geometry_metadata = {
        "encoding": "WKB",
        "geometry_types": ["Polygon"],
        "bbox": collection["extent"]["spatial"]["bbox"][0],
        "covering": {
            "bbox": {edge: ["bbox", edge] for edge in ("xmin", "ymin", "xmax", "ymax")}
        },
    }
    return {
        "geo": json.dumps(
            {
                "version": "1.1.0",
                "primary_column": "geometry",
                "columns": {"geometry": geometry_metadata},
            }
        ),
        "stac-geoparquet": json.dumps(
            {"version": "1.0.0", "collections": {collection["id"]: collection}}
        ),
    }


def _write_file(
    uri: str, keys: dict[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write batches to a hidden temporary file and then rename it, so that readers never see a partial write."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in first_batch.schema
    ]
    schema = pa.schema(fields, metadata=keys)
    fs, path = locate(uri)
    fs.create_dir(parent_dir := path.rpartition("/")[0])
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    row_count = 0
    with pq.ParquetWriter(
        temp_path, schema, filesystem=fs, compression="zstd"
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch.cast(schema), row_group_size=ITEMS_PER_ROW_GROUP)
            row_count += len(batch)
    fs.move(temp_path, path)
    yield pa.record_batch({"items": [row_count]})


def write_items(items_df: DataFrame, path: str, collection: dict) -> int:
    """Write items in time order to a single file at ``path`` and return the number written.

    A single file is needed because HTTPS clients cannot list directories. There is one item per run in the
    look-back window, and items are streamed to the writer one batch at a time.
    """
    ship_package(items_df.sparkSession)
    sorted_df = items_df.repartition(1).sortWithinPartitions("datetime", "id")
    write_partition = partial(
        _write_file,
        to_uri(items_df.sparkSession, path),
        _build_footer_metadata(collection),
    )
    return sum(
        row["items"]
        for row in sorted_df.mapInArrow(write_partition, "items bigint").collect()
    )
