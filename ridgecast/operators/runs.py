"""Derive forecast run metadata from the object listings of the source and output stores.

A listing has one row per object per poll, so it contains duplicate keys, as well as many unrelated files.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.functions import derive, aliased_columns, object_keys, over
from ridgecast.functions.times import (
    EPOCH,
    hours_between,
    in_lookback,
    add_hours,
    seconds_between,
)
from ridgecast.operators.ordered import compute_exact_medians, find_sequence_gaps
from ridgecast.schema import (
    MIN_ROLLUP_RESOLUTION,
    DEFAULT_RESOLUTION,
    PUBLISHED_RESOLUTIONS,
    RUN_KEY,
)

GAP_LOOKBACK_DAYS = 7
HOURS_BETWEEN_RUNS = 12
SCHEDULED_HOURS = tuple(range(0, 24, HOURS_BETWEEN_RUNS))
_EXPECTED_RESOLUTIONS = f"array{PUBLISHED_RESOLUTIONS}"


def _with_model(listing: DataFrame, models: DataFrame) -> DataFrame:
    with_code = derive(listing, code=object_keys.model_code("object_key"))
    return with_code.join(models.select("code", "model"), "code").drop("code")


def source_files(listing: DataFrame, models: DataFrame) -> DataFrame:
    """Filter a listing to forecast files with valid names and add their run key. Supports streaming input."""
    parsed = derive(
        listing,
        init_time=object_keys.parse_timestamp(
            object_keys.extract_trailing_timestamp("object_key")
        ),
    )
    return _with_model(parsed.filter("init_time IS NOT NULL"), models)


def select_data_files(listing: DataFrame) -> DataFrame:
    """Filter a listing to published data files and add their run key and resolution. Supports streaming input."""
    files = listing.filter(object_keys.is_data_file("object_key"))
    return derive(files, **object_keys.partition_values("object_key")).filter(
        "init_time IS NOT NULL"
    )


def build_source_manifest(listing: DataFrame, models: DataFrame) -> DataFrame:
    """Return one row per run with its maximum object key, that key's latest upload, and the run's first-seen time."""
    runs = source_files(listing, models).groupBy(*RUN_KEY)
    runs = runs.agg(
        *aliased_columns(chosen="max(struct(object_key, modified, size_bytes))"),
        *aliased_columns(
            files="count(DISTINCT object_key)", first_seen="min(modified)"
        ),
    )
    return runs.select(
        *RUN_KEY,
        "chosen.object_key",
        "files",
        "chosen.modified",
        "chosen.size_bytes",
        "first_seen",
    )


def get_latest_files(listing: DataFrame, models: DataFrame) -> DataFrame:
    """Return each model's most recently modified ``.nc`` file, which may not belong to its newest run."""
    files = _with_model(listing.filter("endswith(object_key, '.nc')"), models)
    latest = files.groupBy("model").agg(
        *aliased_columns(latest="max(struct(modified, object_key))")
    )
    init_time = object_keys.parse_timestamp(
        object_keys.extract_first_timestamp("object_key")
    )
    return derive(
        latest.select("model", "latest.object_key", "latest.modified"),
        init_time=init_time,
    )


def build_output_manifest(listing: DataFrame) -> DataFrame:
    """Return one row per run that has output, with its resolutions and whether all expected ones are present."""
    resolutions = "sort_array(collect_set(h3_res))"
    is_complete = f"size(array_except({_EXPECTED_RESOLUTIONS}, {resolutions})) = 0"
    runs = select_data_files(listing).groupBy(*RUN_KEY)
    return runs.agg(
        *aliased_columns(resolutions=resolutions, is_complete=is_complete),
        *aliased_columns(
            files="count(DISTINCT object_key)", last_modified="max(modified)"
        ),
    )


def partition_sizes(listing: DataFrame) -> DataFrame:
    """Compute the size of each run and resolution, counting only the latest version of each file.

    Footer-derived metrics are null if any footer in the partition is unreadable.
    """
    versions = derive(
        select_data_files(listing),
        row_groups="array_size(row_group_bytes)",
        compressed_bytes="aggregate(row_group_bytes, 0L, (total, bytes) -> total + coalesce(bytes, 0L))",
    )
    footer_columns = ("row_groups", "compressed_bytes")
    files = versions.groupBy("object_key", *RUN_KEY, "h3_res").agg(
        *aliased_columns(
            **{
                name: f"max_by({name}, modified)"
                for name in ("size_bytes", *footer_columns)
            }
        )
    )
    return files.groupBy(*RUN_KEY, "h3_res").agg(
        *aliased_columns(
            files="count(*)",
            unreadable_files="count_if(row_groups IS NULL)",
            file_bytes="sum(size_bytes)",
        ),
        *aliased_columns(
            **{
                name: f"if(count({name}) = count(*), sum({name}), NULL)"
                for name in footer_columns
            }
        ),
    )


def find_stale_levels(listing: DataFrame) -> DataFrame:
    """Find rollup partitions that were last written before the finest resolution of their run.

    These remain when a job stops after overwriting the finest resolution, and the run still appears complete.
    """
    levels = (
        select_data_files(listing)
        .filter(f"h3_res >= {MIN_ROLLUP_RESOLUTION}")
        .groupBy(*RUN_KEY, "h3_res")
    )
    levels = levels.agg(*aliased_columns(modified="max(modified)"))
    return derive(
        levels, finest_modified=f"max_by(modified, h3_res) {over(RUN_KEY)}"
    ).filter("modified < finest_modified")


def get_recent_runs(
    listing: DataFrame, models: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Return the runs in the lookback window, each with its maximum source object key."""
    recent_files = source_files(listing, models).filter(
        in_lookback("init_time", as_of, days)
    )
    return recent_files.groupBy(*RUN_KEY).agg(
        *aliased_columns(object_key="max(object_key)")
    )


def find_gaps(
    sources: DataFrame,
    outputs: DataFrame,
    models: DataFrame,
    as_of: date,
    days: int = GAP_LOOKBACK_DAYS,
    model: str | None = None,
) -> DataFrame:
    """Find recent source runs whose output is ``missing`` or ``partial``, sorted oldest first."""
    if model is not None:
        models = models.filter(F.col("model") == model)
    published = (
        select_data_files(outputs)
        .filter(in_lookback("init_time", as_of, days))
        .groupBy(*RUN_KEY)
    )
    published = published.agg(*aliased_columns(resolutions="collect_set(h3_res)"))
    runs = get_recent_runs(sources, models, as_of, days).join(
        published, [*RUN_KEY], "left"
    )
    runs = derive(
        runs,
        missing_resolutions=f"array_except({_EXPECTED_RESOLUTIONS}, coalesce(resolutions, array()))",
    )
    status = f"if(array_contains(missing_resolutions, {DEFAULT_RESOLUTION}), 'missing', 'partial')"
    gaps = derive(runs.filter("size(missing_resolutions) > 0"), status=status)
    return gaps.select(*RUN_KEY, "object_key", "status", "missing_resolutions").orderBy(
        "init_time", "model"
    )


def find_outages(listing: DataFrame, models: DataFrame) -> DataFrame:
    """Find ranges of missed runs in each model's twice-daily schedule, bounded on both sides by issued runs."""
    scheduled = source_files(listing, models).filter(
        f"hour(init_time) IN {SCHEDULED_HOURS}"
    )
    slots = derive(
        scheduled, slot=f"{hours_between(EPOCH, 'init_time')} div {HOURS_BETWEEN_RUNS}"
    )
    bounds = {
        f"{bound}_missing": add_hours(EPOCH, f"{bound} * {HOURS_BETWEEN_RUNS}")
        for bound in ("first", "last")
    }
    return find_sequence_gaps(slots, ["model"], "slot").select(
        "model", *aliased_columns(**bounds, missed_runs="last - first + 1")
    )


def compute_publication_delays(
    sources: DataFrame, outputs: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute per-model latency in seconds, from run time to source arrival and from arrival to publication."""
    arrivals = (
        source_files(sources, models)
        .groupBy(*RUN_KEY)
        .agg(*aliased_columns(first_seen="min(modified)"))
    )
    finest_outputs = (
        select_data_files(outputs)
        .filter(f"h3_res = {DEFAULT_RESOLUTION}")
        .groupBy(*RUN_KEY)
    )
    runs = arrivals.join(
        finest_outputs.agg(*aliased_columns(published="min(modified)")),
        [*RUN_KEY],
        "left",
    )
    runs = derive(
        runs,
        arrival=seconds_between("init_time", "first_seen"),
        publish=seconds_between("first_seen", "published"),
    )
    delays = runs.unpivot("model", ["arrival", "publish"], "stage", "seconds")

    def stage_metric_expr(stage: str, metric: str) -> str:
        return f"max({metric}) FILTER (WHERE stage = '{stage}')"

    stage_stats = compute_exact_medians(delays, ["model", "stage"], "seconds").groupBy(
        "model"
    )
    return stage_stats.agg(
        *aliased_columns(
            runs=stage_metric_expr("arrival", "n"),
            published_runs=f"coalesce({stage_metric_expr('publish', 'n')}, 0L)",
        ),
        *aliased_columns(
            median_arrival_s=stage_metric_expr("arrival", "median"),
            max_arrival_s=stage_metric_expr("arrival", "greatest"),
        ),
        *aliased_columns(
            median_publish_s=stage_metric_expr("publish", "median"),
            max_publish_s=stage_metric_expr("publish", "greatest"),
        ),
    )
