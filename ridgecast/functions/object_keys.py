"""SQL expressions for parsing forecast run metadata from source and output object keys."""

from ridgecast.functions.times import run_time

DATASET_FOLDER = "weather"

# A forecast file name ends with the run time, the first and last lead hours, and the step.
_FORECAST_FILE_PATTERN = r"([0-9]{10})_f[0-9]+_f[0-9]+_[0-9]+\.nc\z"

# A data file is in a partition directory and is neither hidden nor temporary.
_DATA_FILE_PATTERN = (
    rf"\A{DATASET_FOLDER}/model=[^/]+/date=(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
    r"/hour=(?:[01]?[0-9]|2[0-3])/h3_res=[0-9]{1,2}/[^/._][^/]*\.parquet\z"
)


def model_code(key: str) -> str:
    """Extract the top-level directory of a source key, or null if the key has no directory."""
    return f"if(contains({key}, '/'), substring_index({key}, '/', 1), NULL)"


def extract_trailing_timestamp(key: str) -> str:
    """Extract the ten digits before a forecast file name's lead-hour suffix; empty string for other keys."""
    return f"regexp_extract(substring_index({key}, '/', -1), r'{_FORECAST_FILE_PATTERN}', 1)"


def extract_first_timestamp(key: str) -> str:
    """Extract the first ten consecutive digits in a file name; empty string if there is no match."""
    return f"regexp_extract(substring_index({key}, '/', -1), '[0-9]{{10}}', 0)"


def parse_timestamp(timestamp_str: str) -> str:
    """Parse YYYYMMDDHH as a timestamp; null unless the date is valid and the hour is 00 to 23."""
    formatted = f"regexp_replace({timestamp_str}, r'\\A(?!0000)(....)(..)(..)(..)', '$1-$2-$3 $4:00:00')"
    return f"try_cast({formatted} AS timestamp_ntz)"


def is_data_file(key: str) -> str:
    """Check whether an output key matches the data file pattern. Its date may still be invalid."""
    return f"(substring_index({key}, '/', -6) RLIKE r'{_DATA_FILE_PATTERN}')"


def partition_values(key: str) -> dict[str, str]:
    """Extract the model, run time and resolution from a data file key. The time is null if the date is invalid."""

    def extract_partition_value(name: str, index_from_end: int) -> str:
        return f"substr(substring_index(substring_index({key}, '/', -{index_from_end}), '/', 1), {len(name) + 2})"

    run_date = f"try_cast({extract_partition_value('date', 4)} AS date)"
    return {
        "model": extract_partition_value("model", 5),
        "init_time": run_time(
            run_date, f"try_cast({extract_partition_value('hour', 3)} AS int)"
        ),
        "h3_res": f"try_cast({extract_partition_value('h3_res', 2)} AS int)",
    }


def partition_folder(model: str, run_date: str, run_hour: str, res: str) -> str:
    """Build a partition path relative to the output root, without a trailing slash."""
    return (
        f"concat('{DATASET_FOLDER}/model=', {model}, '/date=', string({run_date}),"
        f" '/hour=', string({run_hour}), '/h3_res=', string({res}))"
    )
