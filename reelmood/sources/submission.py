"""Read and write submissions: CSV with the header ``id,sentiment`` and ids preserved verbatim."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.runtime import new_staging_folder
from reelmood.sources.storage import Location, Versions

HEADER = "id,sentiment"
CURRENT_POINTER_FILE = "CURRENT"

# Even with quoting disabled, Spark quotes a field that contains the separator or starts with the
# comment character. To avoid this, write each line as one field and set both to control characters.
_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "sep": "\x1f",
    "comment": "\x1e",
    "quote": "",
    "escapeQuotes": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_submission(predictions: DataFrame, submission_dir: Location) -> Location:
    """Publish ``id, sentiment`` rows as a new submission version, one file per partition.

    The ``CURRENT`` pointer file in ``submission_dir`` is updated with the path of that version.
    """
    writer = _to_csv_lines(predictions).write.options(**_VERBATIM_CSV_OPTIONS)
    version = Versions(submission_dir).publish(
        lambda staging_dir: writer.csv(staging_dir.path)
    )
    (submission_dir / CURRENT_POINTER_FILE).write_bytes(
        f"{version.path}\n".encode(), overwrite=True
    )
    return version


def validate_submission_path(file: Location) -> None:
    """Raise if the path exists and is not a submission file, to prevent accidental overwrites."""
    header = f"{HEADER}\n".encode()
    if file.exists() and not (
        file.is_file() and header.startswith(file.read_bytes(len(header)))
    ):
        raise FileExistsError(f"{file.path} exists and is not a submission file")


def write_submission_file(predictions: DataFrame, file: Location) -> None:
    """Write ``id, sentiment`` rows in order to a single file, overwriting any previous submission.

    Part files are written in parallel and then concatenated into the output file.
    """
    validate_submission_path(file)
    staging_dir = new_staging_folder(file.spark)
    _to_csv_lines(predictions).write.text(staging_dir.path, compression="none")
    part_files = [
        part for part in staging_dir.children() if part.name.startswith("part-")
    ]
    part_files.sort(key=lambda part: int(part.name.split("-")[1]))
    file.write_bytes(f"{HEADER}\n".encode(), part_files, overwrite=True)


def read_submission(submission_dir: Location) -> DataFrame:
    """Read the latest submission as ``id, sentiment``. Sentiments other than 0 or 1 become null."""
    lines_df = submission_dir.spark.read.text(
        Versions(submission_dir).latest().path, lineSep="\n"
    )
    return lines_df.filter(F.col("value") != HEADER).select(
        F.regexp_replace("value", r",[^,]*\z", "").alias("id"),
        F.regexp_extract("value", r",([01])\z", 1).try_cast("int").alias("sentiment"),
    )


def _to_csv_lines(predictions: DataFrame) -> DataFrame:
    return predictions.select(F.concat_ws(",", "id", "sentiment").alias(HEADER))
