"""Reports as named JSON files: `<folder>/<report>.json`, or `<folder>/<batch>/<report>.json` for multiple batches."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from draftlens.sources.storage import Location, empty_frame


def publish_reports(
    reports: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> list[Location]:
    """Write each row of `reports` (`partition_by`, report, json) to its own file and return the file locations.

    Spark writes all reports to a staging folder before any is renamed into place. Readers therefore never see a
    partial report, and a failure during computation leaves previously published reports unchanged.
    """
    keys = [*partition_by, "report"]
    published = []
    with folder.staging() as staging:
        reports.select(*keys, "json").write.partitionBy(*keys).text(
            (staging / "texts").path, compression="none"
        )
        for part_file in (staging / "texts").glob(
            "/".join([*(f"{key}=*" for key in keys), "part-*"])
        ):
            values = [
                unquote(segment.partition("=")[2])
                for segment in part_file.parent.path.split("/")[-len(keys) :]
            ]
            target = folder / f"{'/'.join(values)}.json"
            part_file.move_to(target)
            published.append(target)
    return published


def read(spark: SparkSession, files: Sequence[Location]) -> DataFrame:
    """Read published reports as `json` text, along with the `report` name and parent `folder` name."""
    if not files:
        return empty_frame(spark, "folder string, report string, json string")
    return spark.read.text([file.path for file in files], wholetext=True).selectExpr(
        "split_part(_metadata.file_path, '/', -2) AS folder",
        "substring_index(_metadata.file_name, '.', 1) AS report",
        "value AS json",
    )
