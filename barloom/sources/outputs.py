"""Write a job's tables, exports and reports to its output directory."""

from __future__ import annotations

import json
import logging
import uuid
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.numbers import round_result
from barloom.scaling.scratch import new_scratch_path
from barloom.sources.files import write_new_file
from barloom.sources.tables import publish

log = logging.getLogger("barloom")

# The output is mostly repeated field names, so even the fastest level compresses well. Gzip files are not
# splittable, hence the limit on records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}


class Output:
    """Writes job output under ``folder``, or under a new scratch directory if none is given."""

    def __init__(self, spark: SparkSession, folder: str | None, job: str) -> None:
        self.spark = spark
        self.job = job
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, job)
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output directory."""
        return f"{self.folder}/{name}"

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows read back from storage."""
        return publish(df, self.path(name), partition_by)

    def export_json(self, name: str, df: DataFrame, compressed: bool = False) -> str:
        """Write strictly valid JSON Lines to a new directory and return its path.

        Doubles are rounded to four decimals, NaN and infinity become null, null fields are included, and
        timestamps are ISO 8601 strings in UTC. If ``compressed``, the output is written as ``.json.gz`` files.
        """
        export_dir = f"{self.path(name)}/{_generate_run_name()}"
        select_exprs = [
            f"{round_result(c)} AS {c}" if data_type == "double" else c
            for c, data_type in df.dtypes
        ]
        df.selectExpr(*select_exprs).write.options(
            timeZone="UTC", **(_GZIP_OPTIONS if compressed else {})
        ).json(
            export_dir,
            ignoreNullFields=False,
            encoding="UTF-8",
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss'Z'",
        )
        return export_dir

    def report(self, **results: Any) -> None:
        """Log a run's results and save them as a JSON file under ``reports``."""
        report_json = json.dumps({"job": self.job, **results}, default=str)
        log.log(
            logging.ERROR if results.get("error") else logging.INFO, "%s", report_json
        )
        write_new_file(
            self.spark,
            self.path(f"reports/{_generate_run_name()}.json"),
            report_json + "\n",
        )


def _generate_run_name() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
