"""Measure the intermediate data a job writes to the shared staging folder."""

from contextlib import suppress
from pathlib import Path
from urllib.parse import urlsplit

from clientela.plans.staging import get_shared_folder


def run_and_measure_staging(spark, job):
    """Run ``job()`` and return its collected rows and the size in bytes of its staged data."""
    staging_dir = Path(urlsplit(get_shared_folder(spark)).path)
    existing_paths = set(staging_dir.iterdir())
    result_df = job()
    staged_bytes = 0
    for new_path in set(staging_dir.iterdir()) - existing_paths:
        # Spark may be cleaning up an unreferenced checkpoint concurrently.
        with suppress(FileNotFoundError):
            staged_bytes += sum(file.stat().st_size for file in new_path.glob("part-*"))
    return result_df.collect(), staged_bytes
