"""Job that separates a file store's orphaned images from those referenced by scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from shelfscan.functions.measures import total
from shelfscan.operators.files import content_digests, file_uses, with_content
from shelfscan.operators.joins import anti_join
from shelfscan.plans.result import JobResult
from shelfscan.sources.instance import Instance, table_path
from shelfscan.sources.paths import qualify_path
from shelfscan.sources.schemas import FILE_STORE_SCHEMA
from shelfscan.sources.scratch import materialize
from shelfscan.sources.tables import FileStore


def _copy_missing_files(
    file_store: FileStore, files_df: DataFrame, image_files_df: DataFrame
) -> DataFrame:
    """Append the files missing from `file_store` and return all of `files_df` with their stored size and hash.

    `files_df` must be materialized.
    """
    for images_df in with_content(
        materialize(anti_join(files_df, file_store.read(), ["file_id"]), "lacking"),
        image_files_df,
    ):
        file_store.append(images_df)
    return files_df.join(
        content_digests(file_store.read(), files_df.select("file_id")).drop(
            "original_filename"
        ),
        "file_id",
    )


def sweep_images(
    instance: Instance, cleaned_folder: str, quarantine_folder: str
) -> JobResult:
    """Split the file store into cleaned and quarantine `image_files` tables without modifying the instance.

    Files with the status `kept` go to the cleaned store. `scan_gone` and `never_linked` files are quarantined along
    with their status. Each file is copied unchanged and exactly once, even when rerun after an interruption. The
    result includes each file's size and hash at its destination.
    """
    if qualify_path(instance.spark, cleaned_folder) == qualify_path(
        instance.spark, quarantine_folder
    ):
        raise ValueError("the cleaned store and the quarantine need different folders")
    usage_df = materialize(file_uses(instance), "file_uses")
    cleaned_store = FileStore(instance.spark, table_path(cleaned_folder, "image_files"))
    quarantine_store = FileStore(
        instance.spark,
        table_path(quarantine_folder, "image_files"),
        f"{FILE_STORE_SCHEMA}, status string",
    )
    referenced_df = _copy_missing_files(
        cleaned_store, usage_df.filter("status = 'kept'"), instance.image_files
    )
    result_df = materialize(
        referenced_df.union(
            _copy_missing_files(
                quarantine_store,
                usage_df.filter("status != 'kept'"),
                instance.image_files,
            )
        ),
        "swept",
    )

    totals = {}
    for status, file_count, byte_count in sorted(
        result_df.groupBy("status").agg(count("*"), total("byte_count")).collect()
    ):
        totals |= {f"{status}_files": file_count, f"{status}_bytes": byte_count}
    return JobResult(
        result_df,
        totals,
        {"cleaned store": cleaned_store.path, "quarantine": quarantine_store.path},
    ).logged("sweep")
