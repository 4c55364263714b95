"""Publish related tables, such as a run's maps and their legends, together as one release.

    FOLDER/edition=NAME/TABLE/*.parquet

All tables of a release are staged first, and a rename then replaces the previous release's folder. An interrupted
job therefore leaves a complete release, old or new, and never mixes new bands with old levels. The files contain
all their columns, so any Parquet reader can load a table across releases with the glob `FOLDER/edition=*/TABLE`.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.runtime import run_concurrently, write_partitioned
from verigrid.sources import files


class ReleaseStore:
    """A folder of releases, one per `edition` value. Replaced releases are backed up in its `_replaced` subfolder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, table: str) -> DataFrame:
        return files.strict_reader(self.spark).parquet(
            f"{self.folder}/edition=*/{table}"
        )

    def publish(self, by: Sequence[str], **tables: DataFrame) -> None:
        """Fully overwrite each release that has rows in `tables`. The `by` column values form the release name.

        Every row gets the same `publication` ID, so readers can check that their tables were published together.
        """
        spark = self.spark
        publication_id = files.unique_timestamp_id()
        metadata_columns = {
            "publication": F.lit(publication_id),
            "edition": F.url_encode(F.concat_ws("_", *by)),
        }
        with files.scratch_folder(spark, self.folder) as temp_dir:
            dfs_by_path = {
                f"{temp_dir}/{name}": df.withColumns(metadata_columns)
                for name, df in tables.items()
            }
            run_concurrently(
                spark,
                *(
                    partial(write_partitioned, df, path, ["edition"])
                    for path, df in dfs_by_path.items()
                ),
            )
            tables_by_release = defaultdict(list)
            for name in tables:
                for release in files.list_file_names(spark, f"{temp_dir}/{name}"):
                    if release.startswith("edition="):
                        tables_by_release[release].append(name)
            for release, table_names in tables_by_release.items():
                staging_dir = f"{temp_dir}/{release}"
                for name in table_names:
                    files.rename(
                        spark, f"{temp_dir}/{name}/{release}", f"{staging_dir}/{name}"
                    )
                files.swap_in(
                    spark,
                    staging_dir,
                    f"{self.folder}/{release}",
                    f"{self.folder}/_replaced/{publication_id}/{release}",
                )
