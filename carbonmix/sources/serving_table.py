"""Catalog tables for derived results, updated by replacing entire day partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from carbonmix.sources.catalog_table import CatalogTable
from carbonmix.sources.tables import Days, WriteResult, day_sql, create_empty_df


class ServingTable(CatalogTable):
    """A table whose days are subpartitioned by `revision`. Reads return the latest revision of each day.

    A store created by the current run only has revision 0, which is overwritten in place. In any other store, files
    are never deleted: each replacement writes a new revision, and `superseded_folders` lists the older ones.
    """

    _below_day = ("revision",)

    def read(self, days: Days | None = None) -> DataFrame:
        return self._scan(
            [
                self._subfolder(day, revisions[-1])
                for day, revisions in self._revisions(days).items()
            ]
        )

    def replace_days(self, df: DataFrame, days: Days) -> WriteResult:
        """Replace the `days` partitions with `df`, which must fall within them and may be derived from this table."""
        self.create_if_absent()
        revisions_by_day = self._revisions(days)
        in_place = self.folder.is_from_this_run
        revision = (
            0
            if in_place
            else max(
                (revisions[-1] + 1 for revisions in revisions_by_day.values()),
                default=0,
            )
        )
        rebalanced_df = self._conform(df).hint("rebalance", self._part)
        result = self._insert(
            rebalanced_df.withColumn("revision", lit(revision)), overwrite=in_place
        )
        for empty_day in revisions_by_day.keys() - result.days:
            partition = f"{self.name} PARTITION ({self._part} = {day_sql(empty_day)}, revision = {revision})"
            statement = f"INSERT {'OVERWRITE' if in_place else 'INTO'} {partition} SELECT * FROM {{nothing}}"
            self.spark.sql(
                statement,
                nothing=create_empty_df(self.spark, self._in_files.simpleString()),
            )
        return result

    def replace_keys(
        self, keys_df: DataFrame, updates_df: DataFrame, days: Days
    ) -> WriteResult:
        """Within `days`, replace the rows matching `keys_df` with `updates_df` and keep all other rows."""
        unchanged_df = self.read(days).join(keys_df, keys_df.columns, "left_anti")
        return self.replace_days(
            unchanged_df.unionByName(updates_df, allowMissingColumns=True), days
        )

    def superseded_folders(self) -> list[str]:
        """Return the paths of old revisions, which new readers no longer use and a retention policy can expire."""
        superseded = (
            (day, revision)
            for day, revisions in self._revisions().items()
            for revision in revisions[:-1]
        )
        return [
            f"{self.path}/{self._subfolder(day, revision)}"
            for day, revision in superseded
        ]

    def _revisions(self, days: Days | None = None) -> dict[str, list[int]]:
        selected_days = (day for day in self.days() if days is None or day in days)
        by_day = {
            day: sorted(map(int, self._values("revision", f"{self._part}={day}")))
            for day in selected_days
        }
        return {day: revisions for day, revisions in by_day.items() if revisions}

    def _subfolder(self, day: str, revision: int) -> str:
        return f"{self._part}={day}/revision={revision}"
