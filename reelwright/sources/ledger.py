"""Tracking of the delivered files that a job has already processed."""

from pyspark.sql import DataFrame

from reelwright.sources.tables import FolderTable


class DeliveryLedger(FolderTable):
    """A table with one row per processed file, keyed by `file_id`."""

    def unseen(self, files: DataFrame) -> DataFrame:
        return files.join(self.read(), "file_id", "anti") if self.exists() else files

    def record(self, files: DataFrame) -> None:
        self.append(files.drop("body"))
