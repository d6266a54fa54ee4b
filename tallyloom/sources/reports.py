"""Published HTML reports: a table with one current report per run or batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.sources.store import Workspace

REPORTS_TABLE = "reports"


def publish_reports(reports_df: DataFrame, key: str, workspace: Workspace) -> DataFrame:
    """Upsert reports (key, html) into the reports table by ``key``."""
    return workspace.table(REPORTS_TABLE, keys=[key]).upsert(
        reports_df.sortWithinPartitions(key)
    )


def fetch_report(workspace: Workspace, key: str, value: int) -> str | None:
    """Return the current report for one run or batch. Files are sorted by key for data skipping."""
    row = (
        workspace.table(REPORTS_TABLE, keys=[key])
        .read()
        .where(col(key) == value)
        .first()
    )
    return row["html"] if row else None
