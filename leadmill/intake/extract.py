"""Extract landed archives into one folder per month on shared storage."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct

from leadmill.functions.paths import is_month
from leadmill.schemas import MONTH_COLUMN
from leadmill.sources.archives import FILE_KEY, stage_members
from leadmill.sources.files import move_files
from leadmill.storage.folder import Folder
from leadmill.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractionResult:
    """The extracted ``files`` with their checksums, and the archives that ``failed``."""

    files: DataFrame
    failed: DataFrame


def extract_archives(landed: DataFrame, target_root: str) -> ExtractionResult:
    """Extract the archives in each month folder into ``<target_root>/<month>``.

    Each archive is decompressed once into a staging folder, verifying checksums in the same pass.
    Only members of valid archives are moved to the target, so a corrupt archive leaves no partial
    output. Members are deduplicated by month and name, regardless of content, keeping the last
    entry of the archive whose name sorts last. The landed files are not modified.
    """
    target = Folder(landed.sparkSession, target_root)
    with target.staging() as staging:
        staged = materialize(
            stage_members(landed.filter(is_month("folder")), staging.uri), "staged"
        )
        member_struct = struct("file_name", "entry_no", "size_bytes", "sha256", "path")
        deduplicated = (
            staged.select(*FILE_KEY, inline("members"))
            .groupBy("folder", "member_name")
            .agg(F.max(member_struct).alias("winner"))
            .select("folder", "member_name", "winner.*")
        )
        log.info(
            "Unpacked %d files into %s",
            move_files(deduplicated, target.uri),
            target.uri,
        )
    files = deduplicated.select(
        "folder", "member_name", "file_name", "size_bytes", "sha256"
    )
    failed = staged.filter(col("members").isNull()).select(*FILE_KEY, "failure_detail")
    column_renames = {"folder": MONTH_COLUMN, "file_name": "archive_name"}
    return ExtractionResult(files.withColumnsRenamed(column_renames), failed)
