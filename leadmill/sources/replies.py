"""Archive source that replays a table of the publisher's recorded HTTP responses.

Each row is one response, keyed by ``folder``, ``file_name`` and ``attempt_no``, with its
``http_status``, ``content_type`` and body in ``file_bytes``.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from leadmill.operators.joins import apply_bloom_filter
from leadmill.sources import file_tasks
from leadmill.sources.archives import FILE_KEY
from leadmill.sources.files import map_files, move_files
from leadmill.storage.folder import Folder
from leadmill.storage.scratch import materialize

MAX_ATTEMPTS = 15


@dataclass(frozen=True)
class RecordedResponses:
    """Serves each archive from its first valid response within ``most_attempts`` attempts.

    A valid response has status 200, a ZIP content type, and a body whose members all extract.
    """

    replies: DataFrame
    most_attempts: int = MAX_ATTEMPTS

    def download(self, archives: DataFrame, target_uri: str) -> DataFrame:
        """Write each archive to ``target_uri``, reporting the last error for any that fail.

        Bodies are validated and staged in the task that reads them, so only metadata is shuffled.
        """
        status = col("http_status")
        mime_type = coalesce("content_type", lit("none"))
        response_error = (
            when(status.isNull(), "The connection failed")
            .when(status != 200, concat(lit("The status is "), status))
            .when(
                ~lower(mime_type).contains("zip"),
                concat(lit("The content type is "), mime_type),
            )
        )
        eligible_attempts = self.replies.filter(
            col("attempt_no").between(1, self.most_attempts)
        )
        responses = apply_bloom_filter(eligible_attempts, archives, FILE_KEY).select(
            *FILE_KEY,
            "attempt_no",
            response_error.alias("failure_detail"),
            when(response_error.isNull(), col("file_bytes")).alias("file_bytes"),
        )
        with Folder(archives.sparkSession, target_uri).staging() as staging:
            task = partial(file_tasks.stage_replies, staging_root=staging.uri)
            success = when(
                col("path").isNotNull(), struct("attempt_no", "landed_bytes", "path")
            )
            last_error = max_by("failure_detail", "attempt_no")
            attempt_summary = (
                map_files(responses, task, file_tasks.REPLY_SCHEMA)
                .groupBy(FILE_KEY)
                .agg(F.min(success).alias("good"), last_error.alias("fault"))
            )
            results = archives.select(FILE_KEY).join(attempt_summary, FILE_KEY, "left")
            results = materialize(results, "replies")
            move_files(results.select("folder", "good.path").dropna(), target_uri)
        failure = when(
            col("good").isNull(), coalesce("fault", lit("There was no reply"))
        )
        return results.select(
            *FILE_KEY, "good.landed_bytes", failure.alias("failure_detail")
        )
