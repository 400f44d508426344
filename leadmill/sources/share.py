"""The publisher's WebDAV share, with one folder per month. All requests run on executors."""

from base64 import b64encode
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    from_xml,
    inline,
    lit,
    replace,
    substring_index,
    try_to_timestamp,
    try_url_decode,
    url_encode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from leadmill.functions.paths import basename, is_month
from leadmill.sources import file_tasks
from leadmill.sources.archives import FILE_KEY
from leadmill.storage.scratch import materialize

MAX_CONNECTIONS = 8

# The fields read from a WebDAV listing (RFC 4918), and its timestamp format without the weekday.
_MULTISTATUS_SCHEMA = """response array<struct<
    href: string,
    propstat: array<struct<prop: struct<getlastmodified: string, getcontentlength: string>>>
>>"""
_TIME_FORMAT = "d MMM yyyy HH:mm:ss z"


@dataclass(frozen=True)
class WebDavShare:
    """Client for listing and downloading the monthly folders of a WebDAV share.

    ``connections`` limits the load on the publisher. ``retry_waits`` gives the delay in seconds
    before each retry of a failed request. A public share's ``token`` is sent as the username.
    """

    url: str
    token: str | None = field(default=None, repr=False)
    connections: int = MAX_CONNECTIONS
    retry_waits: Sequence[float] = (5, 30)

    def listing(self, spark: SparkSession) -> DataFrame:
        """List the share root and each month's folder, materialized to avoid repeat requests."""
        root = self._entries(spark.range(1).select(self._url_of(lit(""))))
        months = (
            root.select(basename("href").alias("name"))
            .where(is_month("name"))
            .distinct()
        )
        return root.union(
            self._entries(months.select(self._url_of(col("name"), lit(""))))
        )

    def download(self, archives: DataFrame, target_uri: str) -> DataFrame:
        """Download each archive to ``target_uri`` and return its status.

        Downloads are lazy and run when the result is evaluated. An archive is kept only if it is
        valid and its size matches ``remote_bytes``, when known.
        """
        task = partial(
            file_tasks.fetch,
            target_root=target_uri,
            headers=self._headers,
            waits=self.retry_waits,
        )
        requests = archives.select(
            *FILE_KEY, "remote_bytes", self._url_of(*map(col, FILE_KEY))
        )
        schema = from_arrow_schema(file_tasks.FETCHED_SCHEMA)
        return requests.repartition(self.connections).mapInArrow(task, schema)

    @property
    def _headers(self) -> dict[str, str]:
        if not self.token:
            return {}
        return {
            "Authorization": "Basic " + b64encode(self.token.encode() + b":").decode()
        }

    def _url_of(self, *segments: Column) -> Column:
        encoded = [replace(url_encode(part), lit("+"), lit("%20")) for part in segments]
        return concat_ws("/", lit(self.url.rstrip("/")), *encoded).alias("url")

    def _entries(self, folder_urls: DataFrame) -> DataFrame:
        task = partial(
            file_tasks.list_folders, headers=self._headers, waits=self.retry_waits
        )
        schema = from_arrow_schema(file_tasks.DOCUMENT_SCHEMA)
        documents = folder_urls.repartition(self.connections).mapInArrow(task, schema)
        return materialize(parse_listings(documents), "listing")


def parse_listings(documents: DataFrame) -> DataFrame:
    """Parse the WebDAV XML in ``text`` into decoded ``href``, ``last_modified`` and ``size_bytes``.

    A truncated document fails the job, since its month would otherwise appear complete.
    """
    parsed = from_xml(
        "text", _MULTISTATUS_SCHEMA, {"ignoreNamespace": "true", "mode": "FAILFAST"}
    )

    def get_property(name: str) -> Column:
        return array_max(col("propstat.prop")[name])

    decoded_href = try_url_decode(replace("href", lit("+"), lit("%2B")))
    last_modified = substring_index(get_property("getlastmodified"), ", ", -1)
    return (
        documents.select(inline(parsed["response"]))
        .where(col("href").isNotNull())
        .select(
            coalesce(decoded_href, "href").alias("href"),
            try_to_timestamp(last_modified, lit(_TIME_FORMAT)).alias("last_modified"),
            get_property("getcontentlength").try_cast("long").alias("size_bytes"),
        )
    )
