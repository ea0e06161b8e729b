"""The shop's feeds and their fixed schemas.

``seq`` is a record's arrival sequence number within its feed. It is unique for login and order
events. Behavior and access events can be delivered twice, as exact duplicates with the same
``seq``. All other columns of a typed feed are nullable.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopsignal.sources.schemas import find_schema_mismatch
from shopsignal.storage import join_path


class SchemaMismatchError(ValueError):
    """Raised when stored records do not match their feed's schema."""


@dataclass(frozen=True)
class Feed:
    """A named Parquet dataset with a fixed schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the feed's path under ``data_dir``, the root directory of all feeds."""
        return join_path(data_dir, f"{self.name}.parquet")

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the feed from its path under ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the records at ``path`` using the feed's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def read_checked(self, spark: SparkSession, path: str) -> DataFrame:
        """Like :meth:`read`, but raise if any file has missing, extra or wrongly typed columns."""
        if mismatch := find_schema_mismatch(spark, path, self.schema):
            raise SchemaMismatchError(
                f"{self.name} must have {self.schema}, but {mismatch}"
            )
        return self.read(spark, path)

    def read_stream(self, spark: SparkSession, path: str) -> DataFrame:
        """Stream records from files as they arrive in the directory ``path``."""
        return spark.readStream.schema(self.schema).parquet(path)


BEHAVIOR_LINES = Feed("behavior_lines", "seq bigint, line string")
ACCESS_LINES = Feed("access_lines", "seq bigint, line string")
BEHAVIOR_EVENTS = Feed(
    "behavior_events",
    "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, "
    "event_time bigint",
)
ACCESS_EVENTS = Feed(
    "access_events",
    "seq bigint, ip string, user_name string, event_time_ms bigint, http_method string, url string",
)
LOGIN_EVENTS = Feed(
    "login_events",
    "seq bigint, user_id bigint, ip string, event_type string, event_time bigint",
)
ORDER_EVENTS = Feed(
    "order_events", "seq bigint, order_id bigint, event_type string, event_time bigint"
)
ACCOUNT_REVIEWS = Feed(
    "account_reviews",
    "review_id bigint, user_id bigint, compromised boolean, review_time bigint",
)
CLIENT_REVIEWS = Feed(
    "client_reviews", "review_id bigint, ip string, robot boolean, review_time bigint"
)
DETECTOR_SNAPSHOT = Feed(
    "detector_snapshot",
    "detector string, seq bigint, entity_id bigint, event_time bigint",
)
