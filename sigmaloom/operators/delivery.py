"""Send rows from the executors to an external sink, with retries and a per-row delivery status.

Delivery is at least once: a task that fails partway resends its rows when retried. The status DataFrame is
lazy and every action on it sends the rows again, so write it out once and read that copy.
"""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sigmaloom.operators.arrow import extend_schema, append_fields

# Takes records as dictionaries and returns the indices of rejected records, or None if all were accepted.
Sender = Callable[[list[dict[str, Any]]], Iterable[int] | None]

REJECTED = "rejected"

_STATUS_TYPE = pa.struct(
    {
        "chunk_id": pa.string(),
        "attempts": pa.int32(),
        "delivered": pa.bool_(),
        "waited_seconds": pa.float64(),
        "send_error": pa.string(),
    }
)


@dataclass(frozen=True)
class RetryPolicy:
    """Chunking and retry settings for record delivery.

    Attributes:
        chunk_size: Maximum number of records per sender call.
        attempts: Maximum number of attempts per record, including the first.
        first_wait: Initial backoff in seconds; doubles with each further retry.
        retry_on: Exceptions that trigger a retry of all pending records. Any other fails them without a retry.
        sleep: Function called to wait between attempts.
    """

    chunk_size: int = 500
    attempts: int = 5
    first_wait: float = 0.5
    retry_on: tuple[type[Exception], ...] = (ConnectionError, TimeoutError)
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if self.chunk_size < 1 or self.attempts < 1:
            raise ValueError("chunk_size and attempts must be at least 1")


DEFAULT_RETRY_POLICY = RetryPolicy()


class DeliveryOutcome(NamedTuple):
    """Delivery result for a single record."""

    attempts: int
    delivered: bool
    waited_seconds: float
    send_error: str | None


def deliver_records(
    records: DataFrame,
    sender: Sender,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    fields: Sequence[str] = ("routing_key", "payload"),
) -> DataFrame:
    """Send the `fields` of every row, and add or replace `chunk_id` and the `DeliveryOutcome` columns."""

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_ids = (
            f"{TaskContext.get().partitionId()}-{chunk_index}"
            for chunk_index in count()
        )
        for batch in batches:
            statuses = []
            for chunk in batched(batch.select(fields).to_pylist(), policy.chunk_size):
                chunk_id = next(chunk_ids)
                statuses += [
                    (chunk_id, *outcome)
                    for outcome in send_with_retry(chunk, sender, policy)
                ]
            yield append_fields(batch, statuses, _STATUS_TYPE)

    input_df = records.drop(*_STATUS_TYPE.names)
    return input_df.mapInArrow(send_partition, extend_schema(input_df, _STATUS_TYPE))


def send_with_retry(
    chunk: Sequence[dict[str, Any]], sender: Sender, policy: RetryPolicy
) -> list[DeliveryOutcome]:
    """Send one chunk, retrying with exponential backoff as `policy` allows. Accepted records are not resent."""
    outcomes: dict[int, DeliveryOutcome] = {}
    pending, waited_seconds = list(range(len(chunk))), 0.0
    for attempt in range(1, policy.attempts + 1):
        if not pending:
            break
        if attempt > 1:
            backoff_seconds = policy.first_wait * 2 ** (attempt - 2)
            policy.sleep(backoff_seconds)
            waited_seconds += backoff_seconds
        errors, retryable = _try_send(
            [chunk[index] for index in pending], sender, policy
        )
        for position, index in enumerate(pending):
            outcomes[index] = DeliveryOutcome(
                attempt, position not in errors, waited_seconds, errors.get(position)
            )
        pending = [
            index for index in pending if retryable and not outcomes[index].delivered
        ]
    return list(outcomes.values())


def _try_send(
    records: list[dict[str, Any]], sender: Sender, policy: RetryPolicy
) -> tuple[dict[int, str], bool]:
    """Call the sender once and return the errors by record index and whether they are retryable."""
    try:
        return dict.fromkeys(sender(records) or (), REJECTED), True
    except Exception as error:
        error_message = f"{type(error).__name__}: {error}"
        return dict.fromkeys(range(len(records)), error_message), isinstance(
            error, policy.retry_on
        )
