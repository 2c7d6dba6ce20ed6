from collections import Counter

import pytest

from sigmaloom.operators.delivery import (
    REJECTED,
    DeliveryOutcome,
    RetryPolicy,
    deliver_records,
    send_with_retry,
)
from tests.support import collect_tuples

FIRST_TRY = DeliveryOutcome(1, True, 0.0, None)
SECOND_TRY = DeliveryOutcome(2, True, 0.5, None)


@pytest.mark.parametrize(
    ("count", "replies", "calls", "waits", "outcomes"),
    [
        (0, [], [], [], []),
        (3, [[1], None], [[0, 1, 2], [1]], [0.5], [FIRST_TRY, SECOND_TRY, FIRST_TRY]),
        (2, [TimeoutError(), []], [[0, 1], [0, 1]], [0.5], [SECOND_TRY] * 2),
        (
            1,
            [[0]] * 5,
            [[0]] * 5,
            [0.5, 1, 2, 4],
            [DeliveryOutcome(5, False, 7.5, REJECTED)],
        ),
        (
            2,
            [[0], ValueError("no")],
            [[0, 1], [0]],
            [0.5],
            [DeliveryOutcome(2, False, 0.5, "ValueError: no"), FIRST_TRY],
        ),
    ],
    ids=[
        "nothing",
        "one rejected once",
        "retryable error",
        "always rejected",
        "unexpected error",
    ],
)
def test_only_pending_records_are_retried(count, replies, calls, waits, outcomes):
    actual_calls = []
    actual_waits = []
    reply_iter = iter(replies)

    def sender(records):
        actual_calls.append([record["id"] for record in records])
        if isinstance(reply := next(reply_iter), Exception):
            raise reply
        return reply

    assert (
        send_with_retry(
            [{"id": n} for n in range(count)],
            sender,
            RetryPolicy(sleep=actual_waits.append),
        )
        == outcomes
    )
    assert (actual_calls, actual_waits) == (calls, waits)


def test_records_are_sent_in_chunks_and_chunk_failures_are_isolated(spark):
    def sender(records):
        if records[0] == {"id": 500}:
            raise ValueError("no")

    statuses = deliver_records(
        spark.range(1201, numPartitions=1), sender, fields=["id"]
    )
    assert Counter(collect_tuples(statuses, "chunk_id", "delivered")) == {
        ("0-0", True): 500,
        ("0-1", False): 500,
        ("0-2", True): 201,
    }
