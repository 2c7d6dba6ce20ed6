import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import count

from sigmaloom.operators.components import connected_components
from sigmaloom.operators.medians import exact_medians, histogram
from sigmaloom.operators.moments import merge_summaries, summarise, with_sigma
from sigmaloom.operators.spans import with_span_totals, sessionize
from sigmaloom.operators.throttle import throttle
from tests.support import (
    NOON,
    assert_same_rows,
    frame,
    override_spark_conf,
    collect_tuples,
)


def time_after_noon(seconds):
    return None if seconds is None else NOON + timedelta(seconds=seconds)


def test_merged_summaries_preserve_small_variance_with_large_mean(spark):
    values = [1e9 + offset / 4 for offset in range(40)]
    rows = [
        {"key": "wide", "part": index % 3, "value": value}
        for index, value in enumerate(values)
    ]
    rows += [{"key": "flat", "part": index % 3, "value": 0.1} for index in range(40)]
    rows += [
        {"key": "lone", "part": 0, "value": 4.0},
        {"key": "void", "part": 0, "value": None},
    ]
    summaries = summarise(
        frame(spark, rows, "key string, part int, value double"),
        ["key", "part"],
        "value",
    )
    sigmas = dict(
        collect_tuples(with_sigma(merge_summaries(summaries, ["key"])), "key", "sigma")
    )
    assert sigmas == {
        "wide": pytest.approx(statistics.stdev(values)),
        "flat": 0.0,
        "lone": None,
    }


def test_medians_are_exact(spark, either_path):
    rng = random.Random(3)
    groups = {
        "hot": [rng.randrange(300) / 4 for _ in range(600)],
        "pair": [1.0, 2.0],
        None: [5.0, 5.0, 9.0],
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    frequencies = histogram(
        frame(spark, rows, "key string, value double"), ["key"], "value"
    )
    medians = exact_medians(frequencies, ["key"], "value")
    assert_same_rows(
        collect_tuples(medians),
        [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ],
    )


def test_session_ends_only_when_gap_is_exceeded(spark):
    rows = [
        {"key": "a", "id": second, "time": time_after_noon(second)}
        for second in (0, 10, 19, 29, 40, 41, 70)
    ]
    rows += [
        {"key": "b", "id": 5, "time": time_after_noon(5)},
        {"key": None, "id": 6, "time": time_after_noon(6)},
    ]
    sessions = sessionize(
        frame(spark, rows, "key string, id int, time timestamp_ntz"),
        ["key"],
        "time",
        10,
        "id",
    )
    assert dict(collect_tuples(sessions, "id", "burst")) == {
        0: 0,
        10: 0,
        19: 0,
        29: 0,
        40: 40,
        41: 40,
        70: 70,
        5: 5,
    }


def test_span_totals_include_both_endpoints_and_allow_overlaps(spark, either_path):
    points = [
        {"key": key, "event_time": time_after_noon(second // 2)}
        for second in range(200)
        for key in ("a", None)
    ]
    bounds = {
        1: (0, 99),
        2: (10, 10),
        3: (9.5, 20.5),
        4: (30, 20),
        5: (0, None),
        6: (-9, -1),
    }
    spans = [
        {
            "id": n,
            "key": "a",
            "started_at": time_after_noon(start),
            "ended_at": time_after_noon(end),
        }
        for n, (start, end) in bounds.items()
    ]
    spans.append(
        {
            "id": 7,
            "key": None,
            "started_at": time_after_noon(0),
            "ended_at": time_after_noon(99),
        }
    )
    totals = with_span_totals(
        frame(
            spark,
            spans,
            "id int, key string, started_at timestamp_ntz, ended_at timestamp_ntz",
        ),
        "id",
        frame(spark, points, "key string, event_time timestamp_ntz"),
        ["key"],
        count("*").alias("points"),
    )
    assert dict(collect_tuples(totals, "id", "points")) == {
        1: 200,
        2: 2,
        3: 22,
        4: 0,
        5: 0,
        6: 0,
        7: 0,
    }


def test_connected_components_are_found_across_partitions(spark):
    nodes = list(range(-50, 450))
    random.Random(5).shuffle(nodes)
    path = nodes[:300]
    star = nodes[300:499]
    isolated = nodes[499]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        (isolated, isolated),
    ]
    edges_df = frame(
        spark,
        [{"source": a, "target": b} for a, b in edges * 2],
        "source bigint, target bigint",
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components = collect_tuples(connected_components(edges_df))
    assert_same_rows(
        components,
        [(node, min(group)) for group in (path, star, [isolated]) for node in group],
    )


def test_throttle_matches_reference_implementation(spark, either_path):
    rng = random.Random(11)
    events = {
        "storm": Counter(rng.randrange(1500) for _ in range(900)),
        "exact": Counter([0, 29, 30, 30, 59, 60]),
        "lone": Counter([3]),
    }
    expected = []
    for key, counts in events.items():
        emitted = []
        for second in sorted(counts.elements()):
            if emitted and second < emitted[-1][0] + 30:
                emitted[-1][1] += 1
            else:
                emitted.append([second, 0])
        expected += [
            (key, time_after_noon(second), suppressed) for second, suppressed in emitted
        ]
    rows = [
        {"key": key, "at": time_after_noon(s), "events": n}
        for key, counts in events.items()
        for s, n in counts.items()
    ]
    result = throttle(
        frame(spark, rows, "key string, at timestamp_ntz, events bigint"), ["key"], 30
    )
    assert_same_rows(collect_tuples(result, "key", "at", "held_count"), expected)
