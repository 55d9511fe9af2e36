"""Small input tables of edge-case rows. All values, including corrupt ones, are synthetic.

A single hot key holds a third of each table, and every type of data quality issue is injected
often enough to appear in the data.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone

from faultsift.schemas import (
    LOG_COLUMNS,
    MEASURES,
    METRIC_COLUMNS,
    SPAN_COLUMNS,
    TABLE_SCHEMAS,
)

START_EPOCH_S = 1_772_409_600
NAN, INF = float("nan"), float("inf")
NO_BREAK = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

LABELS = ["NONE", "LATENCY_SPIKE", "CACHE_STAMPEDE"]
EPISODES = [f"ep_{10_000 + i}_{LABELS[i % 3]}" for i in range(12)]
EDGE_CASE_EPISODES = [
    None,
    "",
    "N/A",
    " ep_10001_NONE",
    "ep_12_NONE",
    "ep_20000_LS",
    "ep_20001_CS",
    "é",
]
EDGE_CASE_LABELS = [None, "None", "none", "NONE ", 'a,"b"/ü']
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "nan",
        "NULL",
        " ",
        "1d",
        "7f",
        "1_000",
        "12,5",
        "0x1F",
        "0x1p3",
        "Infinity",
    ),
    *(
        "1e999",
        "5.",
        ".5",
        "+5E-1",
        " 12\t",
        "-3",
        "-0",
        ".",
        "5e",
        f"7{NO_BREAK}",
        "7\x01",
        "٣",
    ),
    *("0.12345", "2.675", "0.5", "1.5", "250"),
]
EDGE_CASE_TIMES = [
    None,
    "",
    "pending",
    "-5",
    "9",
    "11",
    f" {START_EPOCH_S}{NO_BREAK}",
    "17724096001",
    "1.5",
]
EDGE_CASE_MESSAGES = [
    *(
        None,
        "",
        "null",
        " null ",
        f"{NO_BREAK}\t",
        "ping",
        "<*> is literal",
        "設定 再読込 🔁 v2",
    ),
    f"  beat\tp99=7ms{EM_SPACE}ok{NO_BREAK}",
    'said "no", twice\r\nthen left\\',
    "a=1 a=-2.5% b= c==3 d=1.e x-y=4 ä=5 e=1e3 f=-7ms g=٣ p99=1234567890123456ms p99=9ms p99=8ms",
    "xp99=5ms P99=5ms p99=5ms, 🔁p99=5ms",
    "dump\n" + " ".join(f"at frame{depth}" for depth in range(20)),
]

TEMPLATES = {
    7: "beat <*> ok",
    5: "beat p99=20ms ok",
    9: "<*> <*> ok",
    3: "login by <*> <*>",
    2: "login by <*> <*>",
    11: "<*> workers idle",
    12: "<*> is literal",
    13: "never seen",
    14: "dump " + " ".join(["at <*>"] * 20),
    15: 'said "no", twice then left\\',
    16: "設定 <*> 🔁 <*>",
}


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    metrics = _generate_metrics(rng, 500)
    logs = _generate_logs(rng, 600)
    spans = _generate_spans(rng)
    trees = _generate_trees(rng)
    return {
        "metric_samples": _assign_sequence_numbers(rng, metrics, "ingest_seq"),
        "log_lines": _assign_sequence_numbers(rng, logs, "ingest_seq"),
        "trace_spans": spans,
        "trace_trees": trees,
        "compact_metrics": _generate_compact_rows(rng),
        "landing_lines": _assign_sequence_numbers(
            rng, _generate_landing_lines(rng, spans, trees), "line_seq"
        ),
        "http_requests": _assign_sequence_numbers(
            rng, _generate_requests(rng), "ingest_seq"
        ),
        "task_runs": [
            {**request, "status": rng.choice(["success", "failure", "Success", ""])}
            for request in _generate_requests(rng)
        ],
        "past_diagnoses": _generate_diagnoses(rng),
        "log_templates": [
            {
                "template_id": template_id,
                "template": template,
                "trained_lines": template_id,
            }
            for template_id, template in TEMPLATES.items()
        ],
        "known_templates": [
            {"template_id": template_id} for template_id in (9, 3, 11, 14, 16, 40)
        ],
        "mode_defaults": [
            {"failure_mode": "NONE", "log_level": "INFO"},
            {"failure_mode": "LATENCY_SPIKE", "log_level": "WARNING"},
            {
                "failure_mode": "UNSEEN",
                "log_level": "FATAL",
                "exception_type": "RuntimeException",
            },
        ],
    }


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows):
        return rows + self.sample(rows, len(rows) // 8) + [rows[0]] * (len(rows) // 3)


def _assign_sequence_numbers(rng, rows, column):
    sequence_numbers = rng.sample(range(2**40, 2**40 + 100 * len(rows)), len(rows))
    return [
        {**row, column: seq} for row, seq in zip(rows, sequence_numbers, strict=True)
    ]


def _generate_step(rng):
    episode = rng.mostly(rng.choice(EPISODES), EPISODES[:1], 0.33)
    elapsed = rng.mostly(2 * rng.randrange(60), [0], 0.2)
    elapsed_variants = [
        f"{elapsed}.000",
        f" {elapsed}e0",
        f"{elapsed}.25",
        "abc",
        None,
        "-0",
    ]
    timestamp_variants = [*EDGE_CASE_TIMES, *[f"{START_EPOCH_S + 61}999"] * 5]
    return {
        "episode_id": rng.mostly(episode, EDGE_CASE_EPISODES, 0.1),
        "failure_mode": rng.mostly(episode.split("_", 2)[2], EDGE_CASE_LABELS, 0.1),
        "service": rng.mostly("front", ["core", None, "NA", "front "]),
        "elapsed_s": rng.mostly(str(elapsed), elapsed_variants),
        "timestamp": rng.mostly(str(START_EPOCH_S + elapsed), timestamp_variants, 0.3),
    }


def _generate_metrics(rng, count):
    def generate_metric_value(name):
        scale = 1 if name.endswith("_rate") else 400
        return rng.mostly(f"{rng.random() * scale:.4f}", EDGE_CASE_NUMBERS, 0.04)

    states = ["open", "OPEN", " open", "half-open", "closed", None]
    rows = [
        {
            **_generate_step(rng),
            "circuit_breaker_state": rng.choice(states),
            "source": "agent",
        }
        | {name: generate_metric_value(name) for name in MEASURES}
        for _ in range(count)
    ]
    constant_fields = {
        "episode_id": "stuck",
        "failure_mode": "STUCK",
        "cpu_utilization": "0.1",
    }
    constant_fields |= {"p50_latency": "1", "p99_latency": "7.1"}
    rows += [
        {**constant_fields, "elapsed_s": str(step), "heap_mb": str(step)}
        for step in range(7)
    ]
    rows.append(
        {
            **constant_fields,
            "episode_id": "single",
            "elapsed_s": "4",
            "p50_latency": "0",
        }
    )
    return rng.with_copies(rows)


def _generate_logs(rng, count):
    def generate_message():
        user = rng.mostly("root", ["ann", "bo", "cy", "di", "ed", "flo"], 0.4)
        typical_messages = [
            f"beat p99={rng.randrange(400)}ms ok",
            f"login by {user} now",
            f"{rng.randrange(9)} workers idle",
            f"stalled p99={rng.randrange(9)}ms peer={user}",
        ]
        return rng.mostly(
            rng.choices(typical_messages, [30, 8, 8, 1])[0], EDGE_CASE_MESSAGES, 0.12
        )

    levels = [
        "WARN",
        "warning",
        " critical ",
        f"Error{EM_SPACE}",
        "FATAL",
        "debug",
        "",
        None,
    ]
    exceptions = [
        "RuntimeException",
        " NullPointerException\t",
        "runtimeexception",
        " ",
        "None",
    ]
    rows = [
        {
            **_generate_step(rng),
            "log_level": rng.mostly("INFO", levels, 0.4),
            "exception_type": rng.mostly(None, exceptions, 0.08),
            "log_message": generate_message(),
        }
        for _ in range(count)
    ]
    rows.append(
        {"episode_id": "logs only", "failure_mode": "NONE", "log_message": "ping"}
    )
    rows.append({**rows[-1], "service": "N/A"})
    rows.append({**rows[-1], "log_message": "ping "})
    return rng.with_copies(rows)


def _generate_duration(rng):
    return rng.mostly(
        rng.randrange(1, 240) / 4, [None, NAN, INF, -INF, 0.0, -2.5, 35.0]
    )


def _generate_spans(rng):
    parents_by_trace = {
        "deep": {f"s{depth}": f"s{depth - 1}" if depth else "" for depth in range(12)},
        "deep orphan": {f"s{depth}": f"s{depth - 1}" for depth in range(9)},
        "wide": {"root": None} | {f"s{child}": "root" for child in range(40)},
        "loops": {
            "self": "self",
            "a": "b",
            "b": "c",
            "c": "a",
            "below": "a",
            "lower": "below",
        },
        "two roots": {"z": "", "y": None, "a": "z", "": "y"},
        **{f"t{i}": {"s0": "", "s1": "s0", "s2": "s0"} for i in range(20)},
    }
    span_names = ["HTTP request", "db.query", "db.query", "downstream.call"]
    rows = [
        {
            **_generate_step(rng),
            "elapsed_s": rng.mostly(4, [None]),
            "timestamp": rng.mostly(START_EPOCH_S, [None]),
            "trace_id": trace_id,
            "span_id": span_id,
            "parent_span_id": parent_id,
            "span_name": rng.choice(span_names),
            "span_duration_ms": _generate_duration(rng),
            "span_status": rng.choice(["OK", "OK", "ERROR", "ERROR", "error", None]),
            "peer_service": rng.choice([None, "", "vault"]),
            "service_version": rng.mostly("r1", [None, ""]),
        }
        for trace_id, parent_by_span in parents_by_trace.items()
        for span_id, parent_id in parent_by_span.items()
    ]
    return rng.with_copies(rows)


def _generate_trees(rng):
    def generate_span(index):
        attributes = {
            "cache.result": rng.mostly("MISS", ["HIT", "miss", None], 0.3),
            "db.rows_examined": rng.mostly("120", ["-1", "1234567890123", "7 "], 0.4),
            "cache": "x",
        }
        return {
            "span_id": f"s{index}",
            "parent_span_id": rng.mostly(
                "s0" if index else None, ["", "s1", "lost"], 0.1
            ),
            "operation": rng.choice(["cache_lookup", "db_query"]),
            "start_offset_ms": rng.mostly(float(rng.randrange(4)), [None, NAN, -INF]),
            "duration_ms": _generate_duration(rng),
            "attributes": rng.mostly(attributes, [None, {}]),
        }

    rows = [
        {
            "trace_id": f"tree{trace_index}",
            "timestamp": rng.mostly(START_EPOCH_S, [None]),
            "service": rng.mostly("front", [None]),
            "failure_mode": rng.choice(LABELS),
            "gc_event": rng.choice([True, False, None]),
            "spans": rng.mostly(
                [
                    rng.mostly(generate_span(i), [None], 0.05)
                    for i in range(rng.randrange(6))
                ],
                [None],
            ),
        }
        for trace_index in range(80)
    ]
    return rng.with_copies(rows)


def _generate_compact_rows(rng):
    metric_columns = TABLE_SCHEMAS["compact_metrics"].fieldNames()[5:]
    rows = [
        {
            "episode_id": rng.mostly("ep_30000_LS", [None, "None"]),
            "failure_mode": rng.mostly("LATENCY_SPIKE", [None, "cache_stampede"]),
            "elapsed_s": rng.mostly(step, [None, 2**31 - 1]),
            "timestamp": rng.mostly(
                START_EPOCH_S + 1000 * step, [None, 5, -(2**63), 2**63 - 1]
            ),
            **{name: _generate_duration(rng) for name in metric_columns},
            "heap_mb": rng.mostly(512.1, [None, NAN]),
        }
        for step in range(60)
    ]
    return rng.with_copies(rows)


def format_csv_line(fields) -> str:
    """Format the fields as a single CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_landing_lines(rng, spans, trees):
    def maybe_corrupt(line, header):
        malformed = [
            None,
            "",
            " ",
            header,
            line[:25],
            f"{line},surplus",
            f'{line}"',
            f'"{line}',
            "\0?",
        ]
        return rng.mostly(line, malformed, 0.2)

    feeds = {
        "metrics": (METRIC_COLUMNS, _generate_metrics(rng, 80)),
        "logs": (LOG_COLUMNS, _generate_logs(rng, 150)),
        "spans": (SPAN_COLUMNS, spans),
    }
    lines = [
        (
            feed,
            maybe_corrupt(
                format_csv_line(row.get(name) for name in columns), ",".join(columns)
            ),
        )
        for feed, (columns, rows) in feeds.items()
        for row in rows
    ]
    raw_json = (json.dumps(tree) for tree in trees)
    strict_json = (
        json.dumps(json.loads(text, parse_constant=lambda _: None)) for text in raw_json
    )
    lines += [("traces", maybe_corrupt(text, "episode_id,x")) for text in strict_json]
    lines += [("other", "episode_id,x"), ("other", ""), ("Logs", "a,b")]
    return [
        {"feed": feed, "file_name": f"{feed}/{rng.randrange(3)}", "line": line}
        for feed, line in lines
    ]


def _generate_requests(rng):
    start = datetime.fromtimestamp(START_EPOCH_S, timezone.utc)
    offsets_ms = [0, 3_999, 4_000, -1, 86_400_000, -START_EPOCH_S * 1000 - 1]
    boundary_durations_ms = [-3, 0, 50, 300, 1200, 10_000, 10_001]
    return [
        {
            "ts": start
            + timedelta(milliseconds=rng.mostly(rng.randrange(30_000), offsets_ms)),
            "method": rng.mostly("GET", ["POST", "get"]),
            "route": rng.mostly(
                "/slow", [None, "", "/metrics", "/metrics/", "None"], 0.4
            ),
            "path": rng.choice(["/slow", "/metrics", "/größe", ""]),
            "code": rng.mostly(200, [499, 500, 503]),
            "duration_ms": rng.mostly(rng.randrange(3_000), boundary_durations_ms),
        }
        for _ in range(300)
    ]


def _generate_diagnoses(rng):
    rows = [
        {
            "episode_id": f"old{i}",
            "model": model,
            "split": rng.mostly(rng.choice(["train", "test"]), ["Test"]),
            "failure_mode": rng.mostly(rng.choice(LABELS), [None, ""]),
            "predicted_mode": rng.mostly(rng.choice(LABELS[:2]), [None, "RETIRED"]),
        }
        for model in ("first", "second")
        for i in range(60)
    ]
    rows.append({"episode_id": "old0", "model": "never scored", "split": "test"})
    return rng.with_copies(rows)
