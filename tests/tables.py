"""Small input tables for tests. All rows, including the corrupted ones, are synthetic."""

import base64
import json
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lullwatch.functions.clock import DAY, HOUR, MINUTE, SECOND
from lullwatch.schemas import TABLE_SCHEMAS

PAYLOADS = [
    *[b"dummy"] * 12,
    *[b"ping"] * 6,
    b"dummy42",
    b"dummy data",
    b"dummy\n",
    b"dummy\rx",
    b"dummy\xc2\x85",
    b"dummy\xe2\x80\xa8x",
    b"dummy\xe2\x80\xa9",
    b"dummy\x85",
    b"dummy\xff",
    b"dummy\xf0\n",
    b"Dummy",
    b" dummy",
    b"\xe2DUMMY",
    b"dumm",
    b"",
    None,
    b"\x00",
    b"\xef\xbb\xbfmarked",
    b"two\nlines\r\n",
    "h\N{LATIN SMALL LETTER E WITH ACUTE} \N{GRINNING FACE}".encode(),
    b"\xef\xbf\xbd",
    b"\xff",
    b"\xe2\x82",
    b"\xc0\x80",
    b"\xed\xa0\x80",
    b"\xf4\x90\x80\x80",
    b"\xf0\xef\xbf\xbd\xef\xbf",
]

TEXTS = [
    "plain",
    "",
    "\n",
    "a\nb",
    "cr\r",
    "crlf\r\nx",
    "dummy",
    "dummy\ndummy2\ndummy\r",
    'q"\t',
    "x" * 70_000,
    None,
]
TEXTS += [
    "\N{ZERO WIDTH NO-BREAK SPACE}dummy\nsecond",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    "dummy\N{LINE SEPARATOR}",
]

ATTRIBUTES = [
    None,
    [],
    [("a", "1"), ("A", "")],
    [("a", None), ("a=", "2")],
    [("only null", None)],
]
ATTRIBUTES += [[("k", "\N{GRINNING FACE}")], [("k", "\N{FULLWIDTH TILDE}")]]

SINKS = [
    (1, "dir/out", 2, None),
    (2, "dir/", None, ".gz"),
    (3, None, 3, ""),
    (4, "dir/out", 2, None),
    (-5, "100%s caf\N{LATIN SMALL LETTER E WITH ACUTE}", 0, ".txt"),
    (6, "unused/none", -1, None),
]


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples in the column order of ``table_name``, with timestamps in epoch microseconds."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder, **rows):
    """Write every input table to ``folder`` as Parquet. Tables not given in ``rows`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_table_df(spark, table_name, rows):
    """Build a DataFrame from tuples in the format accepted by ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_message(
    message_id,
    arrival_seconds,
    payload=b"x",
    subscription_id=1,
    published=None,
    attributes=None,
):
    """Build a ``messages`` row from arrival and publish times given in seconds."""
    publish_seconds = arrival_seconds if published is None else published
    return (
        message_id,
        subscription_id,
        round(publish_seconds * SECOND),
        round(arrival_seconds * SECOND),
        payload,
        attributes,
    )


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def make_edge_case_rows(seed):
    """Generate table rows with ties, boundary values, duplicates, nulls, negative IDs and pre- and post-epoch times."""
    rng = random.Random(seed)

    def random_timestamp():
        base_us = rng.choice(
            [
                -DAY - 100 * SECOND,
                -100 * SECOND,
                HOUR - 100 * SECOND,
                DAY - 100 * SECOND,
            ]
        )
        return (
            base_us
            + rng.randrange(200) * SECOND
            + rng.choice([0, 0, 0, 1, -1, 200_000])
        )

    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    subscriptions = [
        (
            s,
            f"s{s}",
            maybe_null(rng.randrange(4)),
            rng.choice([None, 5, 1, 2, 60, 0, -5]),
            maybe_null(9),
            maybe_null(rng.randrange(5)),
        )
        for s in range(-1, 10)
    ]
    messages = []
    for message_id in range(-100, 300):
        publish_us = random_timestamp()
        payload = rng.choice(PAYLOADS)
        attributes = rng.choice(ATTRIBUTES)
        for _ in range(rng.choice([1, 1, 2, 5])):
            lag = rng.choice([0, 0, 0, 1, 5, 60, 125, 180, -1, -400, 4000]) * SECOND
            subscription_id = rng.choice([1, 1, 1, *range(-2, 9)])
            delivery = (
                message_id,
                subscription_id,
                publish_us,
                publish_us + lag,
                payload,
                attributes,
            )
            messages += [delivery] * rng.choice([1, 1, 1, 2])
    messages += [messages[0]] * 60
    messages = [row for row in messages if row[3] <= DAY + 90 * SECOND]
    rng.shuffle(messages)

    start_times = [random_timestamp() for _ in range(12)]
    job_runs = [
        (
            run_id,
            rng.randrange(-2, 11),
            start,
            rng.choice(
                [None, start, start - 1, start + 40 * SECOND, random_timestamp()]
            ),
            None,
        )
        for run_id, start in enumerate(rng.choices(start_times, k=70))
    ]

    windows = [
        (start, start + length)
        for start in (-DAY, -HOUR, 0, 5 * SECOND, DAY)
        for length in (5 * SECOND, HOUR)
    ]
    lines = []
    for line_id in range(-40, 120):
        start, end = rng.choice(windows)
        window = rng.choice(
            [(start, end)] * 12
            + [None, (None, end), (start, None), (start, start), (end, start)]
        )
        arrival_us = end + rng.choice(
            [
                -1,
                -1,
                -SECOND,
                0,
                10 * MINUTE - 1,
                10 * MINUTE,
                20 * HOUR * (start < DAY),
            ]
        )
        sink_id = rng.choice([1, 2, 3, 4, -5, 99])
        lines += [
            (line_id, sink_id, window, rng.choice(TEXTS), arrival_us)
        ] * rng.choice([1, 1, 3])

    def random_dump_line():
        fields = {
            "messageId": rng.choice(
                ["7", "007", "9" * 18, "12", "9" * 19, "-1", "", None]
            ),
            "publishTime": rng.choice(
                [
                    "2024-02-29T00:00:00Z",
                    "1969-12-31T23:59:59.5Z",
                    "2023-02-29T00:00:00Z",
                    None,
                ]
            ),
            "data": rng.choice(
                [
                    base64.b64encode(rng.choice(PAYLOADS) or b"").decode(),
                    None,
                    "QQ",
                    "Q Q=",
                ]
            ),
            "attributes": rng.choice([{}, {"a": "1", "A": None}, None, "text"]),
        }
        line = json.dumps(
            {name: value for name, value in fields.items() if rng.random() < 0.9}
        )
        return rng.choice(
            [line] * 10 + [line[:-1], line + " x", "", "null", f"[{line}]"]
        )

    return {
        "messages": messages,
        "subscriptions": subscriptions,
        "topics": [(0, "t0"), (1, "t1"), (7, "t7")],
        "job_runs": job_runs,
        "stored_payloads": [
            (1, key, "stored", *sorted([random_timestamp(), random_timestamp()]))
            for key in range(-120, 320, 3)
        ],
        "dump_lines": [(line_id, 1, random_dump_line()) for line_id in range(300)],
        "window_lines": lines,
        "file_sinks": SINKS,
        "events": [
            (rng.randrange(50), maybe_null(rng.randrange(-200, 200) * 100 * SECOND))
            for _ in range(150)
        ],
        "documents": list(enumerate(TEXTS)),
    }
