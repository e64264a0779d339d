import json
import random
import re

import pytest
from pyspark.sql import functions as F

from lullwatch.functions import payloads
from lullwatch.operators.dumps import parse_dump_lines
from lullwatch.operators.messages import forward_payloads
from lullwatch.plans.audits import heartbeat_filter_audit, quarantine_malformed_payloads
from lullwatch.plans.messages import import_message_dump, load_json_payloads
from lullwatch.schemas import MESSAGES_SCHEMA
from lullwatch.sources.results import AppendTable, VersionedTable
from lullwatch.sources.topics import Topic
from tests.compare import collect_sorted_rows
from tests.tables import PAYLOADS, make_table_df, make_message, write_tables

VALID_FIELDS = {
    "messageId": "12",
    "publishTime": "1970-01-01T00:00:01.5Z",
    "data": "aGk=",
    "attributes": {"k": "v"},
}


def make_dump_line(**overrides):
    return json.dumps({**overrides, **VALID_FIELDS, **overrides})


# Synthetic dump lines keyed by expected status. Most are intentionally malformed.
DUMP_LINE_CASES = {
    "ok": [
        make_dump_line(),
        f" \t{make_dump_line()}\r",
        make_dump_line(extra={"messageId": [1]}, seal="x"),
        make_dump_line(messageId=12),
        make_dump_line(data=None),
        *(make_dump_line(data=text) for text in ("", "true", "1234")),
        make_dump_line(data="AAAA" * 300_000),
        *(
            make_dump_line(attributes=value)
            for value in (None, "", '{"k":"v"}', 3, [{"k": "v"}], {"k": {"n": 1}})
        ),
    ],
    "bad_json": [
        *(
            "",
            " ",
            "null",
            "7",
            '"text"',
            "[]",
            "{",
            '{"a":[1',
            '{"a":NaN}',
            '{"a":1,}',
            '{"a":"\t"}',
        ),
        *(
            make_dump_line() + suffix
            for suffix in ("x", "{}", ",{}", "]", ',{"seal":"x"}]', ",")
        ),
        make_dump_line()[:-1],
        make_dump_line(attributes=3)[:-1],
        make_dump_line().replace('"', "'"),
        f"[{make_dump_line()}]",
    ],
    "bad_id": [
        "{}",
        make_dump_line().replace("messageId", "messageid"),
        *(
            make_dump_line(messageId=invalid_id)
            for invalid_id in (
                "",
                "1\n",
                " 1",
                "+1",
                "1" * 19,
                "\N{FULLWIDTH DIGIT ONE}",
                1.5,
                [1],
            )
        ),
    ],
    "bad_time": [
        make_dump_line(publishTime=f"2023-{invalid_time}")
        for invalid_time in (
            "02-29T00:00:00Z",
            "01-01T24:00:00Z",
            "01-01T23:59:60Z",
            "01-01T00:00:00",
            "01-01 00:00:00Z",
            "01-01T00:00:00.Z",
            "01-01T00:00:00.1234567Z",
            "01-01T00:00:00+00:00",
        )
    ],
    "bad_data": [
        make_dump_line(data=invalid_data)
        for invalid_data in (
            "aGk",
            "aGk=\n",
            "a===",
            "====",
            "aG=k",
            "-_-_",
            {},
            True,
            1234,
        )
    ],
}


def test_byte_expressions_match_python_on_random_corrupted_payloads(spark):
    # Build synthetic payloads from UTF-8 fragments and the heartbeat prefix.
    hex_fragments = "00 0A 0D 41 80 85 8F 90 9F A0 A8 A9 BD BF C0 C2 E0 E2 ED EF F0 F4 FF EFBFBD E280"
    byte_fragments = list(map(bytes.fromhex, hex_fragments.split()))
    rng = random.Random(3)
    samples = {
        rng.choice([b"", b"dummy"])
        + b"".join(rng.choices(byte_fragments, k=rng.randrange(6)))
        for _ in range(8000)
    }

    def compute_expected_row(payload):
        text = payload.decode(errors="replace")
        replacement_count = text.count(payloads.REPLACEMENT) - payload.count(
            payloads.REPLACEMENT.encode()
        )
        heartbeat_match = re.fullmatch(
            f"dummy[^{''.join(payloads.LINE_BREAKS)}]*", text
        )
        return (
            payload,
            text,
            bool(heartbeat_match),
            replacement_count > 0,
            replacement_count,
        )

    functions = (
        payloads.payload_text,
        payloads.is_heartbeat,
        payloads.is_malformed,
        payloads.replacement_count,
    )
    samples_df = spark.createDataFrame(
        [(sample,) for sample in samples], "payload binary"
    )
    assert collect_sorted_rows(
        samples_df, "payload", *(f(F.col("payload")) for f in functions)
    ) == sorted(map(compute_expected_row, samples))


def test_forwarding_drops_only_single_line_payloads_with_heartbeat_prefix(spark):
    dropped = ["dummy", "dummy123", "dummy data", "dummy\tx"]
    forwarded = [
        "Dummy",
        "dumm",
        "",
        " dummy",
        "my dummy",
        "dummy\nx",
        "dummy\n",
        "dummy\r",
        "dummy\N{NEXT LINE}",
    ]
    forwarded += ["dummy\N{LINE SEPARATOR}x", "dummy\N{PARAGRAPH SEPARATOR}"]
    log_df = make_table_df(
        spark,
        "messages",
        [
            make_message(0, 0, text.encode(), attributes=[("k", "v")])
            for text in dropped + forwarded
        ],
    )
    assert collect_sorted_rows(
        forward_payloads(log_df), "payload", "attributes"
    ) == sorted((text.encode(), None) for text in forwarded)


def test_forwarding_is_idempotent(spark):
    forwarded_df = forward_payloads(
        make_table_df(
            spark,
            "messages",
            [make_message(i, 0, payload) for i, payload in enumerate(PAYLOADS)],
        )
    )
    assert collect_sorted_rows(forward_payloads(forwarded_df)) == collect_sorted_rows(
        forwarded_df
    )


@pytest.mark.parametrize("status", DUMP_LINE_CASES)
def test_dump_line_status_reports_first_validation_error(spark, status):
    lines_df = make_table_df(
        spark,
        "dump_lines",
        [(line_id, 1, line) for line_id, line in enumerate(DUMP_LINE_CASES[status])],
    )
    assert (
        collect_sorted_rows(
            parse_dump_lines(lines_df).filter(F.col("status") != status),
            "raw_line",
            "status",
        )
        == []
    )


def test_import_preserves_message_attributes(spark, tmp_path):
    duplicate_key_line = make_dump_line(messageId="13").replace(
        '"k": "v"', '"k": "old", "k": "v"'
    )
    lines = [
        (1, 7, make_dump_line()),
        (2, 7, make_dump_line(attributes='{"k":"v"}')),
        (3, 7, duplicate_key_line),
    ]
    imported_df = import_message_dump(
        spark, write_tables(tmp_path, dump_lines=lines), str(tmp_path)
    )
    assert collect_sorted_rows(imported_df, "dump_line_id", "attribute_count") == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]
    topic_df = Topic(spark, tmp_path / "topic").read()
    assert collect_sorted_rows(
        topic_df, "message_id", F.unix_micros("publish_ts"), "payload", "attributes"
    ) == [
        (12, 1_500_000, b"hi", None),
        (12, 1_500_000, b"hi", {"k": "v"}),
        (13, 1_500_000, b"hi", {"k": "v"}),
    ]


@pytest.mark.parametrize(
    ("job", "table", "payload"),
    [
        (quarantine_malformed_payloads, "malformed", b"\xff"),
        (heartbeat_filter_audit, "swallowed", b"dummy data"),
    ],
)
def test_quarantined_rows_preserve_payload_and_attributes(
    spark, tmp_path, job, table, payload
):
    log = [
        make_message(1, 0, content, attributes=[("k", "v")])
        for content in (payload, b"dummy", b"fine")
    ]
    job(spark, write_tables(tmp_path, messages=log), str(tmp_path))
    stored_df = VersionedTable(spark, tmp_path / table, MESSAGES_SCHEMA).read()
    assert collect_sorted_rows(stored_df, "payload", "attributes") == [
        (payload, {"k": "v"})
    ]


def test_json_payloads_are_loaded_only_if_all_fields_match_schema(spark, tmp_path):
    def make_payload(unit='"C"', value="1", ok="true", extra=""):
        return f'{{"unit": {unit}, "reading": {value}, "ok": {ok}{extra}}}'.encode()

    # Synthetic payloads. Most are intentionally malformed.
    valid_cases = {
        b" \n" + make_payload() + b"\t\r": ("C", 1.0, True),
        make_payload(r'"\"_\u00e9\\"', "-2.5E+1", "false"): ('"_\xe9\\', -25.0, False),
        make_payload(
            '""', "1" + "0" * 30, extra=', "Unit": 1, "x": {"ok": 1, "ok": 2}'
        ): ("", 1e30, True),
        make_payload("null", extra=r', "\u0075nit": "true"'): ("true", 1.0, True),
        make_payload('"' + "\\n" * 200_000 + '"'): ("\n" * 200_000, 1.0, True),
    }
    bad_fields = [
        b"{}",
        make_payload("1"),
        make_payload("[]"),
        make_payload(value='"1"'),
        make_payload(value="1e999"),
        make_payload(ok="1"),
    ]
    bad_fields += [
        make_payload(ok='"true"'),
        make_payload(extra=', "ok": null'),
        make_payload().replace(b"ok", b"OK"),
    ]
    not_json = [
        None,
        b"",
        b"null",
        b"[" + make_payload() + b"]",
        make_payload() * 2,
        make_payload()[:-1],
        make_payload(extra=","),
    ]
    not_json += [
        make_payload(value="NaN"),
        make_payload(value="01"),
        make_payload("'C'"),
        make_payload().replace(b"C", b"\xff"),
    ]
    expected = {payload: ("loaded", *fields) for payload, fields in valid_cases.items()}
    expected |= {payload: ("bad_fields", None, None, None) for payload in bad_fields}
    expected |= {payload: ("not_json", None, None, None) for payload in not_json}

    log = [
        make_message(message_id, 0, payload, attributes=[("k", "v")])
        for message_id, payload in enumerate([*expected, b"dummy"])
    ]
    result_df = load_json_payloads(
        spark, write_tables(tmp_path, messages=log), str(tmp_path)
    )
    assert [row[3:] for row in collect_sorted_rows(result_df)] == list(
        expected.values()
    )
    rejects = collect_sorted_rows(
        AppendTable(spark, tmp_path / "rejects", MESSAGES_SCHEMA).read(),
        "message_id",
        "payload",
        "attributes",
    )
    assert [row[1:] for row in rejects] == [
        (payload, {"k": "v"}) for payload in bad_fields + not_json
    ]
