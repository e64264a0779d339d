"""Scanning a block summary must give the same final anchor as scanning the full block, for any initially open pane."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lullwatch.operators.pane_kernel import PaneRule, condense, walk

DELAY = 6
GROUP_KEYS = ["_block"]

pane_rule_strategy = st.one_of(
    st.just(PaneRule()),
    st.builds(
        PaneRule,
        max_messages=st.integers(1, 5),
        echo_us=st.none(),
        within_stripe=st.just(False),
    ),
    st.builds(
        PaneRule,
        max_messages=st.none(),
        echo_us=st.integers(1, DELAY - 1),
        within_stripe=st.just(False),
    ),
)


def block(arrival_times, delay=DELAY):
    row_count = len(arrival_times)
    return pa.table(
        {
            "_block": [0] * row_count,
            "arrival_us": arrival_times,
            "rank": range(row_count),
            "delay_us": [delay] * row_count,
        }
    )


def summarize_rows(rows, rule, batch_size):
    return pa.Table.from_batches(
        list(condense(iter(rows.to_batches(batch_size)), GROUP_KEYS, rule))
    ).combine_chunks()


def get_anchor_after(rows, rule, initial_anchor):
    """Scan ``rows`` from ``initial_anchor`` and return the anchor of a sentinel row appended after them."""
    sentinel_row = {name: [10**6] for name in rows.column_names} | {
        "_block": [0],
        "delay_us": [DELAY],
    }
    rows = pa.concat_tables([rows, pa.table(sentinel_row)])
    for name in rule.anchor_columns():
        rows = rows.append_column(name, [[initial_anchor[name]] * len(rows)])
    *_, last_batch = walk(iter(rows.to_batches()), GROUP_KEYS, rule)
    return last_batch.select(rule.anchor_columns()).to_pylist()


@settings(max_examples=400, deadline=None, database=None)
@given(
    times=st.sets(st.integers(0, 60), min_size=1, max_size=40).map(sorted),
    rule=pane_rule_strategy,
    batch_size=st.integers(1, 40),
    anchor=st.fixed_dictionaries(
        {
            "anchor_arrival_us": st.integers(-15, -1),
            "anchor_rank": st.integers(-5, -1),
            "anchor_number": st.just(7),
        }
    ),
    is_first_block=st.booleans(),
)
def test_summary_and_full_block_yield_same_final_anchor(
    times, rule, batch_size, anchor, is_first_block
):
    anchor = dict.fromkeys(anchor, 0) if is_first_block else anchor
    rows = block(times)
    assert get_anchor_after(
        summarize_rows(rows, rule, batch_size), rule, anchor
    ) == get_anchor_after(rows, rule, anchor)


def test_summary_size_is_bounded_by_pane_size():
    assert (
        len(summarize_rows(block(range(31_000), delay=1000), PaneRule(), 700)) <= 1001
    )


def test_block_with_leading_gap_has_single_row_summary():
    assert (
        len(summarize_rows(block(range(1000, 1900), delay=1000), PaneRule(), 700)) == 1
    )
