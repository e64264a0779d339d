"""Executor-side kernel of the pane scan, operating on Arrow batches sorted by group and time.

An *anchor* is a row that opens a pane. Each anchor determines which later row is the next anchor.
A row may summarize a range of arrivals: if it becomes an anchor, the last anchor in the range is
``_exit_*``, ``_panes`` panes later. ``condense`` builds these summary rows and ``walk`` traverses them.
When ``delays_us`` is given, both process every batch once per delay.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class PaneRule:
    """Conditions other than the delay that open or close a pane. Set at most one field.

    ``max_messages`` closes a pane as soon as it is full. ``echo_us`` lets a heartbeat open the next
    pane that long after each close, unless a message arrives first. ``within_stripe`` is for groups that
    contain only the same narrow time slice of each pane length: an anchor chain ends where it skips a slice.
    """

    max_messages: int | None = None
    echo_us: int | None = None
    within_stripe: bool = False

    def axes(self, prefix: str = "") -> list[str]:
        """Return the ordering columns: arrival time, plus rank if ``max_messages`` is set."""
        names = ["arrival_us", "rank"] if self.max_messages else ["arrival_us"]
        return [prefix + name for name in names]

    def exit_columns(self) -> list[str]:
        """Return the columns for a summary row's last anchor and pane count. Single arrivals can omit them."""
        return [*self.axes("_exit_"), "_panes"]

    def anchor_columns(self) -> list[str]:
        """Return the columns for the latest anchor and its pane number."""
        return [*self.axes("anchor_"), "anchor_number"]

    def anchor_columns_at(self, delay_us: int) -> dict[str, str]:
        """Map ``anchor_columns`` to their names for ``delay_us`` in a row pivoted by delay."""
        return {name: f"{name}_{delay_us}" for name in self.anchor_columns()}


def condense(
    batches: Iterator[pa.RecordBatch],
    groups: Sequence[str],
    rule: PaneRule,
    delays_us: Sequence[int] = (),
) -> Iterator[pa.RecordBatch]:
    """Reduce each group to the candidates for its first anchor, each with its resulting exit.

    ``_leads`` is 1 in the first row of a group. Groups that span batches are reduced incrementally,
    so only about one pane of a group is held in memory.
    """
    pending_by_delay: dict[int | None, list[pa.RecordBatch]] = {}
    for delay, batch in _iter_batches_per_delay(batches, rule, delays_us):
        pending = pending_by_delay.setdefault(delay, [])
        pending.append(
            _with_columns(
                _with_exits(batch, rule), {"_leads": np.zeros(len(batch), np.int64)}
            )
        )
        if sum(map(len, pending)) >= 2 * len(pending[0]):
            summary = _BatchArrays(pa.concat_batches(pending), groups, rule).summary()
            last_group_start = np.flatnonzero(_group_starts(summary, groups))[-1]
            yield summary.slice(0, last_group_start)
            pending_by_delay[delay] = [summary.slice(last_group_start)]
    for pending in pending_by_delay.values():
        yield _BatchArrays(pa.concat_batches(pending), groups, rule).summary()


def walk(
    batches: Iterator[pa.RecordBatch],
    groups: Sequence[str],
    rule: PaneRule,
    delays_us: Sequence[int] = (),
) -> Iterator[pa.RecordBatch]:
    """Set ``anchor_*`` to each row's preceding anchor, starting from the anchor that precedes its group."""
    last_group, last_state = {}, {}
    for delay, batch in _iter_batches_per_delay(batches, rule, delays_us):
        state = _columns_to_matrix(batch, rule.anchor_columns())
        if [batch[name][0] for name in groups] == last_group.get(delay):
            state[:, 0] = last_state[delay]
        prev_anchors, last_state[delay] = _BatchArrays(
            _with_exits(batch, rule), groups, rule
        ).anchors_before(state)
        last_group[delay] = [batch[name][-1] for name in groups]
        yield _with_columns(batch, dict(zip(rule.anchor_columns(), prev_anchors)))


class _BatchArrays:
    """A record batch as NumPy arrays with rows on the last axis. Operations are vectorized across groups.

    ``heads`` holds the first row index of each group. ``head`` and ``stop`` hold each row's group bounds.
    """

    def __init__(
        self, batch: pa.RecordBatch, groups: Sequence[str], rule: PaneRule
    ) -> None:
        self.batch, self.rule = batch, rule
        self.index = np.arange(len(batch))
        is_group_start = _group_starts(batch, groups)
        self.heads = np.flatnonzero(is_group_start)
        self.group = np.cumsum(is_group_start) - 1
        self.head = self.heads[self.group]
        self.stop = np.append(self.heads[1:], len(batch))[self.group]
        self.at = _columns_to_matrix(batch, rule.axes())
        self.exit = _columns_to_matrix(batch, rule.axes("_exit_"))
        self.panes, self.delay = _columns_to_matrix(batch, ["_panes", "delay_us"])
        self.period = self.delay + (rule.echo_us or 0)

    def summary(self) -> pa.RecordBatch:
        """Return each group's entry rows, with their exits advanced to the end of the group."""
        last_anchors, pane_counts = self._chain_ends()
        entries = self._entries()
        outcomes = np.vstack([self.exit[:, last_anchors], pane_counts, self.group])[
            :, entries
        ]
        keep_mask = self._distinct(entries, outcomes)
        *exits, group_ids = outcomes[:, keep_mask]
        columns = dict(
            zip(self.rule.exit_columns(), exits), _leads=np.diff(group_ids, prepend=-1)
        )
        return _with_columns(self.batch.take(entries[keep_mask]), columns)

    def anchors_before(
        self, initial_state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor and pane number before each row and after the last, given each group's initial state."""
        anchor = initial_state[:-1, self.head]
        pane_number = initial_state[-1, self.head]
        is_key_start = (pane_number == 0) & (self.index == self.head)
        first_anchors = np.where(
            is_key_start[self.heads],
            self.heads,
            self._next_anchor(anchor[:, self.heads], self.heads),
        )
        is_anchor = self._chains_from(
            first_anchors[first_anchors < self.stop[self.heads]]
        )

        prev_anchor_idx = np.append(
            -1, np.maximum.accumulate(np.where(is_anchor, self.index, -1))[:-1]
        )
        anchor = np.where(
            prev_anchor_idx >= self.head, self.exit[:, prev_anchor_idx], anchor
        )
        panes_opened = is_anchor * (
            np.where(is_key_start, 1, self._panes_until(anchor, self.index))
            + self.panes
        )
        panes_before = np.cumsum(panes_opened) - panes_opened
        pane_number = pane_number + panes_before - panes_before[self.head]

        last_anchor = self.exit[:, -1] if is_anchor[-1] else anchor[:, -1]
        return np.vstack([anchor, pane_number]), np.append(
            last_anchor, pane_number[-1] + panes_opened[-1]
        )

    def _chain_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Find the last anchor and pane count of the chain starting at each row, using pointer doubling."""
        links = self._links()
        pane_counts = np.where(
            links == self.index,
            0,
            self._panes_until(self.exit, links) + self.panes[links],
        )
        while not np.array_equal(links[links], links):
            pane_counts = pane_counts + pane_counts[links]
            links = links[links]
        return links, self.panes + pane_counts

    def _chains_from(self, anchors: np.ndarray) -> np.ndarray:
        """Return a mask of ``anchors`` and all anchors reachable from them, using pointer doubling."""
        visited = np.zeros(len(self.index), dtype=bool)
        links = self._links()
        visited[anchors] = True
        while not visited[links[visited]].all():
            visited[links[visited]] = True
            links = links[links]
        return visited

    def _links(self) -> np.ndarray:
        """Return the index of each row's next anchor within its group, or its own index if there is none."""
        next_anchors = self._next_anchor(self.exit, self.index)
        links = np.where(next_anchors < self.stop, next_anchors, self.index)
        if self.rule.within_stripe:
            return np.where(
                self.at[0, links] // self.delay == self.exit[0] // self.delay + 1,
                links,
                self.index,
            )
        return links

    def _next_anchor(self, anchors: np.ndarray, start: np.ndarray) -> np.ndarray:
        """For each anchor, find the first row at or after ``start`` that opens a later pane, or the group's end."""
        candidates = self._first_outside(anchors, start)
        if self.rule.echo_us:
            unresolved = np.flatnonzero(candidates < self.stop[start])
            while len(unresolved):
                rows = candidates[unresolved]
                phase = (self.at[0, rows] - anchors[0, unresolved]) % self.period[rows]
                in_pane = phase < self.delay[rows]
                unresolved = unresolved[in_pane]
                rows = rows[in_pane]
                candidates[unresolved] = self._first_outside(
                    self.at[:, rows] - phase[in_pane], rows
                )
                unresolved = unresolved[candidates[unresolved] < self.stop[rows]]
        return candidates

    def _first_outside(self, pane_starts: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Binary search for the first row at or after ``start`` that falls outside each pane."""
        close_us = pane_starts[0] + self.delay[start]
        low, high = start, self.stop[start]
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            mid = (low + high) >> 1
            in_pane = (mid < high) & (self.at[0].take(mid, mode="clip") < close_us)
            if self.rule.max_messages:
                in_pane &= (
                    self.at[1].take(mid, mode="clip")
                    < pane_starts[1] + self.rule.max_messages
                )
            low = np.where(in_pane, mid + 1, low)
            high = np.where(in_pane, high, mid)
        return low

    def _panes_until(self, anchors: np.ndarray, rows: np.ndarray) -> np.ndarray | int:
        """Return the offset, in panes, from each anchor's pane to the pane opened by the corresponding row."""
        return (
            (self.at[0, rows] - anchors[0]) // self.period + 1
            if self.rule.echo_us
            else 1
        )

    def _entries(self) -> np.ndarray:
        """Return the rows where an anchor chain could enter a group, from before ``_block`` or from another stripe."""
        if self.rule.within_stripe:
            return np.union1d(
                self.heads, np.flatnonzero(np.diff(self.at[0] // self.delay)) + 1
            )
        if not self.rule.echo_us:
            latest_anchor = _columns_to_matrix(
                self.batch, ["_block", *self.rule.axes()[1:]]
            )[:, self.heads]
            last_entries = self._first_outside(latest_anchor, self.heads)
            return np.flatnonzero(self.index <= last_entries[self.group])
        # The first anchor only changes at the phases where a row enters or leaves a gap between panes.
        is_entry = np.zeros(len(self.index), dtype=bool)
        first_arrival = self.at[:, self.head]
        for phase in (self.at + 1, self.at + 1 - self.delay):
            candidates = self._next_anchor(
                first_arrival - (first_arrival - phase) % self.period, self.head
            )
            is_entry[candidates[candidates < self.stop]] = True
        return np.flatnonzero(is_entry)

    def _distinct(self, entries: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """Return a mask that drops entries made redundant by an adjacent entry with the same outcome."""
        is_boundary = np.diff(outcomes).any(axis=0) | self.rule.within_stripe
        if not self.rule.echo_us:
            return np.append(is_boundary, True)
        is_boundary |= np.diff(self.at[0, entries] // self.rule.echo_us) > 0
        return np.append(is_boundary, True) | np.append(True, is_boundary)


def _iter_batches_per_delay(
    batches: Iterator[pa.RecordBatch], rule: PaneRule, delays_us: Sequence[int]
) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Yield each batch once per delay with that ``delay_us`` and its anchors, or unchanged if there are no delays."""
    if not delays_us:
        yield from ((None, batch) for batch in batches)
        return
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        anchors_by_delay = {
            delay: {
                name: columns.pop(alias)
                for name, alias in rule.anchor_columns_at(delay).items()
                if alias in columns
            }
            for delay in delays_us
        }
        for delay in delays_us:
            columns["delay_us"] = np.full(len(batch), delay, np.int64)
            yield delay, pa.record_batch({**columns, **anchors_by_delay[delay]})


def _group_starts(batch: pa.RecordBatch, groups: Sequence[str]) -> np.ndarray:
    is_group_start = np.arange(len(batch)) == 0
    for name in groups:
        values = _column_to_numpy(batch, name)
        is_group_start[1:] |= values[1:] != values[:-1]
    return is_group_start


def _columns_to_matrix(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    return np.vstack([_column_to_numpy(batch, name) for name in names])


def _column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    if batch[name].null_count:
        raise ValueError(f"panes cannot be cut where {name} is null")
    return batch[name].to_numpy(zero_copy_only=False)


def _with_exits(batch: pa.RecordBatch, rule: PaneRule) -> pa.RecordBatch:
    """Add the exit columns if missing, treating each row as a single arrival that is its own exit."""
    if "_panes" in batch.schema.names:
        return batch
    exits = [*_columns_to_matrix(batch, rule.axes()), np.zeros(len(batch), np.int64)]
    return _with_columns(batch, dict(zip(rule.exit_columns(), exits)))


def _with_columns(
    batch: pa.RecordBatch, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    return pa.record_batch({**dict(zip(batch.schema.names, batch.columns)), **columns})
