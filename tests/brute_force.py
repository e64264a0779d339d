"""Sequential reference implementations of the pane rules, used to verify the parallel scan."""

from collections import deque


def plain_panes(times, delay):
    """Return (number, open, close, count) for each time-triggered pane."""
    panes = []
    for time in sorted(times):
        if not panes or time >= panes[-1][0] + delay:
            panes.append([time, 0])
        panes[-1][1] += 1
    return [
        (number, open_time, open_time + delay, count)
        for number, (open_time, count) in enumerate(panes, 1)
    ]


def count_or_time_panes(times, delay, capacity):
    """Return (number, open, fired, count, fired_by) for each pane triggered by count or time."""
    panes = []
    for time in sorted(times):
        if not panes or time >= panes[-1][0] + delay or len(panes[-1]) == capacity:
            panes.append([])
        panes[-1].append(time)
    return [
        (
            (number, pane[0], pane[-1], capacity, "count")
            if len(pane) == capacity
            else (number, pane[0], pane[0] + delay, len(pane), "time")
        )
        for number, pane in enumerate(panes, 1)
    ]


def feedback_panes(times, delay, echo):
    """Simulate every heartbeat and return (number, open, count, idle_before) for panes with a non-heartbeat message."""
    pending, panes = deque(sorted(times)), []
    heartbeat_time, number, idle_count = None, 0, 0
    while pending:
        open_time = (
            pending[0] if heartbeat_time is None else min(pending[0], heartbeat_time)
        )
        number, payload_count = number + 1, 0
        while pending and pending[0] < open_time + delay:
            pending.popleft()
            payload_count += 1
        if payload_count:
            panes.append(
                (
                    number,
                    open_time,
                    payload_count + (heartbeat_time is not None),
                    idle_count,
                )
            )
        idle_count = 0 if payload_count else idle_count + 1
        heartbeat_time = open_time + delay + echo
    return panes
