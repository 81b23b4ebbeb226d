"""One hop of breadth-first search for a block of requests."""

from __future__ import annotations

from itertools import filterfalse, islice

import pyarrow as pa

from segue.kernels.lists import ID_LIST_TYPE, get_id_views


def expand_frontier_block(
    requests: pa.Table, follower_lists: pa.Table, fanout: int
) -> pa.Table:
    """Expand each ``frontier`` item in order to at most ``fanout`` unseen followers, up to ``room`` in total."""
    followers = dict(
        zip(
            follower_lists["src"].to_pylist(), get_id_views(follower_lists["followers"])
        )
    )
    all_reached = []
    for seen_ids, frontier, capacity in zip(
        get_id_views(requests["seen"]),
        get_id_views(requests["frontier"]),
        requests["room"].to_pylist(),
    ):
        seen, reached = set(seen_ids), []
        for item in frontier:
            unseen = filterfalse(seen.__contains__, followers.get(item, ()))
            selected = list(islice(unseen, min(fanout, capacity - len(reached))))
            seen.update(selected)
            reached.extend(selected)
        all_reached.append(reached)
    passthrough = requests.select(["request_id", "seen", "room"])
    return passthrough.append_column("reached", pa.array(all_reached, ID_LIST_TYPE))
