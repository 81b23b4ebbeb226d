"""Round-robin selection across the seeds of a request, the only inherently sequential step."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import filterfalse, islice

import pyarrow as pa

from segue.kernels.lists import ID_LIST_TYPE, get_id_views

# Sentinel seed id for picks that came from the fallback pool of popular items.
FROM_POOL = -1

# Intermediate request columns that are needed only for prediction and dropped from the output.
WORKING_COLUMNS = ["block", "turns", "pool", "n_seeds"]


@dataclass(frozen=True)
class Rules:
    """Parameters for generating recommendations from a list of seeds.

    :param length: the number of picks to make
    :param window: the number of seeds, at the end or the start of the list, visited per round
    :param batch: the maximum number of picks per visit to a seed or the pool
    :param pool_size: the number of most popular items in the fallback pool
    :param cold_seeds: the number of pool items used as seeds for a cold-start request
    :param single_round: stop after visiting the latest seeds once, without fallback
    """

    length: int = 500
    window: int = 5
    batch: int = 5
    pool_size: int = 1000
    cold_seeds: int = 5
    single_round: bool = False

    def __post_init__(self) -> None:
        if min(self.length, self.window, self.batch) < 1:
            raise ValueError("length, window and batch must be at least 1")
        if min(self.pool_size, self.cold_seeds) < 0:
            raise ValueError("pool_size and cold_seeds must not be negative")


class TruncatedFollowersError(Exception):
    """Raised when a request needs followers that were not fetched."""


def pick_round_robin(
    seeds: Sequence[int],
    followers: Mapping[int, Sequence[int]],
    pool: Iterable[int],
    rules: Rules,
    max_followers: int | None = None,
) -> tuple[list[int], list[int]]:
    """Return the picks for one request and the source of each, either a seed or ``FROM_POOL``.

    :param max_followers: if set, follower lists are truncated to this length and were fetched only for
        the seeds in the first and last windows
    :raises TruncatedFollowersError: if the picks could depend on followers that were not fetched
    """
    seen = set(seeds)
    picks: list[int] = []
    via: list[int] = []
    unseen: dict[int, Iterator[int]] = {FROM_POOL: filterfalse(seen.__contains__, pool)}
    exhausted: set[int] = set()

    def visit(sources: Iterable[int]) -> int:
        n_before = len(picks)
        for source in filterfalse(exhausted.__contains__, sources):
            if source not in unseen:
                unseen[source] = filterfalse(
                    seen.__contains__, followers.get(source, ())
                )
            selected = list(islice(unseen[source], rules.batch))
            seen.update(selected)
            picks.extend(selected)
            via.extend([source] * len(selected))
            if len(picks) >= rules.length:
                break
            if (
                max_followers
                and len(selected) < rules.batch
                and len(followers.get(source, ())) >= max_followers
            ):
                raise TruncatedFollowersError
            if not selected:
                exhausted.add(source)
        return len(picks) - n_before

    n_added = visit(reversed(seeds[-rules.window :]))
    while not rules.single_round and len(picks) < rules.length:
        n_added = n_added or visit([FROM_POOL])
        if not n_added or len(picks) >= rules.length:
            break
        if max_followers and n_added <= rules.window and len(seeds) > 2 * rules.window:
            raise TruncatedFollowersError
        n_added = visit(seeds[: rules.window] if n_added > rules.window else seeds)
    return picks[: rules.length], via[: rules.length]


def predict_block(
    requests: pa.Table,
    follower_lists: pa.Table,
    rules: Rules,
    max_followers: int | None = None,
) -> pa.Table:
    """Replace the working columns of a block of requests with ``picks`` and ``via``.

    ``turns`` holds keys into ``follower_lists`` (``turn``, ``src``, ``followers``). A null pool defaults to
    the popular ids, unshuffled. Both outputs are null if lists truncated to ``max_followers`` are insufficient.
    """
    keys = follower_lists["turn"].to_pylist()
    followers = dict(zip(keys, get_id_views(follower_lists["followers"])))
    key_to_src = {
        key: src
        for key, src in zip(keys, follower_lists["src"].to_pylist())
        if key != src
    }
    pool_is_null = requests["pool"].is_null().to_pylist()

    all_picks, all_via = [], []
    for seed_keys, pool, use_default_pool in zip(
        get_id_views(requests["turns"]), get_id_views(requests["pool"]), pool_is_null
    ):
        try:
            picks, via = pick_round_robin(
                seed_keys,
                followers,
                range(rules.pool_size) if use_default_pool else pool,
                rules,
                max_followers,
            )
        except TruncatedFollowersError:
            picks = via = None
        all_picks.append(picks)
        all_via.append([key_to_src.get(key, key) for key in via] if key_to_src else via)
    return (
        requests.drop_columns(WORKING_COLUMNS)
        .append_column("picks", pa.array(all_picks, ID_LIST_TYPE))
        .append_column("via", pa.array(all_via, ID_LIST_TYPE))
    )
