"""Pure-Python reference implementations of the model and recommender, written for clarity over speed."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cache

from segue.kernels.turns import Rules
from tests.support import read_records


class ReferenceModel:
    def __init__(self, entries: Sequence[dict], entity: str = "track"):
        self.field = f"{entity}_uri"
        self.freq = Counter(
            row[self.field] for row in entries if row[self.field] is not None
        )
        self.uris = sorted(self.freq, key=lambda uri: (-self.freq[uri], uri.encode()))
        self.ids = {uri: item_id for item_id, uri in enumerate(self.uris)}
        playlists = defaultdict(list)
        for row in entries:
            playlists[row["pid"]].append(row)
        self.baskets = {
            pid: basket
            for pid, tracks in playlists.items()
            if (basket := self.shown(tracks))
        }
        self.sequences = {
            pid: items
            for pid, tracks in playlists.items()
            if (items := self.seeds(tracks))
        }
        self.edges = Counter()
        for items in self.sequences.values():
            for distance in range(1, 5):
                for pair in zip(items, items[distance:]):
                    self.edges[pair] += 5 - distance
        self.followers = rank_followers(self.edges)

    def seeds(self, tracks: Iterable[dict | None] | None) -> list[int]:
        return [
            item
            for pos, item in sorted(
                {p for p in self._known(tracks) if p[0] is not None}
            )
        ]

    def shown(self, tracks: Iterable[dict | None] | None) -> set[int]:
        return {item for _, item in self._known(tracks)}

    def _known(self, tracks):
        return [
            (t["pos"], self.ids[t[self.field]])
            for t in tracks or []
            if t and t[self.field] in self.ids
        ]


@cache
def archive_model(folder: str, entity: str = "track") -> ReferenceModel:
    return ReferenceModel(read_records(folder, "playlist_tracks"), entity)


def rank_followers(edges: Mapping[tuple[int, int], int]) -> dict[int, list[int]]:
    followers = defaultdict(list)
    for src, dst in sorted(edges, key=lambda edge: (-edges[edge], edge[1])):
        followers[src].append(dst)
    return dict(followers)


def recommend_items(
    seeds: Sequence[int],
    followers: Mapping[int, list[int]],
    pool: Sequence[int],
    rules: Rules = Rules(),
) -> list[int]:
    recommendations: list[int] = []

    def append_unseen(candidates: Sequence[int]) -> None:
        seen = {*seeds, *recommendations}
        recommendations.extend(
            [item for item in candidates if item not in seen][: rules.batch]
        )

    active_seeds = seeds[::-1][: rules.window]
    while len(recommendations) < rules.length:
        prev_count = len(recommendations)
        for seed in active_seeds:
            append_unseen(followers.get(seed, []))
        if len(recommendations) == prev_count and not rules.single_round:
            append_unseen(pool)
        if len(recommendations) == prev_count or rules.single_round:
            break
        active_seeds = (
            seeds
            if len(recommendations) - prev_count <= rules.window
            else seeds[: rules.window]
        )
    return recommendations[: rules.length]


def mean_ndcg(predictions: Mapping[int, Sequence[str]], folder: str) -> float:
    targets = defaultdict(set)
    for row in read_records(folder, "withheld_tracks"):
        if row["track_uri"] is not None and row["pid"] in predictions:
            targets[row["pid"]].add(row["track_uri"])
    scores = [
        sum(
            1 / math.log2(rank + 2)
            for rank, uri in enumerate(predictions[pid])
            if uri in relevant_uris
        )
        / sum(1 / math.log2(rank + 2) for rank in range(min(len(relevant_uris), 500)))
        for pid, relevant_uris in targets.items()
    ]
    return sum(scores) / len(scores)
