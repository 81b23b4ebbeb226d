"""Reference query results, computed in plain Python from the query descriptions and independently of their SQL.

Each public function is named after a query, takes the table directory and yields the expected rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict, deque
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from statistics import mean

from segue.kernels.turns import Rules
from tests.brute_force import (
    ReferenceModel,
    archive_model,
    recommend_items,
    rank_followers,
)
from tests.support import read_records

_ENTITIES = ("track", "artist", "album")


def _group_by(table, key):
    groups = defaultdict(list)
    for row in table:
        groups[row[key]].append(row)
    return groups


def _ids(line):
    text = line["track_ids"] or ""
    match = re.fullmatch("[0-9]{1,9}(,[0-9]{1,9})*", text)
    return [int(token) for token in text.split(",")] if match else None


def _load_latest_predictions(folder):
    lines = sorted(
        read_records(folder, "prediction_lines"), key=lambda line: line["line_no"]
    )
    return {line["pid"]: _ids(line) for line in lines if _ids(line)}


def _get_entries(playlist):
    return [
        defaultdict(lambda: None, entry or {}) for entry in playlist["tracks"] or []
    ]


def _load_seeds(folder):
    model = archive_model(folder)
    return {
        row["pid"]: model.seeds(row["tracks"])
        for row in read_records(folder, "challenge_playlists")
    }


def _load_targets(folder):
    valid_rows = [
        row
        for row in read_records(folder, "withheld_tracks")
        if row["track_uri"] is not None
    ]
    return {
        pid: {row["track_uri"] for row in group}
        for pid, group in _group_by(valid_rows, "pid").items()
    }


def _load_name_id_pairs(folder, entity):
    ids = archive_model(folder, entity).ids
    pairs = [
        (row[f"{entity}_name"], row[f"{entity}_uri"])
        for row in read_records(folder, "playlist_tracks")
    ]
    return sorted(
        (name, ids[uri]) for name, uri in pairs if name is not None and uri is not None
    )


def _get_popular_pool(model):
    return range(min(len(model.uris), 1000))


def _compute_edge_weights(sequences, weights):
    edges = Counter()
    for items in sequences:
        for distance, weight in enumerate(weights, 1):
            for pair in zip(items, items[distance:]):
                edges[pair] += weight
    return edges


def _score_recommendations(picks, targets, model):
    hit_ranks = sorted(
        picks.index(item) + 1 for item in map(model.ids.get, targets) if item in picks
    )
    ideal_dcg = sum(1 / math.log2(rank + 2) for rank in range(min(len(targets), 500)))
    hits_at_r = sum(rank <= len(targets) for rank in hit_ranks)
    return (
        hit_ranks,
        hits_at_r / len(targets),
        sum(1 / math.log2(rank + 1) for rank in hit_ranks) / ideal_dcg,
    )


def _get_unseen_followers(model, seed, seen):
    return [item for item in model.followers.get(seed, []) if item not in seen][:5]


def score_predictions(folder):
    predictions = _load_latest_predictions(folder)
    for pid, targets in _load_targets(folder).items():
        hit_ranks, *scores = _score_recommendations(
            predictions.get(pid, [])[:500], targets, archive_model(folder)
        )
        yield pid, len(targets), len(hit_ranks), min(hit_ranks, default=None), *scores


def evaluate_recommender(folder):
    model = archive_model(folder)
    targets = _load_targets(folder)
    scores = defaultdict(list)
    for pid, seeds in _load_seeds(folder).items():
        picks_by_method = {
            "cooccurrence": recommend_items(
                seeds or _get_popular_pool(model)[:5],
                model.followers,
                _get_popular_pool(model),
            ),
            "popularity": [
                item for item in range(len(model.uris)) if item not in seeds
            ][:500],
        }
        for method, picks in picks_by_method.items() if pid in targets else ():
            hit_ranks, *metrics = _score_recommendations(picks, targets[pid], model)
            scores[method, len(seeds)].append(
                (len(hit_ranks) / len(targets[pid]), *metrics)
            )
    return [
        (*key, len(group), *map(mean, zip(*group))) for key, group in scores.items()
    ]


def window_weight_backtest(folder):
    cases = [
        items for items in archive_model(folder).sequences.values() if len(items) > 1
    ]
    for scheme in ("1", "1,1,1,1", "4,3,2,1", "8,7,6,5,4,3,2,1"):
        followers = rank_followers(
            _compute_edge_weights(
                [items[:-1] for items in cases], [*map(int, scheme.split(","))]
            )
        )
        ranks = []
        for *_, last, held_out in cases:
            predictions = [item for item in followers.get(last, []) if item != last][
                :10
            ]
            ranks += (
                [predictions.index(held_out) + 1] if held_out in predictions else []
            )
        yield scheme, len(cases), len(ranks), (
            sum(1 / rank for rank in ranks) / len(cases) if cases else None
        )


def track_exposure(folder):
    model = archive_model(folder)
    predictions = _load_latest_predictions(folder).values()
    ranks = [
        [picks.index(item) + 1 for picks in predictions if item in picks]
        for item in model.ids.values()
    ]
    for item, (uri, item_ranks) in enumerate(zip(model.uris, ranks)):
        exposure = (
            len(item_ranks)
            / sum(map(len, ranks))
            / (model.freq[uri] / model.freq.total())
        )
        yield item, model.freq[uri], len(item_ranks), min(
            item_ranks, default=None
        ), exposure


def submission_check(folder):
    model = archive_model(folder)
    lines = _group_by(read_records(folder, "prediction_lines"), "pid")
    shown = {
        row["pid"]: model.shown(row["tracks"])
        for row in read_records(folder, "challenge_playlists")
    }
    for pid in {*shown, *lines}:
        picks = (lines[pid] and _ids(lines[pid][0])) or []
        violations = {
            "not_requested": pid not in shown,
            "missing": not lines[pid],
            "repeated_pid": len(lines[pid]) > 1,
            "malformed": not picks,
            "wrong_length": len(picks) != 500,
            "unknown_id": any(item >= len(model.uris) for item in picks),
            "repeated_track": len(set(picks)) < len(picks),
            "contains_seed": shown.get(pid, set()) & set(picks),
        }
        yield pid, len(lines[pid]), next(
            (reason for reason, failed in violations.items() if failed), "ok"
        )


def pending_playlists(folder):
    scored_pids = {line["pid"] for line in read_records(folder, "prediction_lines")}
    for index, pid in enumerate(
        sorted(_load_seeds(folder).keys() - _load_latest_predictions(folder).keys())
    ):
        yield pid, "damaged" if pid in scored_pids else "never_scored", index


def decode_predictions(folder):
    uris = archive_model(folder).uris
    names = {item: name for name, item in _load_name_id_pairs(folder, "track")}
    for line in read_records(folder, "prediction_lines"):
        if (picks := _ids(line)) and max(picks) < len(uris):
            for rank, item in enumerate(picks, 1):
                yield line["line_no"], rank, line["pid"], uris[item], names.get(item)


def playlist_order_audit(folder):
    for pid, entries in _group_by(
        read_records(folder, "playlist_tracks"), "pid"
    ).items():
        valid_pairs = [
            pair
            for row in entries
            if None not in (pair := (row["pos"], row["track_uri"]))
        ]
        position_counts, track_counts = (
            Counter(pair[index] for pair in set(valid_pairs)) for index in range(2)
        )
        issue_counts = (
            len(entries) - len(valid_pairs),
            len(valid_pairs) - len(set(valid_pairs)),
            sum(n > 1 for n in position_counts.values()),
            sum(
                next_pos - pos > 1
                for pos, next_pos in pairwise(sorted(position_counts))
            ),
        )
        yield pid, len(entries), *issue_counts, sum(
            n > 1 for n in track_counts.values()
        ), not any(issue_counts)


def seed_title_lookup(folder):
    uri_to_id = archive_model(folder).ids
    title_to_id = dict(_load_name_id_pairs(folder, "track"))
    for playlist in read_records(folder, "challenge_playlists"):
        for entry in _get_entries(playlist):
            matches = [
                (uri_to_id.get(entry["track_uri"]), "uri"),
                (title_to_id.get(entry["track_name"]), "title"),
            ]
            yield playlist["pid"], entry["pos"], *next(
                (m for m in matches if m[0] is not None), (None, "none")
            )


def shared_titles(folder):
    for entity in _ENTITIES:
        for name, group in _group_by(_load_name_id_pairs(folder, entity), 0).items():
            ids = [item for _, item in group]
            if len(set(ids)) > 1:
                yield entity, name, len(set(ids)), max(ids), min(ids), len(
                    ids
                ) - ids.count(max(ids))


def archive_stats(folder):
    for entity in _ENTITIES:
        model = archive_model(folder, entity)
        counts = [model.freq[uri] for uri in model.uris]
        sizes = (
            sum(counts),
            len(counts),
            counts.count(1),
            len(model.sequences),
            len(model.edges),
        )
        yield entity, *sizes, model.edges.total(), (
            sum(counts[:1000]) / sum(counts) if counts else None
        )


def frequent_track_runs(folder):
    pids_by_ngram = defaultdict(list)
    for pid, items in archive_model(folder).sequences.items():
        for length in range(2, 6):
            for start in range(len(items) - length + 1):
                pids_by_ngram[
                    ",".join(map(str, items[start : start + length])), length
                ].append(pid)
    return [
        (*ngram, len(set(pids)), len(pids))
        for ngram, pids in pids_by_ngram.items()
        if len(set(pids)) >= 3
    ]


def related_albums(folder):
    model = archive_model(folder, "album")
    names = {item: name for name, item in _load_name_id_pairs(folder, "album")}
    undirected_edges = model.edges + Counter(
        {(dst, src): weight for (src, dst), weight in model.edges.items()}
    )
    for src, neighbours in rank_followers(undirected_edges).items():
        for rank, dst in enumerate(
            [item for item in neighbours if item != src][:10], 1
        ):
            yield model.uris[src], rank, model.uris[dst], undirected_edges[
                src, dst
            ], names.get(dst)


def track_association(folder):
    edges = archive_model(folder).edges
    weighted_degrees = {row[0]: row[4:6] for row in track_degrees(folder)}
    for (src, dst), weight in edges.items():
        probability = weight / weighted_degrees[src][0]
        yield src, dst, weight, probability, probability / (
            weighted_degrees[dst][1] / edges.total()
        )


def track_degrees(folder):
    model = archive_model(folder)
    for item, uri in enumerate(model.uris):
        outgoing, incoming = (
            [weight for edge, weight in model.edges.items() if edge[end] == item]
            for end in (0, 1)
        )
        yield item, uri, len(outgoing), len(incoming), sum(outgoing), sum(
            incoming
        ), model.edges[item, item]


def track_association_rules(folder):
    baskets = [sorted(basket) for basket in archive_model(folder).baskets.values()]
    support = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(basket, size)
    )
    for itemset, n in support.items():
        for item in (
            itemset if len(itemset) > 1 and n >= max(10, len(baskets) / 500) else ()
        ):
            antecedent = tuple(other for other in itemset if other != item)
            if (confidence := n / support[antecedent]) >= 0.5:
                yield ",".join(
                    map(str, antecedent)
                ), item, n, confidence, confidence * len(baskets) / support[
                    item,
                ]


def _iter_recent_edges(folder, select_followers):
    model = archive_model(folder)
    for pid, seeds in _load_seeds(folder).items():
        for recency_rank, seed in enumerate(seeds[::-1][:5], 1):
            for item in select_followers(model.followers.get(seed, []), set(seeds)):
                yield pid, recency_rank, seed, item, model.edges[seed, item]


def recent_seed_edges(folder):
    edges = set(
        _iter_recent_edges(folder, lambda followers, seen: followers[: 25 + len(seen)])
    )
    assert edges >= unseen_recent_seed_edges(folder)
    return edges


def unseen_recent_seed_edges(folder):
    edges = set(
        _iter_recent_edges(
            folder, lambda followers, seen: [f for f in followers if f not in seen][:25]
        )
    )
    candidates = {(pid, seed, item) for pid, _, seed, item, _ in edges}
    assert all(
        (pid, seed, item) in candidates
        for pid, _, item, seed, _ in first_round_picks(folder)
    )
    return edges


def request_intake_job(folder):
    for index, line in enumerate(
        sorted(read_records(folder, "request_lines"), key=lambda line: line["line_no"])
    ):
        yield "request", index, line["pid"], line["remark"] or "", (
            _ids(line) if line["track_ids"] else []
        )
    for index, row in enumerate(
        sorted(read_records(folder, "challenge_playlists"), key=lambda row: row["pid"])
    ):
        yield "challenge", index, row["pid"], row["title"] or "", archive_model(
            folder
        ).seeds(row["tracks"])


def prediction_blend_job(folder):
    model = archive_model(folder)
    external_predictions = _load_latest_predictions(folder)
    for row in read_records(folder, "challenge_playlists"):
        model_picks = recommend_items(
            model.seeds(row["tracks"]) or _get_popular_pool(model)[:5],
            model.followers,
            _get_popular_pool(model),
        )
        rankings = model_picks, external_predictions.get(row["pid"], [])
        items = {*rankings[0], *rankings[1]} & set(model.ids.values()) - model.shown(
            row["tracks"]
        )
        ranks = {
            item: [
                picks.index(item) + 1 if item in picks else None for picks in rankings
            ]
            for item in items
        }
        rrf_scores = {
            item: sum(Fraction(1, 60 + r) for r in ranks[item] if r) for item in items
        }
        for rank, item in enumerate(
            sorted(items, key=lambda item: (-rrf_scores[item], item))[:500], 1
        ):
            yield row["pid"], rank, model.uris[item], float(rrf_scores[item]), *ranks[
                item
            ]


def unseen_candidates(folder):
    model = archive_model(folder)
    for pid, seeds in _load_seeds(folder).items():
        for seed in set(seeds):
            for rank, item in enumerate(_get_unseen_followers(model, seed, seeds), 1):
                yield pid, seed, rank, item, model.edges[seed, item]


def first_round_picks(folder):
    model = archive_model(folder)
    for pid, seeds in _load_seeds(folder).items():
        picks = []
        for seed in seeds[::-1][:5]:
            for item in _get_unseen_followers(model, seed, seeds + picks):
                picks.append(item)
                yield pid, len(picks), item, seed, model.edges[seed, item]


def continue_all_playlists(folder):
    model = archive_model(folder)
    for pid, seeds in model.sequences.items():
        for rank, item in enumerate(
            recommend_items(
                seeds, model.followers, _get_popular_pool(model), Rules(length=10)
            ),
            1,
        ):
            yield pid, rank, model.uris[item]


def next_parts_for_customers(folder):
    orders = {row["o_orderkey"]: row for row in read_records(folder, "orders")}
    purchases = defaultdict(list)
    lines = [
        orders[row["l_orderkey"]] | row
        for row in read_records(folder, "lineitem")
        if row["l_orderkey"] in orders
    ]
    sort_columns = ("o_orderdate", "l_orderkey", "l_linenumber", "l_partkey")
    for line in sorted(
        lines, key=lambda row: [(row[name] is None, row[name]) for name in sort_columns]
    ):
        if line["o_custkey"] is not None and line["l_partkey"] is not None:
            purchases[line["o_custkey"]].append(line["l_partkey"])
    edges = _compute_edge_weights(purchases.values(), [4, 3, 2, 1])
    part_counts = Counter(sum(purchases.values(), []))
    ranked_edges = sorted(
        edges, key=lambda edge: (-edges[edge], -part_counts[edge[1]], edge[1])
    )
    followers = {
        src: [dst for _, dst in group]
        for src, group in _group_by(ranked_edges, 0).items()
    }
    for customer, parts in purchases.items():
        for rank, part in enumerate(
            recommend_items(parts, followers, [], Rules(10, single_round=True)), 1
        ):
            yield customer, rank, part


def recommend_summed_weights(folder):
    model = archive_model(folder)
    for pid, seeds in _load_seeds(folder).items():
        scores = Counter()
        for seed in set(seeds):
            scores.update(
                {
                    item: model.edges[seed, item]
                    for item in model.followers.get(seed, [])[:100]
                }
            )
        top_items = sorted(
            scores.keys() - set(seeds), key=lambda item: (-scores[item], item)
        )[:500]
        yield from (
            (pid, rank, model.uris[item], scores[item])
            for rank, item in enumerate(top_items, 1)
        )


def recommend_multi_hop(folder):
    for pid, seeds in _load_seeds(folder).items():
        queue, hops = deque((seed, 0) for seed in seeds[::-1][:5]), {}
        while queue and len(hops) < 500:
            node, hop = queue.popleft()
            discovered = dict.fromkeys(
                _get_unseen_followers(archive_model(folder), node, {*seeds, *hops}),
                hop + 1,
            )
            hops |= discovered
            queue.extend(discovered.items())
        yield from (
            (pid, rank, *pick) for rank, pick in zip(range(1, 501), hops.items())
        )


def _load_updated_entries(folder):
    """Return the archive entries after upserting the latest version of each updated playlist."""
    updates = read_records(folder, "playlist_updates")
    updates.sort(
        key=lambda version: (
            version["modified_at"] or datetime.min,
            version["update_no"],
        )
    )
    latest = {version["pid"]: version for version in updates}
    unchanged = [
        row
        for row in read_records(folder, "playlist_tracks")
        if row["pid"] not in latest
    ]
    return unchanged + [
        entry | {"pid": pid}
        for pid, version in latest.items()
        for entry in _get_entries(version)
    ]


def _load_delivered_entries(folder):
    versions = {
        version["update_no"]: version
        for version in read_records(folder, "playlist_updates")
    }
    return [entry for version in versions.values() for entry in _get_entries(version)]


def _build_extended_ids(folder, entity="track"):
    known_uris = archive_model(folder, entity).uris
    return {
        uri: n
        for n, uri in enumerate(
            dict.fromkeys(
                known_uris
                + ReferenceModel(_load_delivered_entries(folder), entity).uris
            )
        )
    }


def _build_updated_edges(folder):
    """Build the updated archive's matrix using the extended ids. New tracks tied on position are ordered by URI."""
    ids = _build_extended_ids(folder)
    n_fitted = len(archive_model(folder).uris)
    sequences = []
    for entries in _group_by(_load_updated_entries(folder), "pid").values():
        pairs = {
            (row["pos"], row["track_uri"])
            for row in entries
            if None not in (row["pos"], row["track_uri"])
        }
        ordered = sorted(
            (pos, min(ids[uri], n_fitted), uri.encode(), ids[uri]) for pos, uri in pairs
        )
        sequences.append([item for *_, item in ordered])
    return _compute_edge_weights(sequences, [4, 3, 2, 1])


def updated_model(folder):
    """Build the updated model that several queries save. This helper is not itself a query."""
    model = ReferenceModel([])
    model.ids, model.edges = _build_extended_ids(folder), _build_updated_edges(folder)
    model.uris, model.followers = list(model.ids), rank_followers(model.edges)
    return model


def cooccurrence_merge(folder):
    old = archive_model(folder)
    new = updated_model(folder)
    changed_edges = [
        edge for edge in {*old.edges, *new.edges} if old.edges[edge] != new.edges[edge]
    ]
    return [
        (*(new.uris[node] for node in edge), old.edges[edge], new.edges[edge])
        for edge in changed_edges
    ]


def matrix_row_lookup(folder):
    requested_ids = {
        seed
        for line in read_records(folder, "request_lines")
        for seed in _ids(line) or []
    }
    return [
        (src, dst, weight)
        for (src, dst), weight in _build_updated_edges(folder).items()
        if src in requested_ids
    ]


def lookup_merge_job(folder):
    def build_lookups(entries, entity):
        ids = _build_extended_ids(folder, entity)
        values_by_key = defaultdict(list)
        for uri, name in (
            (entry[f"{entity}_uri"], entry[f"{entity}_name"]) for entry in entries
        ):
            if uri is not None:
                values_by_key["index2uri", ids[uri]].append(uri)
                values_by_key["uri2index", uri].append(ids[uri])
            if uri is not None and name is not None:
                values_by_key["index2title", ids[uri]].append(name)
                values_by_key["title2index", name].append(ids[uri])
        return {
            (kind, str(key)): str(max(values))
            for (kind, key), values in values_by_key.items()
        }

    archive_entries = read_records(folder, "playlist_tracks")
    for entity in _ENTITIES:
        old_lookups = build_lookups(archive_entries, entity)
        for key, value in build_lookups(
            archive_entries + _load_delivered_entries(folder), entity
        ).items():
            yield entity, *key, value, old_lookups.get(key)


def vocabulary_refit_map(folder):
    old_ids = archive_model(folder).ids
    new_ids = ReferenceModel(_load_updated_entries(folder)).ids
    return [(uri, old_ids.get(uri), new_ids.get(uri)) for uri in {*old_ids, *new_ids}]


def request_translation(folder):
    id_mapping = {
        old_id: new_id
        for _, old_id, new_id in vocabulary_refit_map(folder)
        if new_id is not None
    }
    for line in read_records(folder, "request_lines"):
        if (seeds := _ids(line) if line["track_ids"] else []) is not None:
            translated = [id_mapping[seed] for seed in seeds if seed in id_mapping]
            yield line["line_no"], line["pid"], translated, len(seeds) - len(translated)


def stream_weekly_artists(folder):
    counts = defaultdict(lambda: [0, 0])
    for row in read_records(folder, "playlist_tracks"):
        if row["artist_uri"] is not None and (added_at := row["added_at"]):
            week_start = added_at.date() - timedelta(days=added_at.weekday())
            counts[week_start, row["artist_uri"]][
                row["delivered_at"] - added_at > timedelta(hours=168)
            ] += 1
    return [(*key, *group_counts) for key, group_counts in counts.items()]


def update_entries(folder):
    for version in read_records(folder, "playlist_updates"):
        for entry in _get_entries(version):
            for entity in _ENTITIES:
                item = entry[f"{entity}_uri"], entry[f"{entity}_name"]
                yield version["update_no"], version["pid"], entity, entry["pos"], *item


def archive_artists(folder):
    for row in read_records(folder, "playlist_tracks"):
        yield row["pid"], row["pos"], row["artist_uri"], row["artist_name"]


def whole_challenge_playlists(folder):
    for playlist in read_records(folder, "challenge_playlists"):
        yield from (
            (playlist["pid"], entry["pos"], entry["track_uri"], True)
            for entry in _get_entries(playlist)
        )
    for row in read_records(folder, "withheld_tracks"):
        yield row["pid"], row["pos"], row["track_uri"], False
