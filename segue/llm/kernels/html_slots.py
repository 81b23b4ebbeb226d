"""Match a host's template equivalence classes against individual pages."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa

from segue.llm.kernels.html_guess import (
    FLAG_FRAME,
    FLAG_GUESSED_MAIN,
    FLAG_HEADLINE,
    FLAG_INSET,
    FLAG_LABEL,
    FLAG_SUSPECT,
    FLAG_TEXT,
    FLAG_TITLED,
    tokenize,
)

_TOKEN_STATS_TYPE = pa.struct(
    [
        ("token", pa.int64()),
        ("n", pa.int32()),
        ("first", pa.int32()),
        ("is_tag", pa.bool_()),
        ("main_share", pa.int32()),
    ]
)
OUTLINE_TYPE = pa.struct(
    [
        ("tokens", pa.list_(pa.int64())),
        ("kinds", pa.binary()),
        ("tallies", pa.list_(_TOKEN_STATS_TYPE)),
    ]
)

# Boolean features describing all the text in one slot of a page; see _compute_slot_features().
SLOT_FLAGS = (
    "is_guessed",
    "is_other",
    "is_titled",
    "is_suspect",
    "is_inset",
    "is_reply",
)
SLOTS_TYPE = pa.list_(
    pa.struct(
        {"slot": pa.string(), "content": pa.int64(), "article": pa.int64()}
        | dict.fromkeys(SLOT_FLAGS, pa.bool_())
    )
)


class TemplateClasses:
    """A host's equivalence classes, strongest first. Each class is a list of tokens in template order."""

    def __init__(self, classes: Sequence[Sequence[int]]):
        self._sizes = [len(tokens) for tokens in classes]
        self.places = {
            token: (class_id, position)
            for class_id, tokens in enumerate(classes)
            for position, token in enumerate(tokens)
        }

    def broken(self, tokens: Sequence[int]) -> set[int]:
        """Return the classes that are out of order in a page or improperly nested with a stronger class."""
        invalid_ids = set()
        open_ids = []
        expected_positions = defaultdict(int)
        for class_id, position in filter(None, map(self.places.get, tokens)):
            if position != expected_positions[class_id]:
                invalid_ids.add(class_id)
            expected_positions[class_id] = (position + 1) % self._sizes[class_id]
        for class_id, position in filter(None, map(self.places.get, tokens)):
            if position == 0 and class_id not in invalid_ids:
                open_ids.append(class_id)
            while class_id not in invalid_ids and open_ids[-1] != class_id:
                invalid_ids.add(weaker_id := max(class_id, open_ids[-1]))
                open_ids.remove(weaker_id)
            if class_id not in invalid_ids and position == self._sizes[class_id] - 1:
                open_ids.pop()
        return invalid_ids.union(open_ids)

    def slots(self, tokens: Sequence[int]) -> Iterator[str | None]:
        """Yield the slot path of each token in a page, or None for template tokens.

        For example, ``/0.5/2.0`` is the slot after token 0 of class 2, nested after token 5 of class 0.
        """
        invalid_ids = self.broken(tokens)
        slot_stack = [""]
        for token in tokens:
            class_id, position = self.places.get(token, (None, None))
            if class_id is None or class_id in invalid_ids:
                yield slot_stack[-1]
                continue
            if position:
                slot_stack.pop()
            if position < self._sizes[class_id] - 1:
                slot_stack.append(f"{slot_stack[-1]}/{class_id}.{position}")
            yield None


def outline_pages(htmls: pa.Array) -> pa.Array:
    """Return each page's tokens, their flags, and statistics for each distinct token.

    ``main_share`` is the token's share of the page's predicted main text, in thousandths.
    """
    outline_batches = (
        map(_build_outline, _iter_decoded_html(batch)) for batch in _iter_slices(htmls)
    )
    return pa.concat_arrays(
        [pa.array(batch, OUTLINE_TYPE) for batch in outline_batches]
    )


def broken_classes(tokens: pa.Array, classes: pa.Array) -> pa.Array:
    """Apply :meth:`TemplateClasses.broken` to each page."""
    pages = zip(_iter_lists(tokens), _iter_template_classes(classes))
    return pa.array(
        [sorted(template.broken(page_tokens)) for page_tokens, template in pages],
        pa.list_(pa.int32()),
    )


def slot_signs(tokens: pa.Array, kinds: pa.Array, classes: pa.Array) -> pa.Array:
    """Return the features of each page's slots that contain text, as ``SLOTS_TYPE``."""
    return pa.array(
        map(
            _compute_slot_features,
            _iter_lists(tokens),
            kinds.to_pylist(),
            _iter_template_classes(classes),
        ),
        SLOTS_TYPE,
    )


def main_texts(
    htmls: pa.Array,
    classes: pa.Array,
    strengths: pa.Array,
    main_slots: pa.Array,
    other_slots: pa.Array,
) -> pa.Array:
    """Extract the text in each page's main slots. Unclassified slots fall back to the single-page heuristic."""
    texts = []
    pages = zip(
        _iter_decoded_html(htmls),
        _iter_template_classes(classes),
        strengths,
        main_slots,
        other_slots,
    )
    for html, template, page_strengths, page_main_slots, page_other_slots in pages:
        is_main_by_slot = dict.fromkeys(page_main_slots.as_py(), True) | dict.fromkeys(
            page_other_slots.as_py(), False
        )
        texts.append(
            "\n".join(
                _extract_main_blocks(
                    html, template, page_strengths.as_py(), is_main_by_slot
                )
            )
        )
    return pa.array(texts, pa.string())


def _compute_slot_features(
    tokens: list[int], kinds: bytes, known: TemplateClasses
) -> list[tuple]:
    """Return each slot's path, ``content`` hash, page-level ``article`` hash and ``SLOT_FLAGS`` values.

    ``is_reply`` is set if the slot belongs to a record that repeats after the article with the same
    template text each time. A headline that is itself part of the template is treated as the site name.
    """
    slots = list(known.slots(tokens))
    counts = Counter(tokens)
    positions_by_slot = defaultdict(list)
    record_markers = set()
    for position, (token, flags, slot) in enumerate(zip(tokens, kinds, slots)):
        if flags & FLAG_TEXT and slot:
            positions_by_slot[slot].append(position)
        elif (
            flags & FLAG_TEXT
            and slot is None
            and not flags & FLAG_LABEL
            and counts[token] > 1
        ):
            record_markers.add(f"/{known.places[token][0]}.")
    record_slots = {
        slot
        for slot in positions_by_slot
        if any(marker in slot for marker in record_markers)
    }
    non_record_positions = [
        position
        for slot in positions_by_slot.keys() - record_slots
        for position in positions_by_slot[slot]
    ]
    title_mask = (
        FLAG_TITLED | FLAG_HEADLINE
        if any(kinds[position] & FLAG_HEADLINE for position in non_record_positions)
        else 0
    )
    article_positions = sorted(
        position
        for position in non_record_positions
        if kinds[position] & (FLAG_GUESSED_MAIN | title_mask)
    )
    article_hash = hash(
        tuple(
            tokens[position]
            for position in article_positions
            if not kinds[position] & FLAG_INSET
        )
    )

    def build_features(slot: str, positions: list[int]) -> tuple:
        distinct_flags = {kinds[position] for position in positions}
        return (
            slot,
            hash(tuple(tokens[position] for position in positions)),
            article_hash,
            all(flags & FLAG_GUESSED_MAIN for flags in distinct_flags),
            not any(flags & FLAG_GUESSED_MAIN for flags in distinct_flags),
            all(flags & title_mask for flags in distinct_flags),
            all(flags & FLAG_SUSPECT for flags in distinct_flags),
            all(
                flags & (FLAG_INSET | FLAG_LABEL) == FLAG_INSET
                for flags in distinct_flags
            ),
            slot in record_slots
            and bool(article_positions)
            and positions[0] > article_positions[-1],
        )

    return [build_features(*item) for item in positions_by_slot.items()]


def _extract_main_blocks(
    html: str,
    known: TemplateClasses,
    strengths: Sequence[Mapping[str, float]],
    is_main_by_slot: Mapping[str, bool],
) -> list[str]:
    """Return the text blocks that make up the page's main content.

    Template text is dropped, with two exceptions: labels between main text blocks, and classes inside the
    article that are missing from most pages with the same main container. Such a class is a passage quoted
    by several articles.
    """
    page_tokens = tokenize(html)
    blocks = []
    pending_labels = []
    container_class_ids = (
        known.places[token][0]
        for token, _, flags in page_tokens
        if flags & FLAG_FRAME and token in known.places
    )
    share_threshold = min(
        (strengths[class_id]["share"] for class_id in container_class_ids), default=1.0
    )
    for (token, text, flags), slot in zip(
        page_tokens, known.slots([token for token, _, _ in page_tokens])
    ):
        if not text:
            continue
        if slot is not None:
            is_main = is_main_by_slot.get(slot, flags & FLAG_GUESSED_MAIN)
        else:
            is_main = (
                flags & FLAG_GUESSED_MAIN
                and strengths[known.places[token][0]]["majority_of"] < share_threshold
            )
            if (
                not is_main
                and flags & FLAG_LABEL
                and flags & FLAG_GUESSED_MAIN
                and blocks
            ):
                pending_labels.append(text)
                continue
        if is_main:
            blocks += [*pending_labels, text]
        pending_labels.clear()
    return blocks


def _build_outline(html: str) -> tuple[list, bytes, list]:
    page_tokens = tokenize(html)
    tokens = [token for token, _, _ in page_tokens]
    counts, token_stats = Counter(tokens), {}
    main_chars = sum(
        len(text) for _, text, flags in page_tokens if flags & FLAG_GUESSED_MAIN
    )
    for position, (token, text, flags) in enumerate(page_tokens):
        if token not in token_stats:
            main_share = (
                -(-1000 * counts[token] * len(text) // main_chars)
                if flags & FLAG_GUESSED_MAIN
                else 0
            )
            token_stats[token] = (
                token,
                counts[token],
                position,
                text is None,
                main_share,
            )
    return (
        tokens,
        bytes(flags for _, _, flags in page_tokens),
        list(token_stats.values()),
    )


def _iter_decoded_html(htmls: pa.Array) -> Iterator[str]:
    return (
        (html.as_py() or b"").decode(errors="replace")
        for html in htmls.cast(pa.large_binary())
    )


def _iter_slices(rows: pa.Array, size: int = 256) -> Iterator[pa.Array]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _iter_lists(column: pa.Array) -> Iterator[list[int]]:
    return (values.tolist() for values in column.to_numpy(zero_copy_only=False))


def _iter_template_classes(column: pa.Array) -> Iterator[TemplateClasses]:
    """Yield each page's ``TemplateClasses``, cached so they are built once per host and batch."""
    cache: dict[tuple, TemplateClasses] = {}
    for row in column.to_numpy(zero_copy_only=False):
        key = tuple(tokens.tobytes() for tokens in row)
        if key not in cache:
            cache[key] = TemplateClasses([tokens.tolist() for tokens in row])
        yield cache[key]
