"""Exact matching (Aho-Corasick) for items that have too few words to shingle."""

from __future__ import annotations

import ahocorasick
import pyarrow as pa

from segue.llm.kernels.shingles import STRIP_PUNCTUATION_TABLE

# Scripts written without spaces between words start at the Thai Unicode block.
FIRST_UNSPACED_SCRIPT_CHAR = "\u0e00"


def plain_words(text: pa.Scalar) -> list[bytes]:
    """Tokenize a string, lowercasing ASCII and dropping ASCII punctuation. Return an empty list for null."""
    return (
        text.as_buffer().to_pybytes().translate(STRIP_PUNCTUATION_TABLE).split()
        if text.is_valid
        else []
    )


class ShortItemMatcher:
    """Finds complete items in a text, requiring word boundaries for scripts that use spaces."""

    def __init__(self, items: dict[int, list[bytes]]):
        self._automaton = ahocorasick.Automaton()
        for item_id, words in items.items():
            phrase = b" ".join(words).decode(errors="replace")
            prefix, suffix = (
                " " * (char < FIRST_UNSPACED_SCRIPT_CHAR)
                for char in (phrase[0], phrase[-1])
            )
            pattern = prefix + phrase + suffix
            self._automaton.add_word(
                pattern, [*self._automaton.get(pattern, []), item_id]
            )
        self._automaton.make_automaton()

    def search(self, text: pa.Scalar) -> set[int]:
        """Return the IDs of the items found in ``text``."""
        normalized = b" ".join([b"", *plain_words(text), b""]).decode(errors="replace")
        return {
            item_id
            for _, item_ids in self._automaton.iter(normalized)
            for item_id in item_ids
        }
