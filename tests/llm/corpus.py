"""Small test corpora and pure-Python reference implementations of the operators.

All text in this module is synthetic.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

DOCUMENT_SCHEMA = "doc_id long, text string"

# Disable automatic broadcast joins so that small tables are shuffled like large ones.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SYLLABLES = "an be cha de el fo gri he in jo ka lu mi no or pe qua ri sto the un ve wé zü".split()
_SHORT_WORDS = "the of and a to in is that it was".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "non\u00a0breaking\u2003spaces are letters",
    "nul\x00 and emoji 😀 and 漢字 and ▁mark",
    "a\n\na\n a\na\r\n#*$%&|<>",
]


def generate_text(num_words: int, seed: int | str) -> str:
    """Generate text that compresses like natural language, with no long overlap between seeds."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_SHORT_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["x", "y", f"z{seed}"])
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, size: int = 5) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def reference_similarity_classes(
    texts: Sequence[str | None], shingle_size: int = 5, threshold: str = "0.8"
) -> list[tuple[int, int, int]]:
    """Return each text's shingle count, degree and component ID using all-pairs Jaccard similarity.

    The ID of a connected component is the index of its first text.
    """
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    degrees, component_ids = Counter(), list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= Fraction(threshold) * (
            len(left) + len(right) - overlap
        ):
            degrees.update([i, j])
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (len(shingles), degrees[i], component_ids[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def reference_repeated_spans(
    texts: Sequence[str | None], width: int
) -> list[tuple[list[tuple], bytes]]:
    """Return each text's repeated spans and remaining bytes by counting all sliding windows."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + width]
        for data in encoded_texts
        for i in range(len(data) - width + 1)
    )
    results = []
    for data in encoded_texts:
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                mask[i : i + width] = b"x" * width
        remaining = bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], remaining)
        )
    return results


def reference_quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Return the counts used by the quality rules and whether they alone reject the text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )
