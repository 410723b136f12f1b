"""Regex rules for detecting secrets."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps each kind of secret to (pattern, capture group containing the secret, minimum length of that group).
RULES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+))""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}


def find_candidate_texts(texts: pa.Array) -> np.ndarray:
    """Return the indices of texts that match any rule's pattern, as a fast single-pass prefilter."""
    return np.flatnonzero(
        pc.match_substring_regex(
            texts, "|".join(pattern for pattern, _, _ in RULES.values())
        )
    )


def find_rule_matches(text: str, whole: bool = False) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for secrets meeting the minimum length in each rule's leftmost, non-overlapping matches.

    If ``whole`` is set, the span covers the entire match, which for an assignment starts at its keyword.
    """
    for kind, (pattern, group, min_length) in RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length:
                yield kind, *match.span(0 if whole else group)
