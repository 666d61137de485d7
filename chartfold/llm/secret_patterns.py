"""Regex-based secret detection."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """The location of a secret, as code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class _Rule(NamedTuple):
    pattern: str
    group: int
    shortest: int


# Rules for credential assignments, AWS access key IDs and long hexadecimal strings.
RULES = {
    "assign": _Rule(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    "access": _Rule("AKIA[A-Z0-9]+", 0, 18),
    "hex": _Rule("[0-9a-f]{16,}", 0, 16),
}
COMBINED_PATTERN = "|".join(rule.pattern for rule in RULES.values())


def find_pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that meet its minimum length.

    Spans are sorted by start offset, then by rule order. An assignment's span covers only its
    value, unless ``whole_matches`` is set, in which case it starts at the credential name. Only the
    value counts towards the minimum length. Spans from different rules may overlap.
    """
    spans = [
        Span(kind, *match.span(0 if whole_matches else rule.group))
        for kind, rule in RULES.items()
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.shortest
    ]
    return sorted(spans, key=lambda span: span.start)
