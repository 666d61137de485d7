"""Synthetic training examples for the secret tagger.

To avoid keeping a labelled dataset of real credentials, examples are built from corpus passages
labelled by the regex rules. Random strings in well-known credential formats are inserted as
positives, and similar-looking non-secret values as hard negatives.
"""

import random
import string
from collections.abc import Iterator, Sequence

from chartfold.llm.secret_patterns import find_pattern_spans

# A text and the (start, end) code point offsets of its secrets.
Example = tuple[str, list[tuple[int, int]]]

_ALPHABETS = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_lowercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "base64url": string.ascii_letters + string.digits + "-_",
    "signs": "!#$%&*",
}
# In the templates below, {alphabet:m-n} expands to between m and n random characters.
# Keys that can be recognised without any context.
_KEY_TEMPLATES = (
    "ghp_{base62:36}",
    "glpat-{base64url:20}",
    "sk-{base62:32-48}",
    "sk_live_{base62:24}",
    "xoxb-{digits:11}-{digits:12}-{base62:24}",
    "AIza{base64url:35}",
    "AKIA{base32:16}",
    "ASIA{base32:16}",
    "eyJ{base64url:20-33}.eyJ{base64url:30-60}.{base64url:43}",
    "{base62:20-64}",
    "{base64:40}",
    "{base64:43}=",
    "{hex:32-64}",
    "{upper_hex:32-64}",
)
# Passwords, which can only be recognised as secrets from their context.
_PASSWORD_TEMPLATES = (
    "{base62:8-18}",
    "{base36:8-24}",
    "{upper:1}{lower:4-8}{digits:2-4}",
    "{lower:5-9}{digits:1-4}",
    "{base62:4-7}{signs:1}{base62:3-7}",
)
# Identifiers, versions, addresses and words.
_NON_SECRET_TEMPLATES = (
    "{hex:8}-{hex:4}-4{hex:3}-{hex:4}-{hex:12}",
    "{hex:7}",
    "v{digits:1}.{digits:1-2}.{digits:1-2}",
    "20{digits:2}-0{digits:1}-1{digits:1}T1{digits:1}:2{digits:1}:0{digits:1}Z",
    "{digits:1-13}",
    "{digits:1-3}.{digits:1-3}.{digits:1-3}.{digits:1-3}",
    "{lower:4-12}.{digits:2}@{lower:4}{digits:1}.example.org",
    "https://example.org/{lower:3-9}/{lower:3-9}-{digits:1-5}.html",
    "/usr/{lower:3-6}/{lower:3-9}{digits:1}/{lower:3-9}.txt",
    "{lower:3-7}{upper:1}{lower:3-9}{upper:1}{lower:3-9}",
    "{upper:1}{lower:3-9}{upper:1}{lower:3-9}{upper:1}{lower:3-9}{digits:0-2}",
    "{upper:3-9}_{upper:3-9}_{upper:3-9}",
    "{lower:3-9}_{lower:3-9}_{digits:1-4}",
    "{lower:3-9}{digits:1-4}",
    "{upper:1}{lower:3-8}{digits:1-4}",
    "{upper:1-6}{digits:1-4}",
    "{upper:0-1}{lower:12-30}",
)
_PLACEHOLDER_TEMPLATES = (
    "null",
    "None",
    "true",
    "required",
    "${{{upper:4-9}}}",
    "********",
    "{lower:3-8}",
)
_SECRET_NAMES = (
    *(
        "password",
        "passwd",
        "pwd",
        "passphrase",
        "db_pass",
        "secret",
        "client_secret",
        "token",
    ),
    *(
        "auth_token",
        "api_key",
        "apikey",
        "access_key",
        "secret_key",
        "private_key",
        "credential",
    ),
)
_NON_SECRET_NAMES = (
    "name",
    "host",
    "user",
    "path",
    "version",
    "id",
    "mode",
    "region",
    "title",
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "--{} {}",
    "{} is {}",
)
_AUTH_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "postgres://admin:{}@db/main",
)
_VALUE_MARKER = "\0"


def generate_training_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` examples, cycling through ``passages``. Every fifth mimics a config file."""
    rng = random.Random(seed)
    for index in range(count):
        if index % 5 == 0 or not passages:
            parts = [_generate_snippet(rng) for _ in range(5)]
            separator = "\n"
        else:
            passage = passages[index % len(passages)]
            parts = [_label_passage(passage), _generate_snippet(rng)]
            separator = rng.choice("   \n")
            parts.append(_label_passage(rng.choice(passages)))
        text, spans = "", []
        for part, part_spans in parts:
            spans += [(start + len(text), end + len(text)) for start, end in part_spans]
            text += part + separator
        yield text, spans


class _RandomStringFormatter:
    """Render a random string from an alphabet. The format spec is its length: ``8`` or ``8-12``."""

    def __init__(self, alphabet: str, rng: random.Random):
        self._alphabet, self._chance = alphabet, rng

    def __format__(self, format_spec: str) -> str:
        min_length, _, max_length = format_spec.partition("-")
        length = self._chance.randint(int(min_length), int(max_length or min_length))
        return "".join(self._chance.choices(self._alphabet, k=length))


def _label_passage(passage: str) -> Example:
    return passage, [(span.start, span.end) for span in find_pattern_spans(passage)]


def _generate_snippet(rng: random.Random) -> Example:
    def generate_assignment(names: Sequence[str]) -> str:
        name = rng.choice((str.lower, str.lower, str.upper))(rng.choice(names))
        return rng.choice(_ASSIGNMENT_TEMPLATES).format(name, _VALUE_MARKER)

    standalone = rng.choice(("{}", "{}", "{}.", "{},", '"{}"', "({})")).format(
        _VALUE_MARKER
    )
    context, value_templates, is_secret = rng.choice(
        (
            (standalone, _KEY_TEMPLATES, True),
            (
                generate_assignment(_SECRET_NAMES + _NON_SECRET_NAMES),
                _KEY_TEMPLATES,
                True,
            ),
            (generate_assignment(_SECRET_NAMES), _PASSWORD_TEMPLATES, True),
            (
                rng.choice(_AUTH_TEMPLATES).format(_VALUE_MARKER),
                _KEY_TEMPLATES + _PASSWORD_TEMPLATES,
                True,
            ),
            (standalone, _NON_SECRET_TEMPLATES, False),
            (standalone, _NON_SECRET_TEMPLATES, False),
            (generate_assignment(_NON_SECRET_NAMES), _NON_SECRET_TEMPLATES, False),
            (generate_assignment(_SECRET_NAMES), _PLACEHOLDER_TEMPLATES, False),
        )
    )
    formatters = {
        name: _RandomStringFormatter(alphabet, rng)
        for name, alphabet in _ALPHABETS.items()
    }
    value = rng.choice(value_templates).format_map(formatters)
    start = context.index(_VALUE_MARKER)
    return context.replace(_VALUE_MARKER, value), (
        [(start, start + len(value))] if is_secret else []
    )
