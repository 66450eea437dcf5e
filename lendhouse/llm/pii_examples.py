"""Synthetic labelled sentences for training the PII tagger. All names and numbers are randomly generated.

In a format string, `#` is a digit, `^` an uppercase letter, `~` a hex digit and `*` an alphanumeric character.
A name in braces is a key of _FIELD_GENERATORS. To train the tagger on a new format or context cue, add it here.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from random import Random
from typing import NamedTuple

from lendhouse.llm.pii_patterns import Span

TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
SECRET_WORDS = ("password", "passwd", "secret", "token", "key", "apikey", "bearer")
STREETS = ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard", "St", "Rd", "Ave")

_MONTHS = "January February March April May June July August September October November December".split()
_COMMON_WORDS = "the of and to in is was for on at with by it that from a my name de la que en und der die le".split()
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
}
_PLACEHOLDER_ALPHABETS["*"] = string.ascii_letters + string.digits


class Template(NamedTuple):
    """Value formats for one PII kind or for non-PII look-alikes. `settings` are contexts, with `{}` marking the value."""

    kind: str | None
    formats: tuple[str, ...]
    settings: tuple[str, ...] = ("{}",)


_DATES = ("{year}-{two}-{two}", "{two}/{two}/{year}", "{two}.{two}.{year}")
_DATES += ("{day} {Month} {year}", "{Month} {day}, {year}")
_IBANS = ("^^## #### #### #### #### ##", "^^" + "#" * 20, "^^## ^^^^ #### #### #### ##")
_PHONES = (
    "+# (###) ###-####",
    "+## ### #######",
    "+## # ## ## ## ##",
    "+###########",
    "+#-###-###-####",
)
_QUANTITIES = (
    "$###.##",
    "#,###,###",
    "##%",
    "##:##",
    "##:##:##",
    "#.######",
    "##-##",
    "#/#",
    "#th",
    "^#",
    "[##]",
)
_SERIES = (
    "## ## ### #",
    "{year} {year} {year}",
    "### #### ##",
    "9##.{octet}.3##.{octet}",
    "978-#-###-#####-#",
)
_KEYS = ("~" * 32, "~" * 40, "~" * 64, "*" * 19 + "#", "*" * 35 + "#")
_PASSPHRASES = ("{word}{word}", "{word}{Word}", "{Word}{word}")
_LONG_NAMES = (
    "{Word} {Word} {Word}",
    "{Word} {Word} {Word}",
    "{Word} {Word} {Word} {Word}",
    "{Word}-{Word} {Word}",
)
_ASSIGNMENTS = (
    '{secret} = "{}"',
    "{secret}={}",
    "{secret}: {}",
    "{word}_{secret} = '{}'",
    '"{secret}": "{}"',
)

TEMPLATES = (
    Template(
        "mailbox",
        (
            "{word}@{word}.{tld}",
            "{word}.##@{word}#.{word}.{tld}",
            "{word}.{word}@{word}.{tld}",
        ),
    ),
    Template(
        "mailbox",
        (
            "{word} [at] {word} [dot] {tld}",
            "{word}(at){word}.{tld}",
            "{word} at {word} dot {tld}",
        ),
    ),
    Template(
        "host",
        (
            "{octet}.{octet}.{octet}.{octet}",
            "2001:" + "~~~~:" * 6 + "~~~~",
            "fe80::~~~~:~~~~:~~~~",
        ),
    ),
    Template(
        "account",
        ("#" * 16, "#" * 16, "#" * 15, "#### #### #### ####", "####-####-####-####"),
    ),
    Template("account", _IBANS, ("{}", "IBAN {}")),
    Template("telephone", _PHONES),
    Template(
        "telephone",
        ("(###) ###-####", "###-###-####", "###.###.####"),
        ("{}", "call {}", "Phone: {}"),
    ),
    Template(
        "telephone",
        ("0### #######", "0# ## ## ## ##", "0## #### ####"),
        ("call {}", "Tel. {}", "phone {}"),
    ),
    Template("identity", ("###-##-####",), ("{}", "SSN {}", "SSN: {}")),
    Template(
        "identity",
        ("^########", "#########"),
        ("passport {}", "passport number {}", "SSN: {}"),
    ),
    Template("secret", _KEYS, (*_ASSIGNMENTS, "Bearer {}")),
    Template("secret", (*_KEYS, "{word}##", "{Word}####", "*********#"), _ASSIGNMENTS),
    Template(
        "secret",
        _PASSPHRASES,
        ('{secret} = "{}"', "{secret} = {}", "{secret}={}", '"{secret}": "{}"'),
    ),
    Template("secret", ("AKIA" + "^^^#" * 4, "ghp_#" + "*" * 35, "sk-#" + "*" * 31)),
    Template(
        "person",
        ("{Word}", "{Word} {Word}", "{Word} {Word}-{Word}"),
        ("{title}. {}", "{title} {}"),
    ),
    Template(
        "person",
        ("{Word} {Word}", "{Word} ^. {Word}"),
        ("my name is {}", "Name: {}", "Dear {},", "{title}. {}"),
    ),
    Template(
        "person",
        _LONG_NAMES,
        ("{title}. {}", "{title} {}", "my name is {}", "Dear {},"),
    ),
    Template("address", ("{small} {Word} {Street}", "{small} {Word} {Word} {Street}")),
    Template(
        "address",
        (
            "{small} {Word} {Street}, {Word}, ^^ #####",
            "{small} rue {Word}",
            "{small} {Word} {Street}",
        ),
    ),
    Template(
        "birthdate", _DATES, ("born {}", "born on {}", "DOB: {}", "date of birth: {}")
    ),
    Template(None, _DATES, ("{}", "on {}", "updated {}", "date: {}")),
    Template(
        None,
        (
            "#",
            "##",
            "###",
            "{year}",
            "#####",
            "######",
            "########",
            "{year}-{year}",
            "{small} {Word}",
        ),
    ),
    Template(
        None,
        ("#.#", "#.##.#", "#"),
        ("{}", "version {}.", "{Word} {Word}, Version {}.", "^^ ^^-^^ {}.", "v{}"),
    ),
    Template(
        None,
        ("{small} {Word} {Word}", "{small} {Word} {Word} {Word}"),
        ("{}", "{Word} {}"),
    ),
    Template(
        None,
        ("{small} {Word} {Word}", "{small} {word} {Word}", "{Word} {Word} {small}"),
    ),
    Template(
        None,
        (
            "{word}# {word}### {word}#####",
            "{word}##_##",
            "^####",
            "{word} {word} {word} {word} {word} #",
        ),
    ),
    Template(
        None,
        ("#" * 9, "^" + "#" * 8, "~" * 64, "~" * 40),
        ("{word} {}", "{Word} {}", "{word}###: {}"),
    ),
    Template(
        None,
        (
            "a### b###",
            "c### d### e### f###",
            "a#### b### c### d##",
            "e### f### a### b### c###",
        ),
    ),
    Template(None, _QUANTITIES),
    Template(None, _SERIES),
    Template(
        None,
        ("~" * 40, "~" * 32, "~" * 7, "{word}##", "#" * 10),
        ("{}", "commit {}", "id = {}", 'hash: "{}"'),
    ),
    Template(
        None,
        ("{secret}", "{title}", "Dear", "name", "dot", "@{word}"),
        ("{} {word}", "{} {word}. {Word}"),
    ),
    Template(
        None,
        (
            "{Word} {Word}",
            "{Word} {Word} {Word}",
            "Dear. {Word}",
            "{secret} = {word}({word})",
        ),
    ),
)

_FIELD_GENERATORS: dict[str, Callable[[Random], object]] = {
    "word": lambda rng: "".join(
        rng.choices("aeioubcdfghlmnprstvé", k=rng.randint(2, 10))
    ),
    "Word": lambda rng: _FIELD_GENERATORS["word"](rng).capitalize(),
    "tld": lambda rng: rng.choice(("com", "org", "net", "de", "fr", "es", "edu")),
    "octet": lambda rng: rng.randint(0, 255),
    "small": lambda rng: rng.randint(1, 10 ** rng.randint(1, 4) - 1),
    "year": lambda rng: rng.randint(1930, 2030),
    "day": lambda rng: rng.randint(1, 28),
    "two": lambda rng: f"{rng.randint(1, 12):02d}",
    "Month": lambda rng: rng.choice(_MONTHS),
    "Street": lambda rng: rng.choice(STREETS),
    "title": lambda rng: rng.choice(TITLES),
    "secret": lambda rng: rng.choice(SECRET_WORDS),
}


def generate_labelled_sentences(
    count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield (text, PII spans) pairs. Each text contains one or two template instances surrounded by filler words."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = _generate_filler(rng), []
        for template in rng.choices(TEMPLATES, k=rng.randint(1, 2)):
            prefix, suffix = rng.choice(template.settings).split("{}")
            text += _fill_pattern(prefix, rng)
            value = _fill_pattern(rng.choice(template.formats), rng)
            if template.kind:
                spans.append(Span(template.kind, len(text), len(text) + len(value)))
            text += (
                value
                + _fill_pattern(suffix, rng)
                + rng.choice((" ", " ", " ", ". ", ", ", "\n", "!! ", "%% "))
            )
            text += _generate_filler(rng)
        yield text, spans


def _fill_pattern(pattern: str, rng: Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        return (
            str(_FIELD_GENERATORS[match[1]](rng))
            if match[1]
            else rng.choice(_PLACEHOLDER_ALPHABETS[match[0]])
        )

    return re.sub(r"\{(\w+)\}|[#^~*]", replace_placeholder, pattern)


def _generate_filler(rng: Random) -> str:
    patterns = (
        "{word} ",
        "{word} ",
        "{word}, ",
        "{word}. {Word} ",
        "{word}.\n",
        "{Word} {word} ",
        "| ",
    )
    words = (
        rng.choice((f"{rng.choice(_COMMON_WORDS)} ", rng.choice(patterns)))
        for _ in range(rng.randint(0, 3))
    )
    return _fill_pattern("".join(words), rng)
