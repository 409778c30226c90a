"""Generate synthetic training data for PII detection when no annotations are available.

Fake names, addresses, numbers and keys are inserted into corpus passages, each after a context cue
and often repeated without one. Non-PII values are inserted the same way as hard negatives. All
values are random, so a model can only learn from word shape, context and repeated mentions.
"""

from __future__ import annotations

import random
import string

from reelmood.llm.pii_patterns import Span

WORDS_PER_PASSAGE = 50
# Repeat counts to sample. High counts teach that one mention with a cue outweighs many without.
STANDALONE_REPEAT_COUNTS = (0, 0, 0, 1, 2, 4, 12)

# Template placeholders for a random character; ^ is a capitalized word and ~ a lowercase word.
ALPHABETS = {
    "#": string.digits,
    "&": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Entries are (kind, context phrases, value formats). {} marks the value; | separates alternatives.
MENTION_TEMPLATES = [
    (
        "name",
        "Mr. {}|Mr {}|Mrs. {}|Mrs {}|Ms. {}|Ms {}|Dr. {}|Dr {}|Prof. {}|Herr {}|Frau {}|Monsieur {}"
        "|Madame {}|Mme {}|señor {}|señora {}|Sra. {}",
        "^|^|^ ^|^ ^|^ ^|^ ^-^|^ ^ ^",
    ),
    (
        "name",
        "Dear {},|my name is {}|Name: {}|Author: {}|signed by {}|written by {}|patient {}"
        "|Regards, {}|Sincerely, {}|ich heiße {}|je m'appelle {}|me llamo {}",
        "^|^ ^|^ ^|^ ^|^ ^-^|^ ^ ^",
    ),
    (
        "address",
        "{}|lives at {}|Address: {}|send it to {}",
        "## ^ Street|### ^ Street|## ^ Road|### ^ Avenue|#### ^ Avenue|# ^ Lane|### ^ Drive"
        "|## Rue ^|Calle ^ ##|^ Straße ##",
    ),
    (
        "contact",
        "call {}|call me at {}|phone {}|phone: {}|phone number is {}|Tel. {}|Tel: {}|fax {}"
        "|mobile {}|Telefon {}|téléphone {}|teléfono {}",
        "###-####|###-###-####|###.###.####|### ### ####|0### #######|##########",
    ),
    (
        "contact",
        "{}|write to {}",
        "(###) ###-####|###-###-####|+## ### #######|~.~@~.com|~##@~.org",
    ),
    (
        "account",
        "account {}|account number {}|account no. {}|SSN {}|SSN: {}|passport {}|passport number {}"
        "|customer id {}|Konto {}|compte {}|cuenta {}",
        "########|#########|##########|###-##-####|&########|&&#######",
    ),
    (
        "account",
        "{}|{}|card {}|IBAN {}",
        "################|####-####-####-####|#### #### #### ####|&&####################"
        "|###-##-####",
    ),
    (
        "secret",
        'token = "{}"|token: {}|api_key={}|access_key = {}|secret = "{}"|password: {}'
        "|password is {}|Passwort: {}|contraseña: {}|Bearer {}",
        "|".join(
            [
                "%" * 32,
                "%" * 40,
                "*" * 12,
                "*" * 20,
                "*" * 36,
                "~_" + "*" * 24,
                "^##",
                "~#",
            ]
        ),
    ),
]

# Hard negatives: phrases and formats that resemble PII but are not.
NON_PII_PHRASES = (
    "{}|{}|{}.|the {}|in {}|at {}|to {}|by {}|is {}|number {}|version {}|page {}|commit {}"
    '|~: {}|~ = "{}"|^: {}|({})|{},'
)
NON_PII_FORMATS = (
    "^|^|^ ^|^ ^|^ ^ ^|^ ^ ^ ^ ^|^-^|&&&|&&& ^|~|#|##|###|####|#####|#######|########|#.#|##.##"
    "|#.##.#|####-##-##|####-####|## ^ ####|^ ##|## ## ## ##|#### ####|#############|~##|~.com|"
) + "|".join(["%" * 8, "%" * 40, "*" * 12])

Piece = tuple[str, str | None]


def invent_example(text: str, seed: int) -> tuple[str, list[Span]]:
    """Return a random passage of ``text`` (filler if empty) with injected PII, and its spans."""
    rng = random.Random(seed)
    words = (
        text.split(" ")
        if text
        else _fill_template("^ ~ ~ ~, ~ ~ ~ ~. " * 4, rng).split()
    )
    start = rng.randrange(max(len(words) - WORDS_PER_PASSAGE, 0) + 1)
    phrases: list[list[Piece]] = [
        [(word, None)] for word in words[start : start + WORDS_PER_PASSAGE]
    ]
    for template in (
        rng.sample(MENTION_TEMPLATES, 2)
        + [(None, NON_PII_PHRASES, NON_PII_FORMATS)] * 3
    ):
        for phrase in _generate_mentions(*template, rng):
            phrases.insert(rng.randint(0, len(phrases)), phrase)

    passage, spans = "", []
    for phrase in phrases:
        for piece, kind in phrase:
            spans += (
                [Span(kind, len(passage), len(passage) + len(piece))] if kind else []
            )
            passage += piece
        passage += " "
    return passage, spans


def _generate_mentions(
    kind: str | None, phrases: str, formats: str, rng: random.Random
) -> list[list[Piece]]:
    """Generate one value in a context phrase, plus standalone repeats that may be partial names."""
    value = _fill_template(rng.choice(formats.split("|")), rng)
    prefix, suffix = _fill_template(rng.choice(phrases.split("|")), rng).split("{}")
    prefix = rng.choice([prefix, prefix[:1].upper() + prefix[1:]])
    variants = (
        [value, value.upper(), *value.split() * 2]
        if kind in ("name", None)
        else [value]
    )
    repeats = rng.choices(variants, k=rng.choice(STANDALONE_REPEAT_COUNTS))
    return [
        [(prefix, None), (value, kind), (suffix, None)],
        *([(repeat, kind)] for repeat in repeats),
    ]


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        letters = ("bdfghklmnprstvwz", "aeiou") * 5
        return "".join(map(rng.choice, letters[: rng.randint(3, 9)]))

    def expand_placeholder(char: str) -> str:
        if char in "^~":
            return generate_word().capitalize() if char == "^" else generate_word()
        return rng.choice(ALPHABETS[char]) if char in ALPHABETS else char

    return "".join(map(expand_placeholder, template))
