"""Synthetic training examples for detecting personal data (PII) in an unlabelled corpus.

Fake mentions are injected between lines of real text, both with a context cue and repeated without one, as in real
documents. Similar-looking hard negatives, such as dates, versions and commit hashes, reduce false positives. Every
name, number and key here is randomly generated.
"""

import re
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from chaintally.llm.patterns import Span, luhn_sum

# Templates that introduce a mention, keyed by the fields that may be repeated without a cue.
INTRO_TEMPLATES = {
    ("name", "first", "last"): (
        "My name is {name}.",
        "Name: {name}",
        "Dear {name},",
        "Signed by {name}.",
        "Regards, {name}",
        "Sincerely, {name}",
        "Please contact {name} today.",
        "Dr. {name} agreed.",
        "Mr. {name} said so.",
        "Ask Ms {name}.",
        "Prof. {name} wrote it.",
        "Ich heiße {name}.",
        "Mein Name ist {name}.",
        "Viele Grüße, {name}",
        "Je m'appelle {name}.",
        "Mon nom est {name}.",
        "Cordialement, {name}",
        "Me llamo {name}.",
        "Mi nombre es {name}.",
        "Saludos, {name}",
        "Write to {email} for more.",
        "{email}",
    ),
    ("last",): (
        "Mr. {last} left.",
        "We met Mrs. {last} there.",
        "Dr {last} knows.",
        "Ms. {last}, our host",
        "Herr {last} kam.",
        "mit Frau {last}",
        "Monsieur {last} est là.",
        "chez Madame {last}",
        "Mme {last} arrive.",
        "el señor {last} vino",
        "la señora {last}",
        "Sra. {last}",
    ),
    ("first",): (
        "Dear {first},",
        "My name is {first} and I agree.",
        "Regards, {first}",
        "Me llamo {first}.",
    ),
    ("key",): (
        'token = "{key}"',
        "api_key={key}",
        '"secret": "{key}"',
        "Authorization: Bearer {key}",
        "The key is {key}.",
        "apikey: {key}",
        "secret_key = '{key}'",
        "access_token={key}",
        "password={key}",
    ),
    ("password",): (
        "password: {password}",
        "My password is {password}.",
        "passwd={password}",
        'password = "{password}"',
        "Passwort: {password}",
        "mot de passe : {password}",
        "contraseña: {password}",
    ),
    ("prefixed_key",): (
        "{prefixed_key}",
        "It uses {prefixed_key} now.",
        "key = {prefixed_key}",
    ),
    ("local",): (
        "Phone: {local}",
        "Call {local} now.",
        "Call me at {local}.",
        "Tel. {local}",
        "mobile {local}",
        "Fax: {local}",
        "Telefon: {local}",
        "Téléphone : {local}",
        "Teléfono: {local}",
        "{phone}",
    ),
    ("ssn",): ("SSN: {ssn}", "My social security number is {ssn}.", "{ssn}"),
    (): ("{card}", "from {ip}", "{handle}"),
}

# Templates for repeating a field without a cue.
REPEAT_TEMPLATES = (
    "{}",
    "{} was there.",
    "Then {} came up again.",
    "It was {}.",
    "as for {}, who knows",
    "({})",
)

# Templates without personal data, followed by those of their fields that are also repeated.
NEGATIVE_TEMPLATES = (
    "It was {date}.",
    "{date}",
    "version {version}",
    "Version {version}.",
    "Order {number} has shipped.",
    "{number}",
    "{number} {number}",
    "It costs {number}.{small}.",
    "commit {digest}",
    "Copyright {year} {word} {other}",
    "from {year}-{year}",
    "{word} {small}",
    "{word} {other}, {small}. {word} again",
    "The name of the {word} is old.",
    "The name is unknown.",
    "a key part of {word}",
    "The key is under the mat.",
    "The secret of {word} is out.",
    "a token of thanks",
    "Call it {word}.",
    "{long_number}",
    "Please contact us. {word}",
    "The password is wrong.",
    "Reset your password. {word} can wait.",
    "mobile {word}",
    "The phone rang {small} times.",
    "Dear reader, {word} is here.",
    "It took {small} ms to load.",
    "signed in {year}",
    "{number}.{number}.{small}.{small}",
    "{small} {word} {other} and {word} {other}",
    "le nom de la {word}",
    "model {variable}",
    "{variable} = {identifier}({variable}, {small})",
    "{year} {identifier}",
    "{acronym} {acronym}",
    "[{small}, {number}, {small}]",
    "{small} - {number} / {small}",
    "key = {identifier}",
    "key={small}",
    "name: {acronym}",
    "{short_code} = {variable}",
    '"{short_code}": {short_code}',
    "{short_code}.{short_code}",
    "{acronym}: {short_code}",
)
REPEATED_NEGATIVE_FIELDS = (
    "word",
    "other",
    "variable",
    "identifier",
    "acronym",
    "short_code",
    "number",
    "year",
    "version",
)

# Cue words usually don't signal personal data. Negative examples combine a cue, a suffix and a non-PII field.
NEGATIVE_CUES = "name contact signed key token secret password call phone mobile security nom nombre"
NEGATIVE_CUE_SUFFIXES = (
    ". ",
    ".\n",
    "\n\n",
    ")\n  ",
    "). ",
    '". ',
    "; ",
    ", ",
    " of ",
    " in ",
    " and ",
    " for the ",
    " is not ",
    ", then ",
    '" ',
    "(",
    ".",
    "] = ",
    " was ",
)

# Maps each PII field to its span kind.
_KINDS = {
    **dict.fromkeys(("name", "first", "last"), "person"),
    **dict.fromkeys(("key", "password", "prefixed_key"), "secret"),
    **dict.fromkeys(("email", "handle"), "email"),
    **dict.fromkeys(("phone", "local"), "phone"),
    **{kind: kind for kind in ("ssn", "card", "ip")},
}


def generate_synthetic_examples(
    background_texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` texts with their spans, each mixing synthetic sentences with a few background lines."""
    rng = Random(seed)
    lines = [
        line
        for text in background_texts
        for line in text.splitlines()
        if _is_safe_background(line)
    ] or ["and so on"]
    for _ in range(count):
        negative_cues = [
            rng.choice(NEGATIVE_CUES.split()) + rng.choice(NEGATIVE_CUE_SUFFIXES)
            for _ in range(2)
        ]
        negative_fields = rng.choices(REPEATED_NEGATIVE_FIELDS, k=len(negative_cues))
        templates = [
            f"{cue}{{{field}}}" for cue, field in zip(negative_cues, negative_fields)
        ] + rng.choices(NEGATIVE_TEMPLATES, k=3)
        repeated_fields = negative_fields * rng.choice((0, 1, 2, 6))
        for fields, intro_templates in rng.sample(list(INTRO_TEMPLATES.items()), 3):
            templates.append(rng.choice(intro_templates))
            repeated_fields += rng.choices(
                fields, k=rng.choice((0, 0, 0, 1, 2, 3, 8)) if fields else 0
            )
        templates += [
            rng.choice(REPEAT_TEMPLATES).format(f"{{{field}}}")
            for field in repeated_fields
        ]
        rng.shuffle(templates)
        yield _fill_templates(templates, _generate_fake_fields(rng), lines, rng)


def _is_safe_background(line: str) -> bool:
    """Return whether a line is usable as background text. A real credential would be mislabelled as a negative."""
    return 0 < len(line) <= 2000 and not re.search(r"\b(?=\w*[0-9])\w{16}", line)


def _fill_templates(
    templates: list[str],
    values: dict[str, str],
    background_lines: list[str],
    rng: Random,
) -> tuple[str, list[Span]]:
    text, spans = "", []
    for template in templates:
        for literal, field in re.findall(r"([^{]*)(?:{(\w+)})?", template):
            text += literal
            if field in _KINDS:
                spans.append(
                    Span(_KINDS[field], len(text), len(text) + len(values[field]))
                )
            text += values.get(field, "")
        text += rng.choice("  \n")
        if rng.random() < 0.5:
            text += rng.choice(background_lines) + rng.choice(" \n")
    return text, spans


def _generate_fake_fields(rng: Random) -> dict[str, str]:
    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def random_word() -> str:
        return random_string(ascii_lowercase, rng.randint(3, 10)).title()

    first_name = random_word()
    last_name = random_word()
    hex_digits = digits + "abcdef"
    local_phone = rng.choice(
        ("{}-{}-{}", "({}) {}-{}", "{} {} {}", "{}.{}.{}", "0{} {}{}")
    )
    local_phone = local_phone.format(
        random_string(digits, 3), random_string(digits, 3), random_string(digits, 4)
    )
    card_prefix = "4" + random_string(digits, 14)
    small_number = str(rng.randrange(100))
    return {
        "first": first_name,
        "last": last_name,
        "name": f"{first_name} {last_name}",
        "email": f"{first_name}.{last_name}@example.org".lower(),
        "handle": f"{random_word()}.{random_string(digits, 2)}@mail.example.com".lower(),
        "key": random_string(
            rng.choice((hex_digits, ascii_letters + digits)),
            rng.choice((16, 18, 24, 32, 40, 64)),
        ),
        "prefixed_key": rng.choice(
            (
                "AKIA" + random_string(ascii_uppercase + digits, 16),
                "ghp_" + random_string(ascii_letters + digits, 36),
            )
        ),
        "password": rng.choice((str.lower, str.title))(random_word().ljust(6, "x"))
        + random_string(digits, rng.randint(1, 4)),
        "local": local_phone,
        "phone": f"+{rng.randint(1, 49)} {local_phone}",
        "ssn": f"{random_string(digits, 3)}-{random_string(digits, 2)}-{random_string(digits, 4)}",
        "card": card_prefix + str(-luhn_sum(card_prefix + "0") % 10),
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "date": rng.choice(("{}-{:02}-{:02}", "{2}.{1}.{0}", "{1}/{2}/{0}")).format(
            rng.randint(1900, 2100), rng.randint(1, 12), rng.randint(1, 28)
        ),
        "version": ".".join(str(rng.randrange(20)) for _ in range(rng.randint(2, 3))),
        "number": str(rng.randrange(300, 10 ** rng.randint(3, 7))),
        "long_number": random_string(digits, rng.choice((9, 10, 11, 20, 24))),
        "small": small_number,
        "year": str(rng.randint(1900, 2100)),
        "digest": random_string(hex_digits, rng.choice((7, 12, 40))),
        "variable": rng.choice((str.lower, str.upper))(
            rng.choice((random_word(), f"{random_word()}_{random_word()}"))
        )
        + small_number,
        "identifier": random_word()
        + rng.choice((random_word(), random_string(ascii_uppercase, 2))),
        "short_code": "".join(
            rng.sample(
                [*small_number, *random_string(ascii_letters, 4)], rng.randint(2, 5)
            )
        ),
        "acronym": random_word().upper(),
        "word": random_word(),
        "other": random_word(),
    }
