"""Generate a small labelled dataset for training the PII tagger.

All names, numbers, addresses and keys are synthetic: hand-written templates are filled with random
values. Most words are random syllables, which forces the model to rely on word shape and cue words.
"""

import random
import re
from collections.abc import Callable
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SENTENCE_TEMPLATES = """
Please write to {email} if anything is unclear.
Contact: {email}, tel. {phone}
Call me on {phone} after lunch.
Our number is {phone} and the office is at {address}.
Phone: {phone} Fax: {phone}
Telefon {phone}, E-Mail {email}
Appelez le {phone} ou écrivez à {email}.
Llame al {phone} o escriba a {email}.
The request came from {ip} at {time}.
Login from {ip} failed {number} times.
Paid with card {card} on {date}.
Card number: {card}, total {price}
My social security number is {ssn}.
SSN {ssn} was issued in {year}.
Transfer {price} to IBAN {iban} by {date}.
Bitte auf das Konto {iban} überweisen.
{title} {name} signed the form on {date}.
We thank {title} {name} and {title} {name} for their help.
{title} {name} lives at {address}, near the station.
The patient of {title} {name} was seen at {time}.
Ask {title} {name} about chapter {number}.
Hello, my name is {name} and I am new here.
Dear {name}, your order {code} has shipped.
Herr {name} wohnt in der {address}.
Das Schreiben von Frau {name} kam am {date}.
Monsieur {name} habite au {address}.
Merci à Madame {name} pour son aide.
El señor {name} vive en la {address}.
La señora {name} llegó el {date}.
Ship it to {address} before {date}.
{words} {email} {words}
{words} {phone} {words}
{words} {ip} {words}
{words} {card} {words}
{words} {ssn} {words}
{words} {iban} {words}
{words} {address} {words}
Released under the {Word} {Word} {Word} License, version {version}.
Version {version} of {Word} came out on {date}.
Copyright (c) {year} {Word} {Word}. All rights reserved.
Between {year}-{year} the price rose from {price} to {price}.
The checksum is "{code}" and the id = {code}.
See pages {number}-{number}, table {number} and https://{word}.example.org/{word}/{number}.
In {year} the {Word} {Word} Company had {number} {number} {number} entries.
The name of the street is not known, and the road is closed.
{Word} is in {Word}, and {Word} is {Word} {Word}.
{number} {Word} {words} {number} {words}
{digit} {digit} {digit} {number} {digit} {digit} {digit} {digit} {number} {number}
{words} {code} {words}
{heading}
{words} {heading} {words}
""".strip().splitlines()

# Honorifics look like short sentences, so these contrastive templates are heavily oversampled.
_CONTRASTIVE_TEMPLATES = [
    "{words} {title} {name} {plain} {words}",
    "{title} {name} {plain} {words}",
    "{plain} {plain} {title} {name}, {words}",
    "{words} {Short}. {Word} {plain} {words}",
    "{words} {Short}. {Word} {Word} {plain} {Short} {Word} {words}",
    "{Short}. {Word} {plain} {words}. {Short}. {Word}, {plain}",
    "{Short}. {Word} {Word} {plain}. {Short}. {Word}. {Word} {plain}",
    "{Short}. {Word} {Word} {plain} {plain}",
    "{Word}. {Word} {Word} {plain} {plain}",
    "{Short}. {Short} {Word} {plain} {plain}",
    "{words} {words} {words}",
]

# Credentials look like any other identifier, so each template is also sampled with a non-secret
# key name as a negative example.
_CONFIG_TEMPLATES = [
    '{words} {cue} = "{secret}" {words}',
    '{cue} = "{secret}"{ending} {words}',
    "{cue} = '{secret}'",
    '"{cue}": "{secret}"{ending}',
    "{cue}: {secret} {words}",
    "export {cue}={secret}",
    "Authorization: {scheme} {secret}",
]
_NON_SECRET_SUBSTITUTIONS = {
    "{cue}": "{label}",
    "{scheme}": "{label}",
    "{secret}": "{code}",
}

# In exported records, values of these kinds appear side by side, separated only by a space.
_RECORD_KINDS = ("phone", "phone", "card", "card", "ip", "ssn", "email")

# Format placeholders: 9 is any digit, A is any uppercase letter and # is a number from 1 to 255.
_PII_FORMATS = {
    "email": (
        "{word}@{word}.com",
        "{word}.{word}@{word}.example.org",
        "{word}_99@{word}9.net",
        "{word} [at] {word} [dot] com",
        "{word}(at){word}.org",
    ),
    "ip": ("#.#.#.#",),
    "card": (
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "099 99999999",
        "09 99 99 99 99",
    ),
    "name": ("{Word} {Word}", "{Word} {Word}", "{Word}", "{Word} {Word}-{Word}"),
    "address": (
        "# {Word} Street",
        "9999 {Word} Avenue",
        "# {Word} {Word} Road",
        "# {Word} Lane",
        "# {Word} Drive",
        "# {Word} Boulevard",
        "{Word} Straße #",
        "# rue {Word}",
        "Calle {Word} #",
    ),
    "ssn": ("999-99-9999",),
    "iban": (
        "AA99 9999 9999 9999 9999 99",
        "AA99 AAAA 9999 9999 9999 99",
        "AA" + "9" * 20,
    ),
    "secret": ("{code}", "{code}", "{code}", "{word}_{code}", "{code}-{code}"),
}
_NON_PII_FORMATS = {
    "number": ("9", "99", "999", "9,999", "99999", "9999999", "9.99", "99%"),
    "title": ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Mr", "Mrs", "Dr", "Mme", "Sra."),
    "heading": tuple(" ".join(["{Word}"] * n_words) for n_words in (3, 6, 12, 25)),
    "digit": ("9",),
    "year": ("2009", "2019", "1899"),
    "date": ("2019-09-19", "9/19/2009", "19.09.2019", "# {Word} 2019"),
    "time": ("19:29", "09:39:49"),
    "price": ("$99.99", "999 EUR", "9,999,999.99"),
    "version": ("9", "9.9", "9.99.9"),
    "cue": (
        "token",
        "TOKEN",
        "access_token",
        "api_key",
        "KEY",
        "password",
        "Password",
        "secret",
    ),
    "scheme": ("Bearer",),
    "label": ("checksum", "commit", "id", "ID", "hash", "name", "{word}", "{Word}"),
}
_SYLLABLES = [
    a + b
    for a in ("", *"bdfghklmnprstvz", "ch", "st")
    for b in (*"aeiouéü", "en", "or")
]
_COMMON_WORDS = """
the of and to in is was a at on for with by from my our are it this that
de la le les et au der die das und von el en que
""".split()
_ENDINGS = [""] * 30 + [
    ",",
    ",",
    ".",
    ".",
    ".",
    "!!",
    "?",
    ":",
    " |",
    " -",
    "***",
    "###",
    "%",
    "&",
]


def generate_labelled_examples(
    spark: SparkSession, count: int = 5_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and ``spans`` (``kind``, ``start`` and ``end`` in code points)."""
    rng = random.Random(seed)
    rows = [_generate_example(rng) for _ in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _sample_template(rng: random.Random) -> str:
    config = rng.choice(_CONFIG_TEMPLATES)
    kinds = rng.choices(_RECORD_KINDS, k=rng.randint(2, 3))
    template_weights = {
        rng.choice(_SENTENCE_TEMPLATES): 34,
        rng.choice(_CONTRASTIVE_TEMPLATES): 40,
        " ".join(f"{{{kind}}}" for kind in kinds): 10,
        config: 10,
        re.sub(
            r"\{\w+\}",
            lambda slot: _NON_SECRET_SUBSTITUTIONS.get(slot[0], slot[0]),
            config,
        ): 6,
    }
    return rng.choices(list(template_weights), list(template_weights.values()))[0]


def _generate_example(rng: random.Random) -> dict:
    sentence = _sample_template(rng)
    template = rng.choice(["{}", "{}", "{{words}} {}", "{} {{words}}"]).format(sentence)
    text, spans = "", []
    for index, part in enumerate(re.split(r"\{(\w+)\}", template)):
        value = _generate_slot_value(rng, part) if index % 2 else part
        if index % 2 and part in _PII_FORMATS:
            spans.append(
                {"kind": part, "start": len(text), "end": len(text) + len(value)}
            )
        text += value
    return {"text": text, "spans": spans}


def _generate_slot_value(rng: random.Random, slot: str) -> str:
    if slot == "words":
        return " ".join(_generate_filler_word(rng) for _ in range(rng.randint(1, 8)))
    if slot in ("word", "Word"):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return word if slot == "word" else word.title()
    if slot == "plain":
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        return rng.choice([word, word, rng.choice(_COMMON_WORDS)])
    if slot == "Short":
        letters = "".join(rng.choices(ascii_uppercase, k=rng.randint(2, 4)))
        return rng.choice([letters, letters, rng.choice(_COMMON_WORDS)]).title()
    if slot == "code":
        hex_code = f"{rng.getrandbits(rng.choice([32, 64, 160])):x}"
        alphanumeric_code = "".join(
            rng.choices(ascii_letters + digits, k=rng.randint(12, 32))
        )
        return rng.choice([hex_code, hex_code, hex_code.upper(), alphanumeric_code])
    if slot == "ending":
        return rng.choice(_ENDINGS)
    generators: dict[str, Callable[[], str]] = {
        "9": lambda: rng.choice(digits),
        "A": lambda: rng.choice(ascii_uppercase),
        "#": lambda: str(rng.randint(1, rng.choice([9, 99, 255]))),
    }
    return re.sub(
        r"\{(\w+)\}|[9#]|A(?![a-z])",
        lambda match: (
            _generate_slot_value(rng, match[1]) if match[1] else generators[match[0]]()
        ),
        rng.choice((_PII_FORMATS | _NON_PII_FORMATS)[slot]),
    )


def _generate_filler_word(rng: random.Random) -> str:
    word = _generate_slot_value(rng, "plain")
    return rng.choice([word] * 7 + [word.title()] * 2 + [word.upper()]) + rng.choice(
        _ENDINGS
    )
