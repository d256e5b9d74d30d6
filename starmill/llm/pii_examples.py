"""Weak supervision for training the PII tagger on unannotated corpora.

Synthetic names and numbers are injected into real lines. Each appears once with a context cue and
is then repeated without one, alongside negatives that are repeated but never cued. Only the skip
edges between repeated tokens distinguish the two, so the tagger learns to rely on those edges.
"""

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple


class AnnotatedExample(NamedTuple):
    """A text and all of its PII spans as (kind, start, end), with offsets in code points."""

    text: str
    spans: list[tuple[str, int, int]]


# Per topic: templates that introduce PII with a cue, and templates for uncued repeat mentions.
_PII_TEMPLATES = {
    "person": (
        "Mr. {last}|Mr {last}|Mrs. {last}|Mrs {first} {last}|Ms. {last}|Ms {last}|Dr. {last}|"
        "Dr {last}|Mr. {first} {last}|Ms. {first} {last}|Dr. {first} {last}|Prof. {first} {last}|"
        "My name is {first} {last}.|my name is {first}|Name: {first} {last}|Dear {first},|"
        "Dear {first} {last},|Regards, {first} {last}|Sincerely, {first} {last}|"
        "written by {first} {last}|signed by {first} {last}|Contact: {first} {last}|"
        "contact {first} {last} at|Herr {last}|Frau {first} {last}|Mein Name ist {first} {last}.|"
        "Monsieur {last}|Madame {first} {last}|Je m'appelle {first} {last}.|Sr. {last}|"
        "Sra. {last}|señor {last}|señora {first} {last}|Me llamo {first} {last}.|"
        "{email}|write to {email}|Email: {email}|{first} {last} <{email}>|({email})",
        "{last}|{first}|{first} {last}",
    ),
    "phone": (
        "Phone: {phone}|phone {phone}|Tel. {phone}|Tel: {phone}|call {phone}|call me at {phone}|"
        "call us on {phone}|phone number is {phone}|Mobile: {phone}|Fax: {phone}|"
        "Telefon: {phone}|téléphone: {phone}|teléfono: {phone}|{international}",
        "{phone}",
    ),
    "card": (
        "card {card}|Card: {card}|card number {card}|card number: {card}|Visa {card}|"
        "Mastercard {card}|Kreditkarte {card}|carte {card}|tarjeta {card}",
        "{card}|ending in {last_four}",
    ),
    "secret": (
        'token = "{secret}"|token: {secret}|token={secret}|password: {secret}|'
        'password = "{secret}"|password is {secret}|api_key = "{secret}"|api_key={secret}|'
        'secret = "{secret}"|secret: {secret}|Bearer {secret}',
        "{secret}",
    ),
}

# Templates that resemble the PII templates but contain no PII.
_HARD_NEGATIVE_TEMPLATES = (
    "in {last}|from {first} {last}|it is {last}|das ist {last}|made by {last}|at {last} station|"
    "my dear. {last}|that name. {last}|no contact. {last}|Contact Us|Dear Customer,|order {card}|"
    "invoice {phone}|commit {secret}|id: {secret}|in {last_four}|number {last_four}|Version 3.|"
    "call it {last}|card games|the phone. {last}|a secret of {last}|card of {last}|call 2 times"
).split("|")
# Cue words used in their everyday sense, to be followed by non-PII words.
_NON_PII_PHRASES = (
    "contact us|in contact with|my dear friend|the name of|name is not|call me|call us|a phone|"
    "the card|a token of|the secret of|a secret|your password and|password is not|the bearer of|"
    "written by the|signed by the|write to the|by email|as regards|mobile|a visa|number is"
).split("|")

_KIND_BY_PLACEHOLDER = {
    "first": "name",
    "last": "name",
    "email": "email",
    "phone": "phone",
    "international": "phone",
    "card": "card",
    "last_four": "card",
    "secret": "secret",
}
_PHONE_FORMATS = (
    "###-###-####",
    "### ### ####",
    "###.###.####",
    "0### #######",
    "0# ## ## ## ##",
)
_CARD_FORMATS = ("################", "#### #### #### ####", "####-####-####-####")
# Probabilities of adding an email address built from a common word, and of upper-casing a text.
_ROLE_ADDRESS_SHARE, _SHOUTED_SHARE = 0.3, 0.05
# Probabilities of lower-casing names and secrets, and of mapping them or a text to a caseless script.
_LOWER_CASE_SHARE, _CASELESS_SHARE = 0.25, 0.15
_TO_CASELESS = {
    ord(letter): 0x5D0 + i % 26 for i, letter in enumerate(string.ascii_letters)
}
# In these templates, only capitalisation distinguishes a name from a common word.
_NEEDS_CAPITALS = re.compile(
    "Dear|Regards|Sincerely| by |[Cc]ontact|Herr|Frau|señor|{email}"
)
_PLAIN_LINE = (
    "The report is here. Report to me at once. Es ist mein Buch. Je le lis. Me lo dio."
)


def generate_synthetic_examples(
    lines: Sequence[str], n_examples: int, seed: int
) -> list[AnnotatedExample]:
    """Generate `n_examples` examples, each from a subset of `lines`, which are assumed PII-free."""
    rng = random.Random(seed)
    return [
        _inject_pii(rng, "\n".join([*lines[i::n_examples], _PLAIN_LINE]))
        for i in range(n_examples)
    ]


def _inject_pii(rng: random.Random, base_text: str) -> AnnotatedExample:
    phrases = []
    for topic in ("person", rng.choice(list(_PII_TEMPLATES))):
        cue_templates, mention_templates = (
            templates.split("|") for templates in _PII_TEMPLATES[topic]
        )
        cue_template = rng.choice(cue_templates)
        positive, negative = (
            _augment_case(rng, _generate_fake_values(rng), cue_template)
            for _ in range(2)
        )
        cued_text = cue_template.format(**positive).lower()
        eligible_templates = [
            template
            for template in mention_templates
            if all(
                positive[key].lower() in cued_text
                for key in re.findall(r"{(\w+)}", template)
            )
        ]
        phrases.append(_fill_template(cue_template, positive, _KIND_BY_PLACEHOLDER))
        name_keys = () if "{email}" in cue_template else ("first", "last")
        lowercased = positive | {key: positive[key].lower() for key in name_keys}
        for template in rng.choices(eligible_templates, k=rng.choice((0, 0, 1, 2, 5))):
            use_lowercase = rng.random() < _LOWER_CASE_SHARE
            phrases.append(
                _fill_template(
                    template,
                    lowercased if use_lowercase else positive,
                    _KIND_BY_PLACEHOLDER,
                )
            )
        hard_negatives = rng.choices(_HARD_NEGATIVE_TEMPLATES, k=rng.randint(0, 1))
        for template in (
            *hard_negatives,
            *rng.choices(mention_templates, k=rng.randint(0, 3)),
        ):
            phrases.append(_fill_template(template, negative, {}))
    phrases.append([(rng.choice(_NON_PII_PHRASES), None)])
    if rng.random() < _ROLE_ADDRESS_SHARE:
        word = rng.choice(re.findall("[a-z]+", base_text) or ["sales"])
        address = [
            (f"{word}@{_generate_fake_values(rng)['last'].lower()}.example", "email")
        ]
        phrases += [
            address,
            [(word, None)],
            *[[(word.capitalize(), None)]] * rng.randint(1, 4),
        ]
    if rng.random() < _SHOUTED_SHARE:
        base_text = base_text.upper()
    elif rng.random() < _CASELESS_SHARE:
        base_text = base_text.translate(_TO_CASELESS)
    parts = [[(word, None)] for word in re.findall(r"\S+\s*", base_text + " ")]
    for phrase in phrases:
        separator = rng.choice((" ", " ", " ", ". ", ", ", "\n"))
        parts.insert(rng.randint(0, len(parts)), [*phrase, (separator, None)])
    text, spans = "", []
    for fragment, kind in (entry for part in parts for entry in part):
        if kind:
            spans.append((kind, len(text), len(text) + len(fragment)))
        text += fragment
    return AnnotatedExample(text, spans)


def _fill_template(
    template: str, values: dict[str, str], kinds: dict[str, str]
) -> list[tuple]:
    """Fill a template's placeholders and return its (fragment, PII kind or None) pairs."""
    return [
        (values[fragment], kinds.get(fragment)) if position % 2 else (fragment, None)
        for position, fragment in enumerate(re.split("[{}]", template))
    ]


def _generate_fake_values(rng: random.Random) -> dict[str, str]:
    def generate_name() -> str:
        syllables = (
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)
        )
        return "".join(syllables).capitalize()

    def generate_number(formats: Sequence[str]) -> str:
        return re.sub("#", lambda _: rng.choice(string.digits), rng.choice(formats))

    first = generate_name()
    last = generate_name()
    phone = generate_number(_PHONE_FORMATS)
    card = generate_number(_CARD_FORMATS)
    alphabet = rng.choice(("0123456789abcdef", string.ascii_letters + string.digits))
    return {
        "first": first,
        "last": last,
        "email": f"{first}{rng.choice('._')}{last}@{generate_name()}.example".lower(),
        "phone": phone,
        "international": f"+{rng.randint(1, 99)} {phone}",
        "card": card,
        "last_four": card[-4:],
        "secret": "".join(rng.choices(alphabet, k=rng.choice((8, 14, 30, 38)))) + "a1",
    }


def _augment_case(
    rng: random.Random, values: dict[str, str], template: str
) -> dict[str, str]:
    """Randomly use lower-case or caseless names and secrets, if the template still identifies them."""
    words = {
        "first": values["first"],
        "last": values["last"],
        "secret": _generate_fake_values(rng)["last"],
    }
    if "{email}" not in template and rng.random() < _CASELESS_SHARE:
        return values | {
            key: word.translate(_TO_CASELESS) for key, word in words.items()
        }
    if not _NEEDS_CAPITALS.search(template) and rng.random() < _LOWER_CASE_SHARE:
        return values | {key: word.lower() for key, word in words.items()}
    return values
