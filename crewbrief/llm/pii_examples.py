"""Generate annotated sentences for training the default PII model. All values are synthetic."""

import random
import re
from collections.abc import Iterator

from crewbrief.llm.pii_features import (
    COMMON_WORDS,
    DETERMINERS,
    GIVEN_NAMES,
    GREETINGS,
    NAME_PARTICLES,
    PERSON_VERBS,
    PLACE_WORDS,
    NON_PERSON_PREPOSITIONS,
    ROLES,
    STREET_ENDINGS,
    STREET_SUFFIXES,
    TERM_SUFFIXES,
    NON_PERSON_NOUNS,
    TITLES,
)
from crewbrief.llm.pii_patterns import extract_digits, passes_luhn

# Each template is (kind, prefixes, value formats). Alternatives are separated by ";" and placeholders are keys of
# _PLACEHOLDER_GENERATORS. Text after "~" in a format follows the value but is not part of its span.
_PII_TEMPLATES = (
    ("email", ";mail;Contact:", "<word>@<word>.com;<word>.##@<word>#.<word>.org"),
    (
        "email",
        ";mail",
        "<word> [at] <word> [dot] com;<word> (at) <word> (dot) org;<word>[at]<word>[dot]net",
    ),
    (
        "ip",
        ";host;from",
        "1##.##.#.1##;##.1##.##.##;2001:db8:<hex>:<hex>:0:0:<hex>:<hex>;2001:db8::<hex>:<hex>",
    ),
    (
        "card",
        ";card;Visa:",
        "4###############;5### #### #### ####;37## ###### #####;4###.####.####.####",
    ),
    (
        "phone",
        ";call;Tel.",
        "+1 (###) 555-####;+44 ## #### ####;+49 ### #######;+33#########",
    ),
    ("phone", ";call;Tel.;Phone:", "(###) 555-####;###-555-####;###.555.####"),
    (
        "phone",
        "call;Tel.;Phone:;fax",
        "555-####;0### #######;0#########;0## #### ####;0# ## ## ## ##",
    ),
    ("person", ";by;Dear", "<given> <Word>;<given> <Word>;<given> <given> <Word>"),
    ("person", "<title>;<title>.", "<Word>;<Word>;<given> <Word>"),
    (
        "person",
        ";<word>.;<word>.",
        "<Word> <Word>~ <verb>;<Word> <Word>~, <word>;<given> <Word>",
    ),
    ("person", "<word>,\n", "<Word> <Word>~\n;<Word> <Word>~ <word>"),
    ("person", "<word>;<verb>", "<Word> <Word>;<Word> <Word>;<given> <Word>"),
    ("person", "<Word>;<common>", "<given> <Word>"),
    ("person", ";;by;<greeting>;<common>", "<Word> <Word>"),
    (
        "person",
        ";;by;Name:;<greeting>;<title>.",
        "<Word> <Word>;<Word> <Word> <Word>;<Word> <initial>. <Word>",
    ),
    (
        "person",
        ";by;<greeting>",
        "<Word> <given>;<given> <initial>. <Word>;<given> <particle> <Word>",
    ),
    (
        "person",
        ";by;<greeting>",
        "<Word> <particle> <Word>;<Word> <particle> <particle> <Word>",
    ),
    (
        "person",
        "<greeting>;<greeting>;<title>.",
        "<Word>;<given>;<WORD> <WORD>;<initial>. <Word>",
    ),
    ("person", ";by;<verb>", "<given> <Term>;<Word> <initial>. <Term>"),
    ("person", "<greeting>;<title>;<title>.", "<Word> <Term>;<Term> <Word>"),
    ("person", "<role>", "<Word> <Word>;<Word> <Word>~ <verb>;<given> <Word>;<Word>"),
    ("person", ";by;<title>.", "<given> <place>;<Word> <initial>. <place>"),
    ("person", ";by;and", "<Word> <Word>;<Word> <Word>~ and <word>"),
    (
        "address",
        ";at;Address:",
        "<house> <Word> <street>;<house> <Word> <Word> <street>;<house> <Term> <street>",
    ),
    (
        "address",
        ";in;Address:",
        "<Word><strasse> <house>;<house> rue <Word>;## rue de la <Word>;Calle <Word> <house>",
    ),
    (
        "iban",
        ";IBAN;account",
        "DE00 #### #### #### #### ##;DE00##################;GB00 WEST #### #### #### ##",
    ),
    ("national_id", ";SSN;SSN:", "###-##-####"),
    (
        "birth_date",
        "born;born on;DOB:;date of birth:;geboren am;née le",
        "19##-0#-1#;1#/0#/19##;2#.0#.19##",
    ),
)
# Negative examples: numbers, dates, codes and names that are not PII.
_NON_PII_TEMPLATES = (
    (
        None,
        ";in;Page;$",
        "<house>;<house>;#####;#,###,###;#.#;## %;(19##);# ## ### #;## ## ## ## ## ##",
    ),
    (None, ";on;since", "20##-0#-1#;1#/0#/20##;2#.0#.20##;19##-20##;##:##:##"),
    (
        None,
        ";No.;Order;version",
        "#.#.#;9##.#.#.#;###-####;##########;################;#### #### #### ####",
    ),
    (
        None,
        ";ISBN;token =",
        "978-#-###-#####-#;<hex><hex><hex><hex><hex><hex>;<word>#;@ <word>",
    ),
    (
        None,
        ";the",
        "<house> <Word>;<house> <Word> <Word>;<Word> <house>;<given>;<title>",
    ),
    (
        None,
        ";the;by",
        "<Word> <thing>;<thing> <Word>;<Word> <Word> <thing>;<WORD> <thing>;<thing> <thing> <thing>",
    ),
    (
        None,
        ";<word>.",
        "<common> <Word>;<common> <common>;<Word> <common>;<Word>. <Word>;<initial>. <common>",
    ),
    (
        None,
        ";<word>.",
        "<shouting>;<stammer>;<Word> | <Word> | <Word>;<Word>, <Word>;<Particle> <word>",
    ),
    # Defined terms, products, places and headings.
    (
        None,
        "<determiner>;<preposition>;The;This",
        "<Word> <Word>;<Word> <Word>~ <verb>;<Word> <Word> <Word>",
    ),
    (
        None,
        ";by;<word>;<word>.;<verb>",
        "<Term> <Term>;<Term> <Word>;<Word> <Term>;<Term> <Term>~ <verb>",
    ),
    (
        None,
        ";<determiner>;<word>",
        '"<Word> <Word>";"<Term> <Word>";<Term> <Word> <Term>;<Word> <Word> <Term>',
    ),
    (
        None,
        ";<word>.",
        "<Term> <Word> <Word>;<Word> <Word> <Word> <Word> <Word>;<Term> <Term> <Term>",
    ),
    (
        None,
        ";by;<word>;<word>.;and",
        "<Word> <place>;<place> <Word>;<Word> <Word> <place>;<Word> <role>",
    ),
    (
        None,
        ";<word>;<verb>",
        '<Word> <common> <Term>;<Term> <common> <Word>;"<Word> <common> <Term> <thing>"',
    ),
    # Sentence-initial capitalisation does not indicate a name.
    (None, "<word>.", "<Word> <Word> <word>;\n<Word> <Word>.\n"),
)
_FUNCTION_WORDS = (
    "the of and to in a is for with at der die und de la le el en que".split()
)
_SYLLABLES = "an ber ca del en fi gor ha in jo ka lem mi nor o pe qui ra son ti ul ver wen".split()


def _random_word(draw: random.Random) -> str:
    return "".join(draw.choices(_SYLLABLES, k=draw.randint(2, 3)))


_PLACEHOLDER_GENERATORS = {
    "#": lambda draw: str(draw.randrange(10)),
    "<house>": lambda draw: str(int(10 ** draw.uniform(0, 3.6))),
    "<hex>": lambda draw: f"{draw.getrandbits(16):x}",
    "<word>": _random_word,
    "<Word>": lambda draw: _random_word(draw).capitalize(),
    "<Term>": lambda draw: _random_word(draw).capitalize()
    + draw.choice(_SYLLABLES)
    + draw.choice(TERM_SUFFIXES),
    "<determiner>": lambda draw: draw.choice(DETERMINERS),
    "<preposition>": lambda draw: draw.choice(NON_PERSON_PREPOSITIONS),
    "<WORD>": lambda draw: _random_word(draw).upper(),
    "<initial>": lambda draw: _random_word(draw)[0].upper(),
    "<shouting>": lambda draw: f"{_random_filler_text(draw)}{_random_filler_text(draw)}{_random_word(draw)}".upper(),
    "<stammer>": lambda draw: " ".join(
        [_random_word(draw).capitalize()] * draw.randint(2, 6)
    ),
    "<greeting>": lambda draw: draw.choice(GREETINGS),
    "<particle>": lambda draw: draw.choice(NAME_PARTICLES),
    "<Particle>": lambda draw: draw.choice(NAME_PARTICLES).capitalize(),
    "<common>": lambda draw: draw.choice(COMMON_WORDS),
    "<verb>": lambda draw: draw.choice(PERSON_VERBS),
    "<thing>": lambda draw: draw.choice(NON_PERSON_NOUNS),
    "<place>": lambda draw: draw.choice(PLACE_WORDS),
    "<role>": lambda draw: draw.choice(ROLES),
    "<given>": lambda draw: draw.choice(GIVEN_NAMES),
    "<title>": lambda draw: draw.choice(TITLES),
    "<street>": lambda draw: draw.choice(STREET_SUFFIXES),
    "<strasse>": lambda draw: draw.choice(STREET_ENDINGS),
}


def generate_annotated_sentences(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Yield sentences of PII and non-PII values in random filler text, each with its (kind, start, end) PII spans."""
    draw = random.Random(seed)
    for _ in range(count):
        text, spans = _random_filler_text(draw), []
        for kind, prefixes, formats in draw.choices(
            _PII_TEMPLATES + 2 * _NON_PII_TEMPLATES, k=draw.randint(1, 2)
        ):
            if kind == "person" and text.endswith(("the ", "in ", "a ", "at ")):
                text += f"{_random_word(draw)} "
            text += (
                f"{_fill_template(draw.choice(prefixes.split(';')), draw)} ".lstrip()
            )
            value, _, suffix = _fill_template(
                draw.choice(formats.split(";")), draw
            ).partition("~")
            value = _with_check_digits(kind, value)
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += f"{value}{suffix}{draw.choice(['', '', '.', ','])} {draw.choice(_FUNCTION_WORDS)} {_random_filler_text(draw)}"
        yield (text[: spans[-1][2]] if spans and draw.random() < 0.2 else text), spans


def _fill_template(form: str, draw: random.Random) -> str:
    return re.sub(
        "#|<[A-Za-z]+>", lambda match: _PLACEHOLDER_GENERATORS[match[0]](draw), form
    )


def _with_check_digits(kind: str | None, value: str) -> str:
    """Set check digits so that card numbers and IBANs are valid and long non-PII numbers fail the Luhn check."""
    if kind == "iban":
        remainder = (
            int(
                "".join(
                    str(int(char, 36))
                    for char in (value[4:] + value[:4]).replace(" ", "")
                )
            )
            % 97
        )
        return f"{value[:2]}{98 - remainder:02}{value[4:]}"
    if kind in ("card", None) and len(extract_digits(value)) > 13:
        variants = (f"{value[:-1]}{digit}" for digit in range(10))
        return next(
            variant
            for variant in variants
            if passes_luhn(extract_digits(variant)) == (kind == "card")
        )
    return value


def _random_filler_text(draw: random.Random) -> str:
    # Avoid consecutive capitalised words, which would look like an unlabelled name.
    capitalised = ["<word>. <Word> <word>", "<Word> <word>", "<Word>,"]
    templates = (
        ["<word>"] * 8 + _FUNCTION_WORDS[:6] + ["<word>,", *capitalised, "|", "<word>!"]
    )
    return "".join(
        f"{_fill_template(template, draw)} "
        for template in draw.choices(templates, k=draw.randint(0, 5))
    )
