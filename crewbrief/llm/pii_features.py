"""Generate candidate PII segments for a line of text and extract their segment-level features."""

import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from itertools import batched, pairwise
from string import punctuation
from typing import NamedTuple

import numpy as np

from crewbrief.llm.pii_patterns import extract_digits, passes_luhn
from crewbrief.llm.semi_crf import Lattice, SemiCrf

MAX_ENTITY_TOKENS = 8
N_FEATURES = 1 << 16

# Word lists in English, German, French and Spanish. Capitalised entries are matched case-sensitively.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra".split()
GIVEN_NAMES = """
    Ahmed Alejandro Alexander Alice Andrea Andreas Andrew Anna Anthony Antonio Barbara Camille Carlos Carmen Charles
    Christopher Claire Daniel David Elena Elizabeth Emily Emma Fatima Francisco François George Hans Isabel Isabelle
    Ivan Jacques James Jane Javier Jennifer Jessica John Jorge José Joseph Juan Julia Jürgen Karen Klaus Laura Linda
    Lucía Luis Manuel Margaret Maria Marie Mary María Matthew Michael Michel Miguel Mohammed Monika Nathalie Nicolas
    Olga Oliver Olivia Pablo Patricia Paul Peter Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan
    Susan Thomas Ursula William Wolfgang
""".split()
STREET_SUFFIXES = "Street Road Avenue Lane Drive Boulevard Ave Rd Blvd".split()
STREET_PREFIXES = "rue Rue Calle Avenida".split()
STREET_ENDINGS = ("straße", "strasse", "weg", "platz", "allee")
GREETINGS = "Dear Hi Hello Thanks Regards Sincerely Liebe Lieber Hallo Cher Chère Bonjour Estimado Hola".split()
NAME_PARTICLES = "al bin da de del den der di du la le van von".split()
COMMON_WORDS = """
    About After Also And Are As Ask At Because Before But Contact For From He Her Here His How If In Is It Last Later
    Many Meet My Next Not Now Of On One Or Please See She Since So Some That Then There They To Today Was We What When
    Where Which While Who Why With Yesterday You
    Aber Als Am Auch Auf Das Die Ein Eine Er Es Für Gestern Im Ist Mit Nach Sie Und Wir Zu
    Au Avec Ce Dans Des Elle En Est Et Hier Il Les Mais Nous Pour Que Un Une Ayer Con El Las Los Para Pero Se Una Y
""".split()
NON_PERSON_NOUNS = """
    Act Agency Agreement Airport Association Bank Center Centre Chapter City College Committee Commons Company Corp
    Corporation Council County Court Department East Foundation General GmbH Group Hospital Hotel Inc Institute
    International Island Kingdom Lake Library Licence License Ltd Ministry Mount Museum National New North Office
    Policy Project Public Republic Reserved Rights River San School Service Society Software South States Station
    System Terms Union United University Universität Université Universidad Version World
""".split()
# Job titles and ranks, which precede a name but are not part of it.
ROLES = """
    Admiral Ambassador Bishop Captain Chairman Chancellor Coach Colonel Commissioner Councillor Detective Director
    Doctor Governor Inspector Judge Lieutenant Mayor Minister Officer President Professor Reverend Secretary Senator
    Sergeant Sir
""".split()
# Words that start or end the names of places and institutions. Many are also surnames.
PLACE_WORDS = """
    Academy Bay Beach Bridge Canal Cape Castle Church Club Coast Creek Falls Forest Fort Gallery Garden Gulf Hall
    Harbor Harbour Heights Hill Hills House Islands Market Mountain Ocean Palace Park Port Province Puerto Rio Saint
    Santa Sea Springs Square Stadium Theatre Tower Town Trust Valley Village
""".split()
PERSON_VERBS = """
    added agreed arrived asked called came can could did died does explained gave had has is joined left lives made met
    replied said says sent spoke told took visited was went who will won works would writes wrote
    hat sagte schrieb war wohnt dit écrit habite dijo escribió vive
""".split()
# A capitalised phrase after these words is rarely a person's name.
DETERMINERS = "a all an any each every its no other our such the their these this those your".split()
NON_PERSON_PREPOSITIONS = (
    "across at in inside into near on outside throughout under using via within".split()
)
# Derivational suffixes of common nouns and adjectives.
TERM_SUFFIXES = """
    able ance ary ated dom ence ful ial ical ics ing ism ity ive ized ment ness ology ory ous sed ship sion ted tion ure
    ware heit keit schaft ung ción dad ique
""".split()
_WORD_LISTS = {
    "determiner": DETERMINERS,
    "preposition": NON_PERSON_PREPOSITIONS,
    "verb": PERSON_VERBS,
    "greeting": GREETINGS,
    "particle": NAME_PARTICLES,
    "common": COMMON_WORDS,
    "thing": NON_PERSON_NOUNS,
    "role": ROLES,
    "place": PLACE_WORDS,
    "and": "and or und oder et ou".split(),
    "by": "by author signed name par por".split(),
    "title": TITLES,
    "given": GIVEN_NAMES,
    "street": STREET_SUFFIXES,
    "rue": STREET_PREFIXES,
    "[at]": ["[at]", "(at)"],
    "[dot]": ["[dot]", "(dot)"],
    "phone": "phone tel telephone call fax mobile telefon téléphone teléfono".split(),
    "birth": "born birth dob birthday geboren né née nacido nacida".split(),
    "card": "card visa mastercard karte carte tarjeta".split(),
}
_WORD_TO_CLASS = {word: name for name, words in _WORD_LISTS.items() for word in words}
_WORD_TO_CLASS |= {char: char for char in punctuation}
_PLAIN_SHAPES = frozenset(["x", "and", *punctuation]) - {"@"}
_CUE_CLASSES = ("phone", "birth", "card", "title", "greeting")
_NON_NAME_SHAPES = (
    "again",
    "by",
    "common",
    "determiner",
    "greeting",
    "preposition",
    "thing",
    "title",
    "verb",
)
_CAPITALISED_SHAPES = ("Xx", "term", "thing", "place")

_TOKEN_PATTERN = re.compile(
    r"(?:\+|[A-Z]['’](?=[A-Z][a-z]))?\w++(?:(?:[.@%+/-]|::?)\w++)*+|\(\w++\)|\[\w++\]|\S"
)
_TERM_SUFFIX_PATTERN = re.compile(rf"(?<=\w{{4}})(?:{'|'.join(TERM_SUFFIXES)})s?\Z")
_DIGIT_OR_AT_PATTERN = re.compile(r"[0-9@]")
_NAME_SEPARATOR_PATTERN = re.compile(r"['’-]")
_CONTEXT_TOKENS = 3
_CANDIDATE_BATCH_SIZE = 4096
_MAX_CACHE_ENTRIES = 1 << 16


class _Memo(dict):
    """A bounded memoization cache. Unlike ``lru_cache``, it can be pickled for executors, and unpickles empty."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, args: tuple):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        result = self[args] = self._function(*args)
        return result

    def __reduce__(self):
        return type(self), (self._function,)


class CandidateGroup(NamedTuple):
    """A lattice of overlapping or adjacent candidates, with their character offsets in the line."""

    lattice: Lattice
    spans: np.ndarray


def _word_shape(word: str) -> str:
    """Return a word's class if it has one, else its shape, e.g. ``Xx`` for a name or ``d3-d4`` for a phone number."""
    if word_class := _WORD_TO_CLASS.get(word) or _WORD_TO_CLASS.get(word.lower()):
        return word_class
    if word[0].istitle() and (
        word.isalpha() or _NAME_SEPARATOR_PATTERN.sub("", word).isalpha()
    ):
        if word.isupper():
            return "X" if len(word) > 1 else "initial"
        return (
            "Xstreet"
            if word.endswith(STREET_ENDINGS)
            else "term" if _TERM_SUFFIX_PATTERN.search(word) else "Xx"
        )
    if word.isalpha():
        return "x"
    if "@" in word[1:]:
        return "x@x"
    if word.count(":") > 2 and re.fullmatch("[0-9a-fA-F:]+", word):
        return "h:h:h"
    return re.sub(
        r"[0-9]+|[^\W0-9]+",
        lambda match: f"d{len(match[0])}" if match[0].isdigit() else "a",
        word,
    )


def iter_candidate_groups(
    line: str,
    pattern_spans: Iterable[tuple[str, int, int]],
    model: SemiCrf | None = None,
    vocabulary: Container[str] = (),
    every_span: bool = False,
) -> Iterator[CandidateGroup]:
    """Yield the line's candidates in independent groups, split at tokens that no candidate covers.

    Splitting there is safe because every path passes through such a token.
    A segment that overlaps one of the validated ``pattern_spans`` is a candidate only if it equals that span.
    If ``model`` is given, it scores every candidate and prunes those that provably cannot be on a best path.
    A capitalised word whose lowercase form is in the text's ``vocabulary`` is treated as a term, not a name.
    """
    kept_batches = []
    for batch in batched(
        _featurize_candidates(line, pattern_spans, vocabulary, every_span),
        _CANDIDATE_BATCH_SIZE,
    ):
        starts, ends, feature_rows = zip(*batch)
        starts, ends = np.array([starts, ends], np.int32)
        lattice = Lattice(
            starts,
            ends,
            np.frombuffer(b"".join(feature_rows), np.uint16).reshape(len(batch), -1),
        )
        kept_indices = model.contenders(lattice) if model else np.arange(len(batch))
        if len(kept_indices):
            kept_batches.append([column[kept_indices] for column in lattice])
    if not kept_batches:
        return
    line_lattice = Lattice(*map(np.concatenate, zip(*kept_batches)))
    earliest_start = np.minimum.accumulate(line_lattice.starts[::-1])[::-1]
    split_points = np.flatnonzero(earliest_start[1:] > line_lattice.ends[:-1]) + 1
    token_spans = np.array([token.span() for token in _TOKEN_PATTERN.finditer(line)])
    for starts, ends, features in zip(
        *(np.split(column, split_points) for column in line_lattice)
    ):
        lattice = Lattice(starts - starts.min(), ends - starts.min(), features)
        yield CandidateGroup(
            lattice, np.column_stack([token_spans[starts, 0], token_spans[ends - 1, 1]])
        )


def _featurize_candidates(
    line: str,
    pattern_spans: Iterable[tuple[str, int, int]],
    vocabulary: Container[str],
    every_span: bool,
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (start token, exclusive end token, features) for each candidate compatible with ``pattern_spans``."""
    words = _TOKEN_PATTERN.findall(line)
    get_class = _WORD_TO_CLASS.get
    shapes = [
        get_class(word)
        or ("x" if word.islower() and word.isalpha() else _word_shape(word))
        for word in words
    ]
    anchors = [
        i
        for i, shape in enumerate(shapes)
        if shape not in _PLAIN_SHAPES and _is_anchor_token(words[i], shape)
    ]
    for i in anchors:
        if i and words[i] == words[i - 1] and shapes[i] == "Xx":
            shapes[i] = "again"
        elif shapes[i] == "Xx" and words[i].lower() in vocabulary:
            shapes[i] = "term"
    padded = (*"^" * _CONTEXT_TOKENS, *shapes, "$")
    kind_by_span = {(start, end): kind for kind, start, end in pattern_spans}
    pattern_mask = bytearray(len(line))
    for start, end in kind_by_span:
        pattern_mask[start:end] = b"\x01" * (end - start)
    has_only_words = not (kind_by_span or any(map(line.__contains__, "0123456789")))
    tokens = [] if has_only_words else list(_TOKEN_PATTERN.finditer(line))
    for start, end in _generate_candidates(
        shapes, range(len(words)) if every_span else anchors
    ):
        window = padded[start : end + _CONTEXT_TOKENS + 1]
        lexical_features = _lexical_features(words, start, end) if every_span else b""
        if has_only_words:
            yield start, end, _FEATURE_CACHE[
                window, 0, False, False, None
            ] + lexical_features
        elif (
            span := (tokens[start].start(), tokens[end - 1].end())
        ) in kind_by_span or pattern_mask.find(1, *span) < 0:
            text = line[slice(*span)]
            digits = extract_digits(text)
            checksum_flags = len(digits) > 12 and passes_luhn(digits), _passes_mod_97(
                text
            )
            yield start, end, _FEATURE_CACHE[
                window, len(digits), *checksum_flags, kind_by_span.get(span)
            ] + lexical_features


def _is_anchor_token(word: str, shape: str) -> bool:
    """Return whether a token contains an uppercase letter, a digit or an at sign, or is a street prefix."""
    return (
        word != word.lower()
        or shape in ("rue", "[at]")
        or bool(_DIGIT_OR_AT_PATTERN.search(word))
    )


def _generate_candidates(
    shapes: list[str], anchors: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield every span of up to ``MAX_ENTITY_TOKENS`` tokens that starts and ends on an anchor token.

    The plain words at either end of an obfuscated email address can also start or end a span.
    """
    start_indices = last_indices = anchors
    if "[at]" in shapes or "[dot]" in shapes:
        start_indices = sorted(
            {*anchors, *(i for i, shape in enumerate(shapes[1:]) if shape == "[at]")}
        )
        last_indices = sorted(
            {
                *anchors,
                *(i for i, shape in enumerate(shapes[:-1], 1) if shape == "[dot]"),
            }
        )
    for last in last_indices:
        for start in start_indices[
            bisect_right(start_indices, last - MAX_ENTITY_TOKENS) : bisect_right(
                start_indices, last
            )
        ]:
            yield start, last + 1


def _segment_features(
    window: tuple[str, ...],
    n_digits: int,
    luhn: bool,
    mod_97: bool,
    pattern: str | None,
) -> bytes:
    """Return a segment's packed feature IDs. ``window`` holds the shapes of its left context, tokens and next token."""
    before = window[:_CONTEXT_TOKENS]
    shapes = window[_CONTEXT_TOKENS:-1]
    after = window[-1]
    cue = next((shape for shape in reversed(before) if shape in _CUE_CLASSES), "")
    segment_shape = " ".join(shapes)
    n_plain = shapes.count("x") + shapes.count("and")
    feature_names = [
        "bias",
        f"outline {segment_shape}",
        f"cued outline {cue} {segment_shape}",
        f"outline after {before[-1]} {segment_shape}",
        f"outline between {before[-1]} {segment_shape} {after} {cue}",
        f"first {shapes[0]}",
        f"last {shapes[-1]}",
        f"length {len(shapes)}",
        f"plain words {n_plain} stops {'.' in shapes or ',' in shapes} spelled {'[at]' in shapes}",
        f"unlike a name {any(shape in _NON_NAME_SHAPES for shape in shapes)} {'role' in shapes}",
        f"broken {any(len(shape) == 1 and prev != 'initial' for prev, shape in pairwise(shapes))} {n_digits > 0}",
        f"before {before[-1]}",
        f"after {after}",
        f"title before {'title' in before[-2:]} {shapes[0]}",
        f"cued digits {cue} {n_digits}",
        f"checks {luhn} {mod_97}",
        f"pattern {pattern}",
        f"terms {shapes.count('term') + shapes.count('place')} {shapes[0] == 'given'} {cue}",
        f"amid capitals {before[-1] in _CAPITALISED_SHAPES} {after in _CAPITALISED_SHAPES}",
    ]
    return _packed(feature_names)


def _lexical_features(words: list[str], start: int, end: int) -> bytes:
    """Return features for a segment's boundary words and neighbours, the only signal without capitals or digits."""
    positions = {"before": start - 1, "first": start, "last": end - 1, "after": end}
    return _packed(
        f"word {role} {''.join(words[max(i, 0) : i + 1]).lower()}"
        for role, i in positions.items()
    )


def _packed(feature_names: Iterable[str]) -> bytes:
    return np.array(
        [zlib.crc32(name.encode()) % N_FEATURES for name in feature_names], np.uint16
    ).tobytes()


_FEATURE_CACHE = _Memo(_segment_features)


def _passes_mod_97(text: str) -> bool:
    """Return whether the text has the format of an IBAN and a valid mod-97 checksum."""
    iban = text.replace(" ", "")
    if not re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", iban):
        return False
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
