"""Transliterate and normalize personal names, and derive logins from them.

In staff rows ``name`` is the surname and ``last_name`` the patronymic.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    substring,
    translate,
    trim,
)

from crewbrief.functions.parsing import null_to_empty

# Cyrillic-to-Latin mapping; the hard and soft signs are dropped. Existing logins depend
# on every entry, including the inconsistent casing of "Ч" and "є".
_TRANSLITERATION_PAIRS = """
    А:A а:a  Б:B б:b  В:V в:v  Г:G г:g  Ґ:G ґ:g  Д:D д:d  Е:E е:e  Ё:Yo ё:yo  Є:E є:E  Ж:Zh ж:zh
    З:Z з:z  И:I и:i  Й:J й:j  К:K к:k  Л:L л:l  М:M м:m  Н:N н:n  О:O о:o  П:P п:p  Р:R р:r
    С:S с:s  Т:T т:t  У:U у:u  Ф:F ф:f  Х:H х:h  Ц:Ts ц:ts  Ч:ch ч:ch  Ш:Sh ш:sh  Щ:Shh щ:shh
    Ъ: ъ:  Ы:Y ы:y  Ь: ь:  Э:E э:e  Ю:Yu ю:yu  Я:Ya я:ya
"""
CYRILLIC_TO_LATIN = dict(entry.split(":") for entry in _TRANSLITERATION_PAIRS.split())


def transliterate(text: Column) -> Column:
    """Transliterate Cyrillic letters to Latin, leaving other characters unchanged."""
    single_char_map = {
        letter: latin for letter, latin in CYRILLIC_TO_LATIN.items() if len(latin) == 1
    }
    text = translate(text, "".join(single_char_map), "".join(single_char_map.values()))
    for letter, latin in CYRILLIC_TO_LATIN.items():
        if letter not in single_char_map:
            text = replace(text, lit(letter), lit(latin))
    return text


def login_base() -> Column:
    """Build a staff row's login without a suffix: the transliterated surname, ``_`` and two initials."""
    initials = [
        substring(null_to_empty(part), 1, 1) for part in ("first_name", "last_name")
    ]
    return transliterate(concat(null_to_empty("name"), lit("_"), *initials))


def full_name() -> Column:
    """Concatenate surname, first name and patronymic with spaces; null if any of them is null."""
    return concat("name", lit(" "), "first_name", lit(" "), "last_name")


def normalize_name(name: Column) -> Column:
    """Normalize a name for matching: lowercase it, fold ``ё``, and collapse and trim spaces."""
    folded = replace(lower(name), lit("ё"), lit("е"))
    return trim(regexp_replace(folded, " {2,}", " "))
