"""Tokenize texts into templates, replacing numbers, names and units with typed placeholders."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    transform,
    upper,
    when,
    zip_with,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PLACEHOLDERS = (NUMBER, NAME, UNIT)

# A token is a word, a number with its separators, or a currency, percent or degree sign. Thai,
# Japanese and Chinese are written without spaces, so each of their characters is a token.
UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]++|\p{{N}}++(?:[.,]\p{{N}}++)*+|[{UNSPACED_SCRIPT_RANGES}\p{{Sc}}%°]"

# English words for numbers, and for units of money, length, weight, volume, time and proportion.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""
UNIT_WORDS = """
    $ € £ ¥ dollar dollars cent cents euro euros yen
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometres
    inch inches foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    % percent ° degree degrees
"""
# English words that often start a sentence, so their capitalization does not indicate a name.
SENTENCE_OPENERS = """
    the an this that these those each every all some both no he she it we you they his her its our
    your their there what which who when where why how if then and but or so because after before
    while in on at by for from of to with as is are was were do does did can will would
    find calculate compute solve determine suppose given let
"""


@dataclass(frozen=True)
class Lexicon:
    """Lowercase word lists used to classify tokens. Override them for other languages."""

    numbers: tuple[str, ...] = tuple(NUMBER_WORDS.split())
    units: tuple[str, ...] = tuple(UNIT_WORDS.split())
    sentence_openers: tuple[str, ...] = tuple(SENTENCE_OPENERS.split())

    def template(self, tokens: Column, words: Column) -> Column:
        """Replace numbers, units and names in `words` (the lowercased `tokens`) with placeholders.

        Any mixed-case word outside the lexicon is treated as a name. Tokens are classified without
        context, so a passage has the same template wherever it appears.
        """

        def normalize_token(token: Column, word: Column) -> Column:
            starts_with_digit = (word >= "0") & (word < ":")
            is_mixed_case = (token != word) & (token != upper(token))
            return (
                when(starts_with_digit | word.isin(*self.numbers), NUMBER)
                .when(word.isin(*self.units), UNIT)
                .when(is_mixed_case & ~word.isin(*self.sentence_openers), NAME)
                .otherwise(word)
            )

        return zip_with(tokens, words, normalize_token)


def tokenize(text: Column) -> Column:
    """Split a text into tokens, discarding punctuation and whitespace."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def lowercase_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda token: lower(token))
