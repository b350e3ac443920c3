"""Word tokens, lower-casing and stop words of the search analyzer.

The analyzer runs, in this order: tokenize, lower-case, drop English stop
words, Porter stem, strip a trailing possessive, drop Russian stop words,
Russian Snowball stem. The first three stages are column expressions here;
the last four run once per distinct token (see ``functions.analyzer``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of letters, marks, digits and underscore, where an
# apostrophe, period or colon between two letters, or an apostrophe, period,
# comma or semicolon between two digits, stays inside the token. The JVM form
# uses possessive runs and look-around; the chain form ("letter (joiner
# letter)*", "digit (joiner digit)*") gives the same tokens in engines without
# look-around (RE2).
TOKEN_PATTERN = (
    r"[\p{L}\p{M}\p{N}_]++(?:(?:(?<=\p{L})['’.:](?=\p{L})|(?<=\p{N})['’.,;](?=\p{N}))[\p{L}\p{M}\p{N}_]++)*+"
)

# English stop words of the analyzer, in alphabetical order.
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()

# Snowball Russian stop-word list, in its published order.
RUSSIAN_STOP_WORDS = (
    "и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по "
    "только ее мне было вот от меня еще нет о из ему теперь когда даже ну вдруг ли если "
    "уже или ни быть был него до вас нибудь опять уж вам сказал ведь там потом себя "
    "ничего ей может они тут где есть надо ней для мы тебя их чем была сам чтоб без "
    "будто человек чего раз тоже себе под жизнь будет ж тогда кто этот говорил того "
    "потому этого какой совсем ним здесь этом один почти мой тем чтобы нее кажется "
    "сейчас были куда зачем сказать всех никогда сегодня можно при наконец два об "
    "другой хоть после над больше тот через эти нас про всего них какая много разве "
    "сказала три эту моя впрочем хорошо свою этой перед иногда лучше чуть том нельзя "
    "такой им более всегда конечно всю между"
).split()


def token_array(text: Column) -> Column:
    """Array of raw (not yet lower-cased) tokens of ``text``; NULL text gives NULL."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def is_english_stop_word(token: Column) -> Column:
    return token.isin(*ENGLISH_STOP_WORDS)
