"""UUID columns: canonical form and validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def is_canonical_uuid(c: Column) -> Column:
    """True when ``c`` is already a lower-case hyphenated UUID (NULL stays NULL)."""
    return c.rlike(CANONICAL_UUID)


def canonical_uuid(c: Column) -> Column:
    """Canonical 8-4-4-4-12 lower-case form of a UUID spelling, else NULL.

    Lower-cases, removes one leading ``urn:uuid:``, one pair of enclosing
    braces and every hyphen; exactly 32 hexadecimal digits must remain. White
    space is not removed, so a value holding spaces is not a UUID.
    """
    s = F.lower(c)
    s = F.regexp_replace(s, r"^urn:uuid:", "")
    s = F.regexp_replace(s, r"(?s)^\{(.*)\}\z", "$1")
    hexes = F.replace(s, F.lit("-"), F.lit(""))
    return F.when(
        hexes.rlike(r"^[0-9a-f]{32}\z"),
        F.concat_ws(
            "-",
            F.substring(hexes, 1, 8),
            F.substring(hexes, 9, 4),
            F.substring(hexes, 13, 4),
            F.substring(hexes, 17, 4),
            F.substring(hexes, 21, 12),
        ),
    )


def id_key(c: Column | str) -> Column:
    """A binary key of an id, less than half as long, for joins and groupings that move many ids.

    A canonical UUID gives its 16 bytes, any other text itself after 17 zero bytes, so
    keys are equal exactly where ids are.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_canonical_uuid(c), F.unhex(F.replace(c, F.lit("-"), F.lit("")))).otherwise(
        F.concat(F.expr(f"X'{'00' * 17}'"), c.cast("binary"))
    )


def id_text(key: Column | str) -> Column:
    """The id that ``id_key`` made this key of."""
    key = F.col(key) if isinstance(key, str) else key
    digits = F.lower(F.hex(key))
    uuid = F.concat_ws("-", *[F.substring(digits, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    return F.when(F.length(key) == 16, uuid).otherwise(F.substring(key, 18, 2**31 - 1).cast("string"))


def keyed(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with keys in place of the ids in ``columns``."""
    return df.withColumns({c: id_key(c) for c in columns})


def unkeyed(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with ids in place of the keys in ``columns``."""
    return df.withColumns({c: id_text(c) for c in columns})
