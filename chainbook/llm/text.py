"""Word and row helpers shared by the text operators.

Texts reach Python as UTF-8 bytes, where ``lower`` touches A-Z only and
``split`` cuts at the six ASCII white-space characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# ASCII letters and digits and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text, without punctuation."""
    return WORD.findall(text.lower())


def text_bytes(text) -> Column:
    """UTF-8 bytes of a text column, null as empty."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a key: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.coalesce(F.crc32(key.cast("string")), F.lit(0)) % folds


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not have in any letter case."""
    taken = {name.lower() for name in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name
