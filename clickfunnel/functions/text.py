"""Text helpers for referrer quality checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def fold_referrer(texts: pd.Series) -> pd.Series:
    """A referrer's folded form: Unicode compatibility form (NFKC), case-folded, trimmed.

    Texts that differ only by case, surrounding white space or compatibility
    characters (full-width letters, ligatures) fold to the same form.
    Arrow-batched; applied to distinct referrers, not to events.
    """
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t).casefold().strip())


# Cyrillic and Greek letters by code point, each with the Latin letter it looks like.
LOOK_ALIKES = """
0430=a 0433=g 0435=e 043A=k 043E=o 0440=p 0441=c 0443=y 0445=x 0455=s 0456=i 0458=j 04BB=h 0501=d
03B1=a 03B9=i 03BD=v 03BF=o 03C1=p 0410=A 0412=B 0415=E 041A=K 041E=O 0421=C 0391=A 0392=B 0395=E
039A=K 039F=O 0406=I 041C=M 041D=H 0420=P 0422=T 0425=X 0399=I 039D=N 03A1=P 03A4=T
"""


def latin_reading(text: Column | str) -> Column:
    """``text`` with each look-alike letter replaced by the Latin one; nothing else changes."""
    pairs = [pair.split("=") for pair in LOOK_ALIKES.split()]
    return F.translate(text, "".join(chr(int(code, 16)) for code, _ in pairs), "".join(latin for _, latin in pairs))
