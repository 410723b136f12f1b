"""Normalization of manually entered text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, trim


def normalize_text(text: Column | str) -> Column:
    """Normalize text to Unicode NFC, then trim and lowercase it. Accents are preserved.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct values, not to
    every record.
    """

    @pandas_udf("string")
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return lower(trim(normalize_nfc(text)))
