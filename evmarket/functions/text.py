"""Region-name text: the accent-free matching key and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evmarket.functions.missing import _col


# Unicode compatibility decomposition has no Spark SQL equivalent; the rest of the key is native.
_decomposed = F.pandas_udf(lambda texts: texts.str.normalize("NFKD"), T.StringType())


def text_key(c: Column | str) -> Column:
    """The matching key of a region name: 'SÃO PAULO' and 'sao-paulo' both give 'saopaulo'.

    Decomposing splits accents off their letters; only letters and digits of any script stay.
    """
    return F.regexp_replace(F.lower(_decomposed(_col(c))), r"[^\p{L}\p{N}]", "")


_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"
_RUNS = rf"([{_CASED}]+|[^{_CASED}]+)"


def title_case(c: Column | str) -> Column:
    """Upper-case each cased letter that follows a non-cased character, lower-case the rest.

    Digits, apostrophes, hyphens and dots end a word: "d'oeste" gives "D'Oeste".
    The text is split into runs of cased and non-cased characters and each cased run is
    capitalised, all with native expressions.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_RUNS), 1)
    capitalised = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(rf"^[{_CASED}]"),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.when(_col(c).isNotNull(), F.array_join(capitalised, ""))
