"""Text cleaning and key functions.

Trimming removes only the space character U+0020 (Spark's ``trim``), so tabs and
no-break spaces survive. A missing or blank label becomes ``NAO_INFORMADO``; the
default is applied after any case change, so a raw ``NAO_INFORMADO`` is re-cased like
any other value and counts as real data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailstar.config import NOT_PROVIDED

ColumnOrName = Column | str

# One piece per word: a run of letters and digits followed by the separators after it.
_WORD_PIECE = r"[\p{L}\p{Nd}]*[^\p{L}\p{Nd}]*"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_text(c: ColumnOrName) -> Column:
    """Identifier as text, whatever type the source stores it in: whole floating-point
    numbers lose their fraction (``7.0`` becomes ``7``, NaN becomes NULL), and text is
    trimmed, blank to NULL. The type is known when the query is planned, so only the
    branch that applies stays in the plan."""
    col = _col(c)
    whole = col.try_cast("decimal(20,0)").cast("string")
    kind = F.typeof(col)
    return (
        F.when(kind.isin("double", "float"), whole).when(kind == "string", clean_key(col.cast("string"))).otherwise(col.cast("string"))
    )


def clean_key(c: ColumnOrName) -> Column:
    """Trim spaces; an empty result becomes NULL. Case is kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def _or_not_provided(c: Column) -> Column:
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(NOT_PROVIDED))


def clean_label(c: ColumnOrName) -> Column:
    """Trimmed label; NULL, empty or blank becomes ``NAO_INFORMADO``."""
    return _or_not_provided(F.trim(_col(c)))


def upper_label(c: ColumnOrName) -> Column:
    """Trimmed, upper-cased label (state, category, brand) with the missing default."""
    return _or_not_provided(F.upper(F.trim(_col(c))))


def title_case_pieces(c: ColumnOrName) -> Column:
    """Reference form of :func:`title_case`: split into word pieces (a run of letters
    and digits plus the separators after it) and capitalise each piece."""
    pieces = F.regexp_extract_all(_col(c), F.lit(_WORD_PIECE), 0)
    capitalised = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(capitalised, "")


# Marks the word starts added for ``initcap``; text containing it takes the reference form.
_MARK = "\u0001"


def title_case(c: ColumnOrName) -> Column:
    """Upper-case each letter that starts the text or follows a character that is
    neither letter nor digit, and lower-case every other letter.

    ``guiné-bissau`` gives ``Guiné-Bissau`` and ``melhor_preco.com`` gives
    ``Melhor_Preco.Com``. Spark's ``initcap`` starts words only after a space, so a
    marker and a space are inserted after every other separator, ``initcap`` runs, and
    the insertions are removed again. All three steps are code-generated, unlike the
    reference form with a lambda, which is used only for text containing the marker.
    """
    col = _col(c)
    marked = F.regexp_replace(col, r"([^\p{L}\p{Nd} ])", "$1" + _MARK + " ")
    fast = F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))
    return F.when(F.instr(col, _MARK) > 0, title_case_pieces(col)).otherwise(fast)


def title_label(c: ColumnOrName) -> Column:
    """Trimmed, title-cased label (country, competitor) with the missing default."""
    return _or_not_provided(title_case(F.trim(_col(c))))


def slug_label(c: ColumnOrName) -> Column:
    """Trimmed, lower-cased label with each space replaced by ``_`` (sales channel).

    Inner double spaces give double underscores and accents stay, so unusual
    spellings remain visible to the accepted-values check.
    """
    slug = F.replace(F.lower(F.trim(_col(c))), F.lit(" "), F.lit("_"))
    return _or_not_provided(slug)


def concat_text(*parts: ColumnOrName) -> Column:
    """Concatenate; any NULL part gives NULL."""
    return F.concat(*[_col(p) for p in parts])


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the parts joined by ``|``; NULL if any part is NULL.

    Dates are rendered as ``yyyy-MM-dd`` by the caller before hashing.
    """
    joined: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            joined.append(F.lit("|"))
        joined.append(_col(p).cast("string"))
    return F.md5(F.concat(*joined))
