"""Text column expressions: fields, tokens and strict integer casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as a Java regex class: space, tab, LF, CR, VT, FF.
# A no-break space or other Unicode space is not white space here.
ASCII_SPACE_CLASS = "[ \\t\\n\\r\\x0B\\f]"
ASCII_SPACE_RUN = ASCII_SPACE_CLASS + "+"

# Field separator used when a whole-line regex rewrites a line into fields.
FIELD_SEP = "\u0001"

INTEGER_TEXT = "^-?[0-9]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """Maximal runs of non-ASCII-white-space characters; case and punctuation kept."""
    return F.filter(F.split(col_of(c), ASCII_SPACE_RUN, -1), lambda t: t != "")


def split_field(c: Column | str, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) field of a split on the literal ``sep``; NULL if absent."""
    import re

    return F.get(F.split(col_of(c), re.escape(sep), -1), index)


def strict_bigint(c: Column | str) -> Column:
    """BIGINT for an optional minus sign and decimal digits that fit 64 bits, else NULL.

    ``try_cast`` alone would also accept padding and a plus sign.  The input is
    referenced once, so an expensive input expression is not duplicated.
    """
    return F.regexp_extract(col_of(c), "^(-?[0-9]+)$", 1).try_cast("bigint")


def strict_int(c: Column | str) -> Column:
    return F.regexp_extract(col_of(c), "^(-?[0-9]+)$", 1).try_cast("int")


def evaluate_once(df, **exprs: Column):
    """Add columns that are computed exactly once per row.

    Catalyst inlines a projected expression into every filter and expression
    that refers to it; for a regex parse referenced many times that repeats the
    parse and can exceed the code-generation size limit.  Producing the values
    from a one-element ``inline`` makes them plain attributes downstream, while
    staying inside whole-stage code generation.
    """
    fields = [e.alias(k) for k, e in exprs.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def compose_key(sep: str, *cols: Column | str) -> Column:
    """Join values into one key or output line (NULLs are skipped)."""
    return F.concat_ws(sep, *[col_of(c) for c in cols])


def flag_contains(c: Column | str, needle: str) -> Column:
    """1 when the text holds ``needle``, else 0 (NULL text gives 0)."""
    return F.when(col_of(c).contains(needle), F.lit(1)).otherwise(F.lit(0))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading occurrence of a literal prefix, case-sensitively."""
    import re

    return F.regexp_replace(col_of(c), "^" + re.escape(prefix), "")


def regex_fields(c: Column | str, pattern: str, n_groups: int) -> Column:
    """Capture groups 1..n of a whole-line ``pattern`` as an array, NULL on no match.

    One regex pass rewrites a matching line into its groups joined by a
    control character and split back into an array; lines that already hold
    that character take the slower per-group path.  ``pattern`` must be
    anchored with ``^`` so it matches at most once.
    """
    c = col_of(c)
    replacement = "".join(f"${i}{FIELD_SEP}" for i in range(1, n_groups + 1))
    rewritten = F.split(F.regexp_replace(c, pattern, replacement), FIELD_SEP, -1)
    fast = F.when(F.size(rewritten) == n_groups + 1, F.slice(rewritten, 1, n_groups))
    slow = F.when(
        c.rlike(pattern),
        F.array(*[F.regexp_extract(c, pattern, i) for i in range(1, n_groups + 1)]),
    )
    return F.when(F.instr(c, FIELD_SEP) > 0, slow).otherwise(fast)
