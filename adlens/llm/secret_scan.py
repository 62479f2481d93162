"""Find secrets in texts: known forms by pattern, unknown ones by entropy.

Long strings without a known form count when some window of ``WINDOW``
characters has a high Shannon entropy for its character class.  The entropy
follows from character counts that change by one character in and one out as
the window slides.  Strings on the allow list never count as unknown secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
LONG = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Bits per character that a window must reach, by character class: 99% of random
# strings of 20 hex digits, base32, lower-case letters with digits, or base62 do.
HEX_BITS, UPPER_BITS, LOWER_BITS, MIXED_BITS = 2.9, 3.34, 3.4, 3.64
# Placeholders and UUIDs.
ALLOWED = (r"(?i)example|sample|placeholder|dummy|changeme|x{6}|0123456789|abcdefgh"
           r"|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$")
# Words joined by one of -_/, each of at most 12 characters after the first.
JOINED_WORDS, LONG_WORD = r"(?i)^[a-z]*[-_/][a-z0-9_/-]*$", r"(?i)[-_/][a-z0-9]{13}"


def matches(text: Column, pattern: str, group: int, at_least: int) -> Column:
    """(start, end) in characters of the matches whose ``group`` has ``at_least`` characters."""
    between, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("b"), found.alias("f"), sizes.alias("g"))
    none = F.array().cast("array<struct<s:int,e:int>>")
    walk = F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), none.alias("out")),
        lambda z, p: F.struct(
            (z["at"] + F.length(p["b"]) + F.length(p["f"])).alias("at"),
            F.when(F.length(p["g"]) >= at_least, F.concat(z["out"], F.array(F.struct(
                (z["at"] + F.length(p["b"])).alias("s"), (z["at"] + F.length(p["b"]) + F.length(p["f"])).alias("e")))))
            .otherwise(z["out"]).alias("out")),
        lambda z: z["out"])
    return F.when(text.rlike(pattern), walk).otherwise(none)


def _weight(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)


def peak_entropy(s: Column) -> Column:
    """Highest Shannon entropy, in bits per character, of the windows of an ASCII string."""
    def walk(codes: Column) -> Column:
        def times(code: Column, first: Column, last: Column) -> Column:
            start = F.greatest(first, F.lit(1))
            return F.size(F.filter(F.slice(codes, start, last - start + 1), lambda c: c == code))

        def slide(z: Column, i: Column) -> Column:
            old, new = F.get(codes, i - WINDOW - 1), F.get(codes, i - 1)
            gone = F.when(i > WINDOW, times(old, i - WINDOW, i - 1)).otherwise(0)
            had = times(new, i - WINDOW + 1, i - 1)
            total = z["sum"] - _weight(gone) + _weight(gone - 1) - _weight(had) + _weight(had + 1)
            best = F.when(i >= WINDOW, F.greatest(z["best"], F.log2(F.lit(float(WINDOW))) - total / WINDOW)).otherwise(z["best"])
            return F.struct(total.alias("sum"), best.alias("best"))
        return F.aggregate(F.sequence(F.lit(1), F.size(codes)), F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("best")), slide, lambda z: z["best"])
    # The string becomes an array of codes once, as the only element of another array.
    codes = F.transform(F.array_remove(F.split(s, ""), ""), lambda c: F.ascii(c))
    return F.get(F.transform(F.array(codes), walk), 0)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, assign, access, hex, entropy): each kind's (s, e) spans in every row's whole text.

    Ends are exclusive, spans of a kind do not overlap, and unknown secrets
    never overlap known ones.  A null text counts as empty; repeated rows stay.
    """
    text = F.coalesce("text", F.lit(""))
    known = docs.select("doc_id", text.alias("text"), matches(text, ASSIGN, 2, 8).alias("assign"),
                        matches(text, ACCESS, 0, 16).alias("access"), matches(text, HEX, 0, 32).alias("hex"),
                        matches(text, LONG, 0, WINDOW).alias("long"))

    def unknown(x: Column) -> Column:
        s = F.substring("text", x["s"] + 1, x["e"] - x["s"])
        free = ~F.exists(F.concat("assign", "access", "hex"), lambda b: (b["s"] < x["e"]) & (x["s"] < b["e"]))
        mixed = s.rlike("[0-9]") & s.rlike("[A-Za-z]") & ~s.rlike(ALLOWED) & (~s.rlike(JOINED_WORDS) | s.rlike(LONG_WORD))
        bits = (F.when(s.rlike("^[0-9a-fA-F]+$"), HEX_BITS).when(~s.rlike("[a-z]"), UPPER_BITS)
                .when(~s.rlike("[A-Z]"), LOWER_BITS).otherwise(MIXED_BITS))
        return F.when(free & mixed, peak_entropy(s) >= bits).otherwise(False)
    return known.select("doc_id", "assign", "access", "hex", F.filter("long", unknown).alias("entropy"))
