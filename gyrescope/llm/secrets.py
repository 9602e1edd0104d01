"""Secret scan: known credential formats, and strings whose characters look random."""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gyrescope.llm.spans import NO_SPANS, bound, match_spans

KINDS = ["assign", "access", "hex", "random"]
KEYWORDS = ["password", "passwd", "secret", "token", "api"]
ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
# Character class of a candidate, and the bits a character of a window must carry to look random.
CLASSES = {r"^[0-9a-fA-F]+$": 3.1, r"^[A-Z0-9]+$": 3.5, r"^[A-Za-z0-9+/_=-]+$": 3.7}
# What a character adds to its window's sum: one count each for digits, a-f, A-F, G-Z and all others.
DIGIT, LOWER_HEX, UPPER_HEX, UPPER, OTHER = (1 << 8 * k for k in range(5))
# Strings that look random but are not secret: no digits, nothing but digits, UUIDs, paths and slugs of words.
ALLOWED = [
    r"^[^0-9]+$",
    r"^[0-9_=+/-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^([a-z]+|[0-9]+)([-_/]([a-z]+|[0-9]+))+/?$",
]
# Words of placeholders. What stands before one, or is too short after it, is not secret.
PLACEHOLDER = r"(?is)^.*(?:example|placeholder|xxxx)"


def _sort(char: str) -> int:
    if char.isdigit():
        return DIGIT
    if char in "abcdef":
        return LOWER_HEX
    return UPPER_HEX if char in "ABCDEF" else UPPER if "G" <= char <= "Z" else OTHER


def _window_limit(sorts: Column) -> Column:
    """The limit for a window of digits and letters of a narrow class, whatever surrounds it; null for any other."""
    mixed = (sorts.bitwiseAND(LOWER_HEX - 1) > 0) & (sorts >= LOWER_HEX)
    hexadecimal, upper, _ = CLASSES.values()
    capitals = (sorts < OTHER) & (sorts.bitwiseAND(UPPER_HEX - LOWER_HEX) == 0)
    return F.when(mixed & (sorts < UPPER), hexadecimal).when(mixed & capitals, upper)


def _entropy_spans(span: Column) -> Column:
    """Parts of one candidate where a sliding window's entropy exceeds the limit of its character class.

    The class is the candidate's or the window's, whichever has the lower limit, so a
    secret is found whether or not it is joined to a name (``id=...``). The state holds
    how often each character and each sort of character occurs in the window, and the
    sum of n log2 n over the characters, from which the entropy follows. A step adds one
    character, drops one, and corrects the sums by those two.
    """
    text = span["found"]
    limit = F.coalesce(*[F.when(text.rlike(shape), F.lit(bits)) for shape, bits in CLASSES.items()], F.lit(99.0))
    known = F.struct(F.transform(F.split(text, ""), lambda c: F.ascii(c)).alias("codes"), limit.alias("limit"))
    return bound(known, lambda known: _random_parts(span, known["codes"], known["limit"]))


def _random_parts(span: Column, codes: Column, limit: Column) -> Column:
    """The spans of :func:`_entropy_spans`, given the candidate's character codes and its class's limit."""
    sort = F.array(F.lit(0).cast("long"), *[F.lit(_sort(chr(code))).cast("long") for code in range(1, 128)])
    weight = F.array(*[F.lit(0.0 if n < 2 else n * log2(n)) for n in range(WINDOW + 2)])

    def step(state: Column, at: Column) -> Column:
        new = F.element_at(codes, at)
        old = F.when(at > WINDOW, F.element_at(codes, F.greatest(at - WINDOW, F.lit(1)))).otherwise(F.lit(0))
        more, less = F.get(state["counts"], new), F.get(state["counts"], old)
        change = F.get(weight, more + 1) - F.get(weight, more) + F.get(weight, less - 1) - F.get(weight, less)
        total = state["total"] + F.when(new == old, 0.0).when(old == 0, F.get(weight, more + 1) - F.get(weight, more)).otherwise(change)
        counts = F.transform(state["counts"], lambda n, code: n + (code == new).cast("int") - ((code == old) & (old > 0)).cast("int"))
        sorts = state["sorts"] + F.get(sort, new) - F.get(sort, old)
        random = (at >= WINDOW) & (F.lit(log2(WINDOW)) - total / WINDOW > F.least(limit, _window_limit(sorts)))
        start, end = span["start"] + at - WINDOW, span["start"] + at
        last = F.element_at(state["spans"], -1)
        joins = (F.size(state["spans"]) > 0) & (F.try_element_at(state["spans"], F.lit(-1))["end"] >= start)
        own = F.struct(start.alias("start"), end.alias("end"))
        longer = F.struct(last["start"].alias("start"), end.alias("end"))
        spans = (
            F.when(random & joins, F.concat(F.slice(state["spans"], F.lit(1), F.size(state["spans"]) - 1), F.array(longer)))
            .when(random, F.concat(state["spans"], F.array(own)))
            .otherwise(state["spans"])
        )
        return F.struct(counts.alias("counts"), sorts.alias("sorts"), total.alias("total"), spans.alias("spans"))

    empty = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"),
        F.lit(0).cast("long").alias("sorts"),
        F.lit(0.0).alias("total"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    found = F.aggregate(F.sequence(F.lit(1), F.size(codes)), empty, step, lambda state: state["spans"])

    def after_placeholder(s: Column) -> Column:
        own = F.substring(span["found"], s["start"] - span["start"] + 1, s["end"] - s["start"])
        return F.struct((s["start"] + F.length(F.regexp_extract(own, PLACEHOLDER, 0))).alias("start"), s["end"].alias("end"))

    return F.transform(
        F.filter(F.transform(found, after_placeholder), lambda s: s["end"] - s["start"] >= WINDOW),
        lambda s: F.struct(s["start"], F.lit("random").alias("kind"), s["end"], F.lit("").alias("found"), F.lit("").alias("before")),
    )


def with_secrets(docs: DataFrame, *, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with a column of secret spans: structs (start, kind, end, found, before).

    ``assign`` is a credential assigned to a telling name, with a value of 8 or more
    characters; ``access`` an access key id; ``hex`` a run of 32 or more hexadecimal
    digits; ``random`` a part of a longer string that carries many bits a character
    and is on no allow-list. A placeholder's word (``example``) clears what stands before it, not a key behind it. Kinds may overlap each other. A null or empty text has
    no spans. A column that is already called ``spans`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lower = F.lower(whole)
    telling = lower.contains(KEYWORDS[0])
    for word in KEYWORDS[1:]:
        telling |= lower.contains(word)
    none = F.array().cast(NO_SPANS)
    value = lambda s: F.regexp_extract(s["found"], r"[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)$", 1)
    assign = F.filter(match_spans(whole, ASSIGN, "assign"), lambda s: F.length(value(s)) >= 8)
    allowed = lambda s: F.exists(F.array(*[F.lit(a) for a in ALLOWED]), lambda a: F.rlike(s["found"], a))
    candidates = F.filter(match_spans(whole, CANDIDATE, "random"), lambda s: ~allowed(s))
    known = F.concat(
        F.when(telling, assign).otherwise(none),
        F.when(whole.contains("AKIA"), match_spans(whole, ACCESS, "access")).otherwise(none),
        match_spans(whole, HEX, "hex"),
    )
    return (
        docs.withColumns({spans: known, "_candidates": candidates})
        .withColumn(spans, F.concat(spans, F.flatten(F.transform("_candidates", _entropy_spans))))
        .drop("_candidates")
    )


def redact(docs: DataFrame, *, mask: str = "*") -> DataFrame:
    """``docs`` with every character of a secret in ``text`` replaced by ``mask`` and ``n_chars`` kept true.

    Texts keep their length, so ``n_chars`` does not change. Null texts stay null.
    """
    found = with_secrets(docs, spans="_spans")
    # Spans by start, each cut to what the spans before it leave over.
    ordered = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"], s["end"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        begin, end = F.greatest(done["at"], s["start"]), F.greatest(done["at"], s["end"])
        plain = F.substring("text", done["at"] + 1, begin - done["at"])
        return F.struct(end.alias("at"), F.concat(done["text"], plain, F.repeat(F.lit(mask), end - begin)).alias("text"))

    clean = F.aggregate(ordered, start, step, lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("_spans") > 0, clean).otherwise(F.col("text"))).select(docs.columns)
