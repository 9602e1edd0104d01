"""Personal data: checked formats, and identifiers found through the words that introduce them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gyrescope.llm.common import stored
from gyrescope.llm.spans import NO_SPANS, match_spans

KINDS = ["email", "ip", "card", "phone", "context"]
# A run is tried from its start or from the last match only, so long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Tokens of 6 or more characters with a digit: what an unseen identifier may look like.
CANDIDATE = r"(?<![A-Za-z0-9._@+-])(?=[A-Za-z._@+-]*+[0-9])[A-Za-z0-9._@+-]{6,}+"
CONTEXT = 60


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum to a multiple of 10."""
    backwards = F.reverse(digits)

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(backwards, at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def known_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, payment cards and phone numbers that pass their checks."""
    none = F.array().cast(NO_SPANS)
    ip = F.filter(match_spans(text, IP, "ip"), lambda s: F.forall(F.split(s["found"], r"\."), lambda part: part.cast("double") <= 255))
    card = F.filter(
        match_spans(text, CARD, "card"), lambda s: F.when(F.length(_digits(s["found"])).between(14, 19), _luhn(_digits(s["found"]))).otherwise(False)
    )
    phone = F.filter(match_spans(text, PHONE, "phone"), lambda s: F.length(_digits(s["found"])).between(10, 15))
    return F.concat(
        F.when(text.contains("@"), match_spans(text, EMAIL, "email")).otherwise(none), ip, card, F.when(text.contains("+"), phone).otherwise(none)
    )


def _context(tokens: Column, span: Column, at: Column) -> Column:
    """The last ``CONTEXT`` characters before candidate number ``at`` of a text, earlier candidates among them."""
    # A candidate has 6 characters or more and something between it and the next, so few of them reach so far.
    reach = CONTEXT // 7 + 1
    earlier = F.slice(tokens, F.greatest(at - reach + 1, F.lit(1)), F.least(at, F.lit(reach)))
    parts = F.transform(earlier, lambda s: F.concat(F.right(s["before"], F.lit(CONTEXT)), s["found"]))
    near = F.when(F.length(span["before"]) >= CONTEXT, span["before"]).otherwise(F.concat(F.array_join(parts, ""), span["before"]))
    return F.right(near, F.lit(CONTEXT))


def _patterns(span: Column, context: Column) -> Column:
    """Lexical patterns of a candidate: the one and two words before it, each with the candidate's outline."""
    shape = F.regexp_replace(F.regexp_replace(span["found"], "[A-Za-z]+", "a"), "[0-9]+", "9")
    words = F.filter(F.split(F.lower(context), r"[\s\"'=:]+"), lambda w: w != "")
    last = lambda n: F.concat_ws(" ", F.slice(words, F.greatest(F.size(words) - n + 1, F.lit(1)), F.lit(n)), shape)
    return F.slice(F.array(last(1), last(2)), F.lit(1), F.least(F.size(words), F.lit(2)))


def find_personal_data(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    rounds: int = 3,
    confidence: float = 0.8,
    support: int = 3,
) -> DataFrame:
    """(doc_id, spans): one row per document with structs (start, kind, end, found, before).

    Formats that pass their checks are the seeds. Tokens with digits are candidates,
    tied to the patterns that introduce them: the words before and the token's
    outline. A pattern scores the mean score of its distinct candidates, a candidate
    its best pattern's score, seeds 1; ``rounds`` passes over this graph spread the
    scores. A pattern with ``confidence`` and at least ``support`` distinct candidates
    marks all its other candidates as kind ``context``.

    A null or empty text has no spans. Repeated rows give repeated results.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(doc_id).alias("doc_id"), known_spans(whole).alias("spans"), match_spans(whole, CANDIDATE, "context").alias("tokens"))

    def candidate(s: Column, at: Column) -> Column:
        seed = F.exists("spans", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lower(s["found"]).alias("item"), _patterns(s, _context(F.col("tokens"), s, at)).alias("patterns"), seed.alias("seed"))

    rows = stored(
        found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "spans", F.transform("tokens", candidate).alias("tokens")), "personal"
    )
    tokens = rows.select("row", F.explode("tokens").alias("t")).select("row", "t.*")
    uses = tokens.select("row", "start", "end", "item", "seed", F.explode("patterns").alias("pattern"))
    graph = stored(uses.groupBy("pattern", "item").agg(F.max(F.col("seed").cast("double")).alias("seed")), "patterns")
    scored = graph.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.count("*").alias("items"))
        trusted = patterns.where((F.col("trust") >= confidence) & (F.col("items") >= support)).select("pattern", "trust")
        best = graph.join(trusted, "pattern").groupBy("item").agg(F.max("trust").alias("best"))
        scored = graph.join(best, "item", "left").withColumn("score", F.greatest("seed", F.coalesce("best", F.lit(0.0))))
    patterns = scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.count("*").alias("items"))
    trusted = patterns.where((F.col("trust") >= confidence) & (F.col("items") >= support)).select("pattern")
    new = uses.where("NOT seed").join(trusted, "pattern", "left_semi").select("row", "start", "end").distinct()
    span = F.struct("start", F.lit("context").alias("kind"), "end", F.lit("").alias("found"), F.lit("").alias("before"))
    extra = new.groupBy("row").agg(F.collect_list(span).alias("_extra"))
    spans = F.concat("spans", F.coalesce("_extra", F.array().cast(NO_SPANS)))
    return rows.select("row", "doc_id", "spans").join(extra, "row", "left").select("doc_id", spans.alias("spans"))
