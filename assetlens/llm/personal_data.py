"""Personal identifiers in texts, found by their form and then by the contexts they stand in.

E-mail addresses, IP addresses, card numbers and phone numbers have forms of their
own and serve as seeds. The words around them become patterns. Patterns and
number-like tokens form a graph: a pattern is trusted as far as the tokens it
surrounds are, and a token as far as its patterns are. After a few rounds, tokens
in trusted patterns count as identifiers even though their form alone says nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.llm.spans import matches, spans
from assetlens.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "other")  # only context reveals identifiers of the last kind
ROUNDS = 3
MIN_TRUST = 0.9  # of a pattern whose tokens count as identifiers
MIN_SEEDS = 5  # different seeds that such a pattern must surround
MIN_DIGITS = 6  # of a token that may be an identifier

# A match starts where the last one ended or where a run of its characters begins, which spares
# attempts inside long runs; possessive quantifiers keep the search from backtracking into them.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
TOKEN = r"(?<!\S)\S*[0-9]\S*"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether a card number's check digit is right."""
    digits = F.split(F.reverse(_digits(match)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def identifiers(text: Column) -> Column:
    """Spans of all identifiers that their form gives away; ``rank`` is the place of the kind in ``KINDS``."""
    digit = text.rlike("[0-9]")
    return F.concat(
        spans(text, text.contains("@"), EMAIL, 0),
        spans(text, text.rlike(r"[0-9]\.[0-9]"), IP, 1, lambda m: m["match"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
        spans(text, digit, CARD, 2, lambda m: F.length(_digits(m["match"])).between(12, 19) & _luhn(m["match"])),
        spans(text, text.contains("+"), PHONE, 3, lambda m: F.length(_digits(m["match"])).between(9, 15)))


def _form(token: Column) -> Column:
    """The place in ``KINDS`` of the kind that a token looks like."""
    digits = F.length(_digits(token))
    return (F.when(token.contains("@"), 0).when(token.rlike(r"^[^0-9]*[0-9]+(?:\.[0-9]+){3}[^0-9]*$"), 1)
            .when(digits.between(12, 19) & token.rlike(r"^[^0-9A-Za-z+]*[0-9][0-9-]*[^0-9A-Za-z]*$"), 2)
            .when(digits.between(7, 15) & token.rlike(r"^[^0-9A-Za-z]*[0-9][0-9().\/-]*[^0-9A-Za-z]*$"), 3).otherwise(4))


def _in_context(text: Column, start: Column, stop: Column, kind: Column, form: Column | None = None) -> Column:
    """What stands between ``start`` and ``stop``, and the words before and after; what is attached to it is no word.

    A very long token is known by its digest. ``rank`` is the kind, or the one that the token looks like if it has none yet.
    """
    before = F.substr(text, F.greatest(start - 63, F.lit(1)), F.least(start, F.lit(64)))
    token = F.substr(text, start + 1, stop - start)
    return F.struct(start.alias("start"), stop.alias("stop"), F.when(stop - start > 64, F.sha2(token, 256)).otherwise(token).alias("token"),
                    kind.cast("int").alias("kind"), (kind if form is None else form).cast("int").alias("rank"),
                    F.regexp_extract(before, r"(\S+)\s+\S*$", 1).alias("before"),
                    F.regexp_extract(F.substr(text, stop + 1, F.lit(64)), r"^\S*\s+(\S+)", 1).alias("after"))


def _seeds(text: Column, base: Column) -> Column:
    """The identifiers found by their form, with the words around each."""
    return F.transform(base, lambda s: _in_context(text, s["start"], s["stop"], s["rank"]))


def _candidates(text: Column) -> Column:
    """Tokens with enough digits to be identifiers, with the words around each."""
    found = F.filter(matches(text, TOKEN), lambda m: F.length(_digits(m["match"])) >= MIN_DIGITS)
    near = F.transform(found, lambda m: _in_context(text, m["start"], m["stop"], F.lit(None), _form(m["match"])))
    return F.when(text.rlike(f"(?:[0-9][^0-9\\s]*){{{MIN_DIGITS}}}"), near)


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Personal identifiers in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``base`` (spans found by their form) and ``spans`` (these and the ones
    found by context) for every row, repeated rows included. A span has ``start`` and ``stop`` in code
    points and the ``rank`` of its kind in ``KINDS``. Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", identifiers(text).alias("base"))
    rows = stored(rows.select("row", "doc_id", "base", _seeds(text, F.col("base")).alias("seeds"), _candidates(text).alias("candidates")), "identifiers")
    inside = F.exists("base", lambda s: (s["start"] < F.col("stop")) & (s["stop"] > F.col("start")))
    candidates = rows.select("row", "base", F.explode("candidates").alias("t")).select("row", "base", "t.*").where(~inside).drop("base")
    tokens = rows.select("row", F.explode("seeds").alias("t")).select("row", "t.*").unionByName(candidates)
    sides = F.array(F.struct(F.lit("before").alias("side"), F.lower("before").alias("word")), F.struct(F.lit("after").alias("side"), F.lower("after").alias("word")))
    uses = stored(tokens.select("row", "start", "stop", "token", "kind", "rank", F.explode(sides).alias("p"))
                  .where("p.word != ''").select("row", "start", "stop", "token", "kind", "rank", F.concat_ws(" ", "p.side", "p.word").alias("pattern")), "identifier_contexts")

    # Edges between tokens and patterns; a seed's trust is always 1.
    edges = stored(uses.groupBy("token", "pattern").agg(F.max("kind").alias("kind"), F.count("*").alias("n")), "identifier_graph")
    trust = edges.groupBy("token").agg(F.max(F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)).alias("trust"))
    for turn in range(rounds):
        scored = edges.join(trust, "token")
        patterns = scored.groupBy("pattern").agg((F.sum("trust") / (F.count("*") + 0.1)).alias("confidence"),
                                                 F.count("kind").alias("seeds"))
        patterns = stored(patterns.where("seeds > 0"), "identifier_patterns")
        if turn < rounds - 1:
            known = F.max(F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
            trust = edges.join(patterns, "pattern", "left").groupBy("token").agg(
                F.greatest(known, F.avg(F.coalesce("confidence", F.lit(0.0)))).alias("trust"))
    good = patterns.where((F.col("confidence") >= MIN_TRUST) & (F.col("seeds") >= MIN_SEEDS))
    more = (uses.where("kind is null").join(good, "pattern").select("row", "start", "stop", "rank").distinct()
            .groupBy("row").agg(F.collect_list(F.struct("start", "rank", "stop")).alias("more")))
    return (rows.select("row", "doc_id", "base").join(more, "row", "left")
            .select("doc_id", "base", F.concat("base", F.coalesce("more", F.array().cast("array<struct<start: int, rank: int, stop: int>>"))).alias("spans")))
