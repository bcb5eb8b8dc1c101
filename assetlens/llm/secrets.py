"""Secrets in texts, searched with a trigram index.

A regular expression that contains fixed text can match only where that text's
trigrams occur. Each rule's expression is turned into a Boolean query over
trigrams, an inverted index lists the texts that hold each trigram, and
intersecting the lists leaves few texts in which the rule is really tried. Rules
without any fixed trigram are tried everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.llm.spans import spans
from assetlens.llm.storage import stored

MOST_STRINGS = 64  # alternatives of one stretch of fixed text


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression and the least length of the match, or of one of its groups."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    # Formats that services give their keys.
    Rule("github", r"gh[opusr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a match of ``pattern`` must contain, in lower case: of each clause, all trigrams of at least one alternative."""
    clauses: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> set[str]:
        if all(len(s) >= 3 for s in strings):
            clauses.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings)])
        return {""}

    def exact(items) -> set[str] | None:
        """All strings that the items can match, or None if there are too many."""
        strings = {""}
        for item in items:
            options = choices(item)
            if options is None or len(strings) * len(options) > MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in options}
        return strings

    def choices(item) -> set[str] | None:
        kind, value = item
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is op.SUBPATTERN:
            return exact(value[-1])
        if kind is op.BRANCH:
            options = [exact(branch) for branch in value[1]]
            return None if None in options else set().union(*options)
        if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[:2] == (0, 1):
            inner = exact(value[2])
            return None if inner is None else inner | {""}
        return None

    strings = {""}
    for item in parser.parse(pattern):
        options = choices(item)
        if options is None:
            strings = close(strings)
        elif len(strings) * len(options) > MOST_STRINGS:
            close(strings)
            strings = options
        else:
            strings = {a + b for a in strings for b in options}
    close(strings)
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row of ``trigram`` and the text's key for each text that holds it."""
    lists = F.transform(F.array(F.lower("text")), lambda low: F.filter(F.array(*map(F.lit, trigrams)), lambda t: low.contains(t)))
    return docs.select("doc_id", "text_hash", F.explode(lists[0]).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The rules that may match each text, as places in ``rules``: intersections of the postings of their queries."""
    wanted = [(i, c, a, t, len(alternative)) for i, rule in enumerate(rules) for c, clause in enumerate(trigram_query(rule.pattern))
              for a, alternative in enumerate(clause) for t in sorted(alternative)]
    clauses = {i: c + 1 for i, c, *_ in wanted}
    needs = postings.sparkSession.createDataFrame(wanted, "rule int, clause int, alternative int, trigram string, needed int")
    key = ["doc_id", "text_hash", "rule"]
    met = (postings.join(F.broadcast(needs), "trigram").groupBy(*key, "clause", "alternative", "needed").agg(F.count_distinct("trigram").alias("n"))
           .where("n = needed").groupBy(*key).agg(F.count_distinct("clause").alias("met")))
    full = F.element_at(F.create_map(*[F.lit(x) for pair in clauses.items() for x in pair]), F.col("rule"))
    return met.where(F.col("met") == full).groupBy("doc_id", "text_hash").agg(F.collect_set("rule").alias("rules"))


def _found(rule: Rule, rank: int, hint: Column) -> Column:
    long = F.length if rule.least > 1 else None
    column = "part" if rule.group else "match"
    keep = (lambda m: long(m[column]) >= rule.least) if long else None
    return spans(F.col("text"), hint, rule.pattern, rank, keep, rule.group)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``spans``.

    A span has ``start`` and ``stop`` in code points and the ``rank`` of its rule in ``rules``.
    Matches shorter than a rule allows are dropped. Null and empty texts have no spans; repeated rows
    give repeated results.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    trigrams = sorted({t for rule in rules for clause in trigram_query(rule.pattern) for a in clause for t in a})
    free = [not trigram_query(rule.pattern) for rule in rules]
    if trigrams:
        found = stored(candidates(trigram_postings(keyed, trigrams), rules), "secret_candidates")
        same = keyed["doc_id"].eqNullSafe(found["doc_id"]) & (keyed["text_hash"] == found["text_hash"])
        keyed = keyed.join(found, same, "left").select(keyed["doc_id"], "text", "rules")
    else:
        keyed = keyed.withColumn("rules", F.lit(None).cast("array<int>"))
    hints = [F.lit(True) if free[i] else F.coalesce(F.array_contains("rules", i), F.lit(False)) for i in range(len(rules))]
    return keyed.select("doc_id", F.concat(*[_found(rule, i, hints[i]) for i, rule in enumerate(rules)]).alias("spans"))
