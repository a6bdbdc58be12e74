"""Finding secrets in texts with regular expressions behind a trigram index.

From each rule's expression follow the letter triples that every match contains.
The index lists, for each of those triples, the documents that hold it;
intersecting the lists leaves the documents worth searching. A rule whose matches
share no triple is searched for in every document. All of the work is done by
DataFrame functions.
"""

from __future__ import annotations

import re._parser as regex_parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.tables import row_key

GAP = "\0"
MOST_FORMS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``group`` of a match must have ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
)
BASE_RULES = 3


def _forms(nodes) -> set[str]:
    """What a match can look like, with a gap wherever the characters are open."""
    forms = {""}
    for kind, value in nodes:
        kind = str(kind)
        if kind == "LITERAL":
            new = {chr(value).lower()}
        elif kind == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
            new = {chr(v).lower() for _, v in value}
        elif kind == "SUBPATTERN":
            new = _forms(value[-1])
        elif kind == "BRANCH":
            new = set().union(*(_forms(branch) for branch in value[1]))
        elif kind == "MAX_REPEAT" and value[0] >= 1:
            inner = _forms(value[2])
            new = inner if value[:2] == (1, 1) else {form + GAP + form for form in inner}
        elif kind == "MAX_REPEAT" and value[1] == 1:
            new = {""} | _forms(value[2])
        else:
            new = {GAP}
        if len(forms) * len(new) > MOST_FORMS:
            new = {GAP}
        forms = {a + b for a in forms for b in new}
    return forms


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of trigrams of which every match contains at least one set whole.

    Trigrams are lower-cased. An empty list means that nothing is mandatory.
    """
    sets = [{part[i:i + 3] for part in form.split(GAP) for i in range(len(part) - 2)}
            for form in _forms(regex_parser.parse(pattern))]
    if not all(sets):
        return []
    return [s for s in sets if not any(other < s for other in sets)]


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: one row (trigram, row_key) per document and trigram it holds."""
    lowered = docs.select("row_key", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("row_key", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """Documents whose postings satisfy a rule's query: row_key, kinds."""
    needs = [(kind, form, trigram, len(trigrams)) for kind, forms in queries.items()
             for form, trigrams in enumerate(forms) for trigram in sorted(trigrams)]
    names = ("kind", "form", "trigram", "needed")
    rows = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, need)]) for need in needs])
    wanted = docs.sparkSession.range(1).select(F.inline(rows))
    postings = trigram_postings(docs, sorted({need[2] for need in needs}))
    return (postings.join(F.broadcast(wanted), "trigram")
            .groupBy("row_key", "kind", "form").agg(F.count_distinct("trigram").alias("held"),
                                                    F.first("needed").alias("needed"))
            .where("held = needed").groupBy("row_key").agg(F.collect_set("kind").alias("kinds")))


def rule_spans(text: str, order: int, rule: Rule, searched: Column) -> Column:
    """The rule's matches as (start, place of the rule, end, kind), in code points.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.when(searched, F.regexp_extract_all(text, pattern, F.lit(0)))
    grouped = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    empty = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["between"])
        end = start + F.length(match["found"])
        span = F.struct(start.alias("start"), F.lit(order).alias("place"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        spans = F.when(F.length(match["grouped"]) >= rule.least, F.array_append(state["spans"], span))
        return F.struct(end.alias("at"), F.coalesce(spans, state["spans"]).alias("spans"))

    between = F.slice(F.split(text, rule.pattern, -1), 1, F.size(found))
    matches = F.arrays_zip(between.alias("between"), found.alias("found"), grouped.alias("grouped"))
    spans = F.aggregate(matches, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step,
                        lambda state: state["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(empty)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Append ``secrets``, the spans of all rules in the order of their starts.

    Each rule's matches are leftmost and do not overlap; ends are exclusive. Null
    texts count as empty.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    keyed = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"),
                        row_key("doc_id", "text").alias("row_key"))
    indexed = {kind: query for kind, query in queries.items() if query}
    marked = keyed.join(candidates(keyed.select("row_key", "text"), indexed), "row_key", "left")
    spans = [rule_spans("text", order, rule, F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
                        if rule.kind in indexed else F.lit(True)) for order, rule in enumerate(rules)]
    return marked.select("doc", F.array_sort(F.concat(*spans)).alias("secrets"))


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
